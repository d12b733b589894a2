"""Window operators over bounded partitions (one entity, one pool)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counter_delta(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], counter: Column, out: str
) -> DataFrame:
    """Increment of a cumulative counter between consecutive rows of each key.

    The first row, a row after a NULL, and any decrease (a reset) are credited with
    the whole current value; a NULL counter gives NULL. 10, 14, 3, 3, NULL, 8 gives
    10, 4, 3, 0, NULL, 8.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.col("__prev")
    return (
        df.withColumn("__prev", F.lag(counter).over(w))
        .withColumn(
            out,
            F.when(counter.isNull(), F.lit(None))
            .when(prev.isNull() | (counter < prev), counter)
            .otherwise(counter - prev),
        )
        .drop("__prev")
    )


def pool_share(df: DataFrame, pool: Sequence[str], wins: str, games: str) -> DataFrame:
    """Add the pool's summed counts (``pool_wins``, ``pool_games``) to each member row."""
    w = Window.partitionBy(*pool)
    return df.withColumn("pool_wins", F.sum(wins).over(w)).withColumn("pool_games", F.sum(games).over(w))
