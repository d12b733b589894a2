"""Keep one version of each key.

``row_number() == 1`` over a key window is planned as a ``WindowGroupLimit``:
Spark keeps only the best row of each key inside every map partition before the
shuffle, so a key holding a large share of the rows is reduced map-side instead
of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (write ``F.col(c).desc()`` for latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_bucket(
    df: DataFrame,
    keys: Sequence[str | Column],
    ts: str,
    grain: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` and ``grain`` bucket of ``ts`` (``day`` or ``hour``).

    The row kept is the latest by ``ts`` and then ``order``; it keeps its real
    timestamp, the bucket is only a partition key.
    """
    bucket = F.date_trunc(grain, F.col(ts))
    return latest_per_key(df, [*keys, bucket], [F.col(ts).desc(), *order])
