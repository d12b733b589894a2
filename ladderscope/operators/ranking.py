"""Ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 in ``rank``.

    Planned as a ``WindowGroupLimit``, so each map partition keeps at most ``k``
    rows per group before the shuffle: a huge group never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n by ``order``.

    This is a single-partition window, so use it only on small published results
    (dozens to thousands of rows), never on a fact table.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def sort_orders(
    df: DataFrame, group: str, item: str, texts: Sequence[str], numbers: Sequence[str], ties: Sequence[Column]
) -> DataFrame:
    """The place of each ``item`` of a group in every order by one column: ascending and descending.

    Text follows the Unicode collation of the root locale. NULLs come last in both directions,
    and ``ties`` order equal values, and NULLs, alike in both. Groups are small lists: each of
    their rows gives two rows per column.
    """
    values = [F.struct(F.lit(c).alias("sort_key"), F.lit(None).cast("bigint").alias("number"), F.col(c).alias("text")) for c in texts]
    values += [
        F.struct(F.lit(c).alias("sort_key"), F.col(c).cast("bigint").alias("number"), F.lit(None).cast("string").alias("text"))
        for c in numbers
    ]
    tied = df.withColumn("__tie", F.row_number().over(Window.partitionBy(group).orderBy(*ties)))
    rows = tied.select(group, item, "__tie", F.inline(F.array(*values)))
    by_value = Window.partitionBy(group, "sort_key").orderBy("number", F.collate("text", "UNICODE"))
    known = F.coalesce("number", F.length("text")).isNotNull()
    rows = rows.withColumn("__place", F.when(known, F.dense_rank().over(by_value)))
    signed = {"asc": F.col("__place"), "desc": -F.col("__place")}
    directions = [F.struct(F.lit(name).alias("direction"), place.alias("__signed")) for name, place in signed.items()]
    rows = rows.select(group, item, "sort_key", "__tie", F.inline(F.array(*directions)))
    place = F.row_number().over(Window.partitionBy(group, "sort_key", "direction").orderBy(F.col("__signed").asc_nulls_last(), "__tie"))
    return rows.select(group, "sort_key", "direction", item, place.alias("position"))
