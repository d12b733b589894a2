"""Joins Spark has no direct strategy for, rewritten as equi-joins.

A range condition without an equality key makes Spark plan a nested-loop join.
Intervals here are calendar spans of a few weeks or months on small dimension
tables (patch releases, seasons), so each interval is expanded to its days and the
fact table joins on a plain date key: a hash join that adaptive execution can
broadcast once it has measured the expanded side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_period_join(
    df: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str], suffix: str = "_prev"
) -> DataFrame:
    """Inner join of each row to the row of the same keys at ``period - 1``.

    A gap drops the row, unlike ``lag``. The earlier row's ``measures`` get ``suffix``.
    """
    prev = df.select(
        *keys,
        (F.col(period) + 1).alias(period),
        *[F.col(m).alias(f"{m}{suffix}") for m in measures],
    )
    return df.join(prev, [*keys, period], "inner")


def interval_days(intervals: DataFrame, start: Column, end: Column, day: str = "day") -> DataFrame:
    """One row per day ``d`` with ``start <= d < end`` (dates); empty intervals vanish."""
    valid = intervals.where(start.isNotNull() & end.isNotNull() & (start < end))
    return valid.withColumn(day, F.explode(F.sequence(start, F.date_sub(end, 1))))


def day_band(events: DataFrame, anchor: Column, days: int, day: str = "day", phase: str = "phase") -> DataFrame:
    """Expand each event to the ``2 * days`` days around its ``anchor`` date.

    Days ``anchor - days .. anchor - 1`` are labelled ``pre`` and ``anchor .. anchor +
    days - 1`` ``post``; day ``anchor + days`` is outside both phases.
    """
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    return (
        events.where(anchor.isNotNull())
        .withColumn("__offset", F.explode(offsets))
        .withColumn(day, F.date_add(anchor, F.col("__offset")))
        .withColumn(phase, F.when(F.col("__offset") < 0, F.lit("pre")).otherwise(F.lit("post")))
        .drop("__offset")
    )


def as_of_join(facts: DataFrame, states: DataFrame, keys: Sequence[str], day: str, columns: Sequence[str]) -> DataFrame:
    """Each fact with the ``columns`` of its keys' latest state up to the fact's ``day``.

    ``states`` has at most one row per keys and day. Facts without an earlier state are
    dropped. Both inputs meet in one window sorted by day, which reads every row once
    where a range join would pair each fact with all earlier states.
    """
    marked = states.select(*keys, day, F.struct(*columns).alias("__state"), F.lit(True).alias("__is_state"))
    rows = facts.withColumn("__is_state", F.lit(False)).unionByName(marked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(day, F.desc("__is_state")).rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("__state", F.last("__state", ignorenulls=True).over(so_far))
    kept = latest.where(~F.col("__is_state") & F.col("__state").isNotNull())
    return kept.select(*facts.columns, *[F.col("__state")[c].alias(c) for c in columns])
