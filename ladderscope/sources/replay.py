"""Daily loads of landing files on one lasting state, with a report of each.

The run of a day sees every file as it stands at the end of that day and loads the paths
that no earlier run loaded. Each call that has new days adds one step to two tables below
``root``: ``loaded`` gets the files' documents, and ``report`` what every day added or passed
over. A step's report is one file and is written last, so documents of a step without one
are those of a stopped call: they count for nothing, and the next call does its days again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderscope.operators.dedup import latest_per_key
from ladderscope.session import configure
from ladderscope.sources.feeds import RAW_COLUMNS
from ladderscope.sources.tables import read_if_present

FEED = ["source", "endpoint"]
REPORT = "run_date date, source string, endpoint string, new_files bigint, overwritten_files bigint, total_files bigint, step string"


def load_reports(spark: SparkSession, root: str) -> DataFrame | None:
    """What each finished day did for each feed; ``step`` tells which of its documents count."""
    return read_if_present(spark, f"{root}/report", REPORT)


def loaded_documents(spark: SparkSession, root: str) -> DataFrame | None:
    """All documents loaded so far, each path once, with the ``run_date`` that loaded it."""
    reports = load_reports(spark, root)
    if reports is None:
        return None
    # one name per call that found new days
    steps = [row.step for row in reports.select("step").distinct().collect()]
    return spark.read.option("basePath", f"{root}/loaded").parquet(*[f"{root}/loaded/step={step}" for step in steps]) if steps else None


def load_days(versions: DataFrame, root: str, until: dt.date | None = None) -> None:
    """Run the loads of all days that have new file versions and no finished run yet.

    ``versions`` holds all versions so far, each appearing at its ``file_modified_ts``; days
    after ``until`` wait for a later call. Days that wait are all loaded in one pass, with the
    same outcome as one call a day. A version dated within a finished day counts as seen.
    """
    spark = configure(versions.sparkSession)
    reports, known = load_reports(spark, root), loaded_documents(spark, root)
    last = reports.agg(F.max("run_date")).first()[0] if reports is not None else None
    pending = versions.withColumn("run_date", F.to_date("file_modified_ts"))
    if last is not None:
        pending = pending.where(F.col("run_date") > F.lit(last))
    if until is not None:
        pending = pending.where(F.col("run_date") <= F.lit(until))
    if pending.isEmpty():
        return

    if known is None:
        pending = pending.withColumn("loaded_on", F.lit(None).cast("date"))
    else:
        pending = pending.join(known.select(*FEED, "_file", F.col("run_date").alias("loaded_on")), [*FEED, "_file"], "left")
    first_day = F.min("run_date").over(Window.partitionBy(*FEED, "_file"))
    pending = pending.withColumn("loaded_on", F.coalesce("loaded_on", first_day))

    step = f"load-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
    at_end_of_day = [F.col(c).desc() for c in ("file_modified_ts", "ingest_ts", "payload")]
    loaded = latest_per_key(pending.where("run_date = loaded_on"), [*FEED, "_file"], at_end_of_day).select(*RAW_COLUMNS, "run_date")
    loaded.write.mode("errorifexists").partitionBy(*FEED).parquet(f"{root}/loaded/step={step}")

    def files(condition: str) -> F.Column:
        return F.count_distinct(F.when(F.expr(condition), F.col("_file")))

    days = pending.groupBy("run_date", *FEED).agg(
        files("run_date = loaded_on").alias("new_files"), files("run_date > loaded_on").alias("overwritten_files")
    )
    total = F.sum("new_files").over(Window.partitionBy(*FEED).orderBy("run_date"))
    if reports is not None:
        before = reports.groupBy(*FEED).agg(F.max("total_files").alias("before"))
        days, total = days.join(before, FEED, "left"), total + F.coalesce("before", F.lit(0))
    report = days.select("run_date", *FEED, "new_files", "overwritten_files", total.alias("total_files"))
    report.coalesce(1).write.mode("errorifexists").parquet(f"{root}/report/step={step}")
