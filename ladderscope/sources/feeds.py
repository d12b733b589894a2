"""The raw feeds and the rule that picks which version of a landing path is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderscope.operators.dedup import latest_per_key

#: The thirteen raw feeds as (source, endpoint, hourly). Hourly feeds land in
#: ``dt=YYYY-MM-DD/hh=HH`` folders, the rest in ``dt=YYYY-MM-DD``.
FEEDS = [
    ("ladder", "seasons", False),
    ("ladder", "patches", False),
    ("ladder", "player-base", False),
    ("ladder", "activity", True),
    ("ladder", "tier-thresholds", True),
    ("ladder", "balance-reports", False),
    ("ladder", "teams", False),
    ("results", "periods", False),
    ("results", "matches", False),
    ("results", "ratings", False),
    ("official", "season", False),
    ("official", "league", False),
    ("official", "gm-ladder", False),
]

HOURLY_ENDPOINTS = [endpoint for _, endpoint, hourly in FEEDS if hourly]

RAW_COLUMNS = ["source", "endpoint", "_file", "ingest_ts", "request_params", "payload"]


def first_versions(landing_docs: DataFrame) -> DataFrame:
    """The earliest version of each landing path, with all its columns."""
    order = [F.col("file_modified_ts").asc(), F.col("ingest_ts").asc(), F.col("payload").asc()]
    return latest_per_key(landing_docs, ["_file"], order)


def loaded_versions(landing_docs: DataFrame) -> DataFrame:
    """The version of each landing path that an incremental load takes: its first.

    A path is loaded once, when it first appears, so of all versions of ``_file`` the
    one with the earliest modification time wins; later overwrites are never loaded
    and repeated copies count once.
    """
    return first_versions(landing_docs).select(*RAW_COLUMNS)


def feed(docs: DataFrame, source: str, endpoint: str) -> DataFrame:
    """Documents of one feed."""
    return docs.where((F.col("source") == source) & (F.col("endpoint") == endpoint))


def feed_report(docs: DataFrame) -> DataFrame:
    """Per feed: loaded documents, null and empty payloads, last ingest time."""
    parsed = F.try_parse_json("payload")
    text = F.to_json(parsed)
    return docs.groupBy("source", "endpoint").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.coalesce(F.is_variant_null(parsed), F.lit(False))).alias("null_payloads"),
        F.count_if(F.coalesce(text.isin("[]", "{}"), F.lit(False))).alias("empty_payloads"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def fetch_gaps(tables: Sequence[DataFrame], until: datetime) -> DataFrame:
    """Stretches of days, or hours of hourly feeds, for which a feed has no landing file.

    Only the ``_file`` paths of the ``tables`` count, and slots that start before ``until``. A
    feed is expected from its first file on, so one that has stopped has a gap up to ``until``.
    Paths that lack a folder or name an impossible day or hour are left out.
    """
    paths = tables[0].select("_file")
    for table in tables[1:]:
        paths = paths.unionByName(table.select("_file"))

    def folder(name: str) -> F.Column:
        return F.nullif(F.regexp_extract("_file", f"(?:^|/){name}=([^/]+)/", 1), F.lit(""))

    hourly = F.col("endpoint").isin(*HOURLY_ENDPOINTS)
    slots = paths.distinct().select(folder("source").alias("source"), folder("endpoint").alias("endpoint"), folder("dt").alias("dt"), folder("hh").alias("hh"))
    start = F.try_to_timestamp(F.concat("dt", F.lit(" "), F.when(hourly, F.col("hh")).otherwise("00")), F.lit("yyyy-MM-dd HH"))
    slots = slots.where("source is not null and endpoint is not null").select("source", "endpoint", start.alias("slot"), F.when(hourly, 3600).otherwise(86400).alias("seconds"))
    slots = slots.where(F.col("slot") < F.lit(until)).distinct()
    following = F.lead("slot").over(Window.partitionBy("source", "endpoint").orderBy("slot"))
    gaps = slots.select(
        "source",
        "endpoint",
        F.timestamp_seconds(F.unix_timestamp("slot") + F.col("seconds")).alias("gap_start"),
        F.coalesce(following, F.lit(until)).alias("gap_end"),
        "seconds",
    )
    missing = F.ceil((F.unix_timestamp("gap_end") - F.unix_timestamp("gap_start")) / F.col("seconds"))
    return gaps.withColumn("missing", missing).where("missing > 0").drop("seconds")
