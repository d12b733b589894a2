"""The corpus pipeline: from raw documents to shards of a clean, mixed training corpus.

Every stage takes what the one before it kept. All but the last return the columns of the
``documents`` table; the last one returns the place of every document in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderscope.llm.decontamination import drop_contaminated
from ladderscope.llm.mixing import mix
from ladderscope.llm.near_duplicates import drop_near_duplicates
from ladderscope.llm.quality import keep_good
from ladderscope.llm.sharding import assign_shards
from ladderscope.llm.storage import RunFolder
from ladderscope.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the isolation forests reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), RunFolder(spark, "pipeline-quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, RunFolder(spark, "pipeline-near-duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), RunFolder(spark, "pipeline-decontamination"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents once, twice or not at all, so that sources reach their target weights."""
    return mix(docs, RunFolder(spark, "pipeline-mixing"))


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in one of eight shards of near equal bytes."""
    return assign_shards(docs, RunFolder(spark, "pipeline-sharding"), shards=8)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    folder = RunFolder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
