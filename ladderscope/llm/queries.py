"""One entry point per corpus operator: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderscope.llm import decontamination, mixing, sharding, token_files
from ladderscope.llm.html_text import extract_main_text
from ladderscope.llm.language_model import score_documents
from ladderscope.llm.near_duplicates import near_duplicate_groups
from ladderscope.llm.personal_data import KINDS, find_personal_data
from ladderscope.llm.quality import judge_quality
from ladderscope.llm.repeated_passages import remove_repeats
from ladderscope.llm.source_divergence import audit_sources
from ladderscope.llm.storage import RunFolder
from ladderscope.sources.tables import read_table


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether rules and isolation forests keep it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return judge_quality(docs, labels, RunFolder(spark, "quality"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.benchmark_hits(docs, benchmark, RunFolder(spark, "decontamination"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes that keep copies of a text together."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), RunFolder(spark, "sharding"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back where each one lies."""
    path = f"{RunFolder(spark, 'tokens').root}/segments"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=1)
    return token_files.read_documents(spark, path)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of the other documents."""
    return score_documents(read_table(spark, tables_dir, "documents"), RunFolder(spark, "language-model"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one document that stays of each."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), RunFolder(spark, "near-duplicates"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; counts and digest cover the strict finds."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"), RunFolder(spark, "mixing"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's vocabulary lies from other sources, and the terms that set it apart."""
    return audit_sources(read_table(spark, tables_dir, "documents"), RunFolder(spark, "source-divergence"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"), RunFolder(spark, "repeated-passages"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
