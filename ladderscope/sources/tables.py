"""Table IO: reading the input tables, rebuilding curated tables, streaming reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Raw input tables, one Parquet dataset each below a tables folder.
RAW_TABLES = [
    "landing_docs",
    "balance_reports",
    "team_snapshots",
    "character_matches",
    "rating_histories",
    "pro_matches",
    "pro_ratings",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is none; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table, new files arriving as micro-batches.

    A table stored as a folder of files streams that folder; a table stored as a
    single file streams the tables folder restricted to that file name. Files are taken
    however old they are, so backfills load like new ones.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def replace_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild ``root/name`` in full from ``df`` and return the stored table.

    ``root`` is a run's own fresh layer folder: the write fails rather than replace
    a table that is already there, so no earlier output is ever removed. Reading back
    cuts the lineage: later steps scan Parquet.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
