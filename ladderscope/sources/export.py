"""Publishing results as JSON datasets with string values for static pages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stringify(df: DataFrame) -> DataFrame:
    """Every value as a string (booleans ``true``/``false``); NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def export_json(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as JSON lines with string values below ``root/name``; NULL fields kept.

    The dataset is written by the executors (no collect) into a new folder of the
    run; an existing folder makes the write fail, so a publication never mixes rows
    of two runs and never removes an earlier one.
    """
    path = f"{root.rstrip('/')}/{name}"
    stringify(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def new_publication(site: str) -> str:
    """A folder for the next publication of ``site``; the names sort by time."""
    return f"{site.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def newest_publication(spark: SparkSession, site: str) -> str:
    """Folder of the newest complete publication of ``site``.

    ``meta`` is written last, so a publication that has it is complete. Raises where the
    site has none yet.
    """
    metas = spark.read.text(f"{site.rstrip('/')}/*/meta").select("_metadata.file_path")
    return metas.agg(F.max("file_path")).first()[0].rsplit("/meta/", 1)[0]


def read_published(spark: SparkSession, folder: str, names: list[str], types: dict[str, str]) -> DataFrame:
    """Records of the named datasets with the columns ``types``, turned back from text.

    Columns that a dataset lacks are NULL; ``dataset`` names where a record comes from.
    """
    text = ", ".join(f"{c} string" for c in types)
    typed = [F.col(c).cast(t).alias(c) for c, t in types.items()]
    parts = [spark.read.schema(text).json(f"{folder}/{name}").select(F.lit(name).alias("dataset"), *typed) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish(datasets: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each dataset and, last, a ``meta`` dataset stamped with the UTC generation time."""
    paths = {name: export_json(df, root, name) for name, df in datasets.items()}
    spark = next(iter(datasets.values())).sparkSession
    meta = spark.range(1).select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at")
    )
    paths["meta"] = export_json(meta, root, "meta")
    return paths


def published_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(dataset, rows) of each published dataset, counted from the written files."""
    parts = [
        spark.read.text(path).groupBy().count().select(F.lit(name).alias("dataset"), F.col("count").alias("rows"))
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
