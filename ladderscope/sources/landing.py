"""Landing zone: gzipped JSON envelopes in folders by feed, day and hour, and the
incremental loader that turns them (or a table of landing file versions) into one
raw table per feed, each path exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderscope.sources.feeds import HOURLY_ENDPOINTS, RAW_COLUMNS, first_versions, loaded_versions
from ladderscope.sources.tables import read_if_present

ENVELOPE_SCHEMA = (
    "_file string, ingest_ts string, request_params map<string,string>, payload string, "
    "source string, endpoint string, dt string, hh string"
)


def wrap_envelope(df: DataFrame, payload: str = "payload", params: str = "request_params", ts: str = "ingest_ts") -> Column:
    """The envelope of a response as one JSON text: ISO 8601 ingest time with offset,
    request parameters as strings, and the payload text."""
    return F.to_json(
        F.struct(
            F.col("_file"),
            F.date_format(F.col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("ingest_ts"),
            F.col(params).alias("request_params"),
            F.col(payload).alias("payload"),
        )
    )


def landing_partitions(df: DataFrame) -> DataFrame:
    """Add ``dt`` (UTC day) and ``hh`` (UTC hour, hourly feeds only) from ``ingest_ts``."""
    hourly = F.col("endpoint").isin(*HOURLY_ENDPOINTS)
    return df.withColumn("dt", F.date_format("ingest_ts", "yyyy-MM-dd")).withColumn(
        "hh", F.when(hourly, F.date_format("ingest_ts", "HH"))
    )


def write_landing(docs: DataFrame, root: str, file_bytes: int = 256 << 20) -> None:
    """Append documents as gzipped JSON lines below ``root``.

    Folders are ``source=S/endpoint=E/dt=YYYY-MM-DD`` plus ``/hh=HH`` for hourly feeds. A
    folder gets one file for every ``file_bytes`` of its text, so a large feed is written by
    many tasks and a small one leaves no crumbs. Appends write new uniquely named part files
    and never overwrite a file.
    """
    rows = landing_partitions(docs)
    folder = F.concat_ws("/", "source", "endpoint", "dt", "hh").alias("folder")
    rows = rows.select("source", "endpoint", "dt", "hh", folder, "_file", wrap_envelope(rows).alias("value"))
    sizes = rows.groupBy("folder").agg((1 + F.floor(F.sum(F.length("value")) / file_bytes)).alias("files"))
    dealt = rows.join(sizes, "folder").withColumn("part", F.pmod(F.xxhash64("_file"), "files")).repartition("folder", "part")
    dealt = dealt.drop("folder", "_file", "files", "part").persist()
    hourly = F.col("hh").isNotNull()
    for part, folders in ((dealt.where(~hourly).drop("hh"), []), (dealt.where(hourly), ["hh"])):
        writer = part.write.mode("append").option("compression", "gzip")
        writer.partitionBy("source", "endpoint", "dt", *folders).text(root)
    dealt.unpersist()


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read every envelope below ``root`` with its folder fields.

    One JSON document per line; a file holding several lines gives several rows.
    """
    root = root.rstrip("/")
    found = spark.createDataFrame([], ENVELOPE_SCHEMA)
    for folders in ("dt=*", "dt=*/hh=*"):
        reader = spark.read.schema(ENVELOPE_SCHEMA).option("basePath", root)
        try:
            found = found.unionByName(reader.json(f"{root}/source=*/endpoint=*/{folders}/*.gz"))
        except AnalysisException as error:
            # a landing zone may have only daily or only hourly feeds
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found.withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a landing archive that holds one gzipped JSON document per file.

    ``_file`` is a file's path from ``raw/`` on, and its folders give ``source``, ``endpoint``,
    ``dt`` and, for hourly feeds, ``hh``: where a document lies decides what it is, never what
    it says. ``payload`` is JSON text. A file that is not JSON keeps its row, without content.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json.gz").text(root, wholetext=True)
    # file paths come percent-encoded
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    named = files.select(F.regexp_extract(path, r"/(raw/source=[^/]*/endpoint=[^/]*/dt=.*)$", 1).alias("_file"), F.try_parse_json("value").alias("doc"))

    def folder(name: str) -> Column:
        value = F.regexp_extract("_file", f"/{name}=([^/]*)/", 1)
        return F.when(value != "", value).alias(name)

    return named.where("_file != ''").select(
        "_file",
        *map(folder, ("source", "endpoint", "dt", "hh")),
        F.try_variant_get("doc", "$.ingest_ts", "string").cast("timestamp").alias("ingest_ts"),
        F.try_variant_get("doc", "$.request_params", "map<string,string>").alias("request_params"),
        F.to_json(F.try_variant_get("doc", "$.payload", "variant")).alias("payload"),
    )


def append_new_paths(batch: DataFrame, raw_root: str) -> None:
    """Append each landing path's first version unless one as early is stored.

    The raw tables themselves are the ledger of loaded paths, so replaying a batch
    after a failure appends nothing twice. A version older than the stored one is
    appended too, and readers take the earliest; only paths and times are read for this.
    """
    spark = batch.sparkSession
    firsts = first_versions(batch).select(*RAW_COLUMNS, "file_modified_ts")
    loaded = read_if_present(spark, raw_root)
    if loaded is not None:
        stored = loaded.groupBy("_file").agg(F.min("file_modified_ts").alias("stored_ts"))
        firsts = firsts.join(stored, "_file", "left").where("stored_ts is null or file_modified_ts < stored_ts").drop("stored_ts")
    firsts.write.mode("append").partitionBy("source", "endpoint").parquet(raw_root)


def load_incremental(versions: DataFrame, raw_root: str, checkpoint: str) -> None:
    """Load a stream of landing file versions into one raw table per feed.

    ``versions`` is a streaming DataFrame with ``source, endpoint, _file,
    file_modified_ts, ingest_ts, request_params, payload``. Runs all available input
    (``availableNow``) and keeps progress in ``checkpoint``, so a restart resumes
    where it stopped; old modification times load like any other.
    """
    query = (
        versions.writeStream.foreachBatch(lambda batch, _epoch: append_new_paths(batch, raw_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """The union of all raw feed tables, each path in its earliest stored version."""
    return loaded_versions(spark.read.parquet(raw_root))
