"""Mixing sources to target weights by Pareto order sampling.

The mix has ``MIX_PERCENT`` of the words of all documents. Sources share it by weight, but
none gives more than ``MOST_COPIES`` times its words; what a full source cannot take is
shared by weight among the others.

Within a source, long texts are rare but teach long contexts, so a document's expected
copies grow with the logarithm of its length: they are a common level of the source times
one plus the length's power of two, ``MOST_COPIES`` at most, and the level makes the source
meet its target. The whole part of the expected copies is certain. The remaining part is
the chance to be in a sample without replacement in Pareto order: each document has a
uniform number u from a hash, its rank is the odds of u divided by the odds of being
included, and the lowest ranks are taken until the sample has its fixed size in words.

Only the rank at which each source stops is searched: over sums of ever finer bins of
ranks, and then over the rows of the last bin. Documents are then chosen where they are,
without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder

MIX_PERCENT = 150
MOST_COPIES = 2
#: Weights of the sources in the order of their names (null last), repeating.
WEIGHTS = (3, 1, 2)
#: Bins of ranks that one search step sums up for each source, and the number of steps.
RANK_BINS = 4096
BIN_STEPS = 2


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_class(size: Column) -> Column:
    """The power of two of a length in words: 0 for none, 1 for one, 2 for two or three."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def uniform(seed: int = 0) -> Column:
    """A number above 0 and below 1 that depends only on the document and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
    return (bits + F.lit(0.5)) / F.lit(float(2**52))


def with_level(shares: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add the ``level`` at which the rows of a group, taking ``weight`` times the level but
    ``full`` at most, take ``total`` together.

    ``order`` sorts rows by the level at which they are full. A running sum tells for each
    row the level that holds if all before it are full; it rises as long as they are, so the
    highest one holds.
    """
    by_level = W.partitionBy(*group).orderBy(*order)
    full_before = F.coalesce(F.sum("full").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    levels = shares.withColumn("level", F.try_divide(F.col("total") - full_before, weight_left))
    return levels.withColumn("level", F.max("level").over(W.partitionBy(*group)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words of every ``source``, given its ``source_size``."""
    by_name = W.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    shares = sizes.select(
        "*",
        F.element_at(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).alias("weight"),
        (F.lit(float(MOST_COPIES)) * F.col("source_size")).alias("full"),
        (F.sum("source_size").over(W.partitionBy()) * MIX_PERCENT / 100).alias("total"),
    )
    levels = with_level(shares, [], [F.col("full") / F.col("weight"), F.col("source").isNull(), F.col("source")])
    return levels.select("source", "source_size", F.least("full", F.col("level") * F.col("weight")).alias("target"))


def expected_copies(classes: DataFrame) -> DataFrame:
    """Certain ``copies`` and the chance ``share`` of one more, for each source and length.

    ``classes`` has the ``words`` of each ``source`` and ``length``, and the source's ``target``.
    """
    merit = F.col("length") + F.lit(1.0)
    shares = classes.select(
        "*", (merit * F.col("words")).alias("weight"), (F.lit(float(MOST_COPIES)) * F.col("words")).alias("full"), F.col("target").alias("total")
    )
    expected = F.least(F.lit(float(MOST_COPIES)), F.coalesce("level", F.lit(0.0)) * merit)
    # longer texts are full at a lower level
    levels = with_level(shares, ["source"], [F.col("length").desc()]).withColumn("expected", expected)
    copies = F.floor(F.col("expected") + 1e-9)
    return levels.select(*classes.columns, copies.alias("copies"), F.greatest(F.col("expected") - copies, F.lit(0.0)).alias("share"))


def pareto_rank(u: Column, share: Column) -> Column:
    """Random odds divided by inclusion odds, as x / (1 + x) to lie between 0 and 1; null
    where nothing is sampled."""
    return F.when(share > 0, u * (1 - share) / (u * (1 - share) + (1 - u) * share))


def measure(docs: DataFrame, folder: RunFolder, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``u`` of every document, stored."""
    return folder.store(
        docs.select("doc_id", "text", "source").select("doc_id", "source", word_count().alias("size"), uniform(seed).alias("u")), "measured"
    )


def with_plan(rows: DataFrame, plan: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """Each document beside the plan of its source and length; the plan is a small table."""
    plan = plan.withColumnsRenamed({"source": "_source", "length": "_length"})
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (length_class(F.col(size)) == F.col("_length")))


def last_ranks(ranked: DataFrame, wanted: DataFrame, folder: RunFolder) -> DataFrame:
    """The ``last_rank`` that each source takes to sample its ``wanted`` words.

    ``ranked`` has the ``source``, ``size`` and ``rank`` of all documents that can be sampled.
    """
    same_source = F.col("source").eqNullSafe(F.col("of"))
    ends = wanted.select(F.col("source").alias("of"), "wanted", F.lit(0.0).alias("low"), F.lit(0).cast("long").alias("before"))
    width = 1.0
    for _ in range(BIN_STEPS):
        inside = ranked.join(ends, same_source & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width))
        width /= RANK_BINS
        low = F.col("low") + F.floor((F.col("rank") - F.col("low")) / width) * width
        bins = inside.groupBy("of", "wanted", "before", low.alias("low")).agg(F.sum("size").alias("words"))
        bins = bins.withColumn("before", F.col("before") + F.sum("words").over(W.partitionBy("of").orderBy("low")) - F.col("words"))
        ends = folder.store(bins.filter("before < wanted and before + words >= wanted").drop("words"), "last-bins")
    inside = ranked.join(ends, same_source & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width))
    running = F.col("before") + F.sum("size").over(W.partitionBy("of").orderBy("rank"))
    # a document is in if at least half of it fits
    fits = running - F.col("size") / 2 <= F.col("wanted")
    return (
        inside.select("of", "low", "rank", fits.alias("fits"))
        .groupBy("of", "low")
        .agg(F.max(F.when(F.col("fits"), F.col("rank"))).alias("rank"))
        .select("of", F.coalesce("rank", "low").alias("last_rank"))
    )


def sampling_plan(measured: DataFrame, folder: RunFolder) -> DataFrame:
    """For each source and length: the source's size and target, whole ``copies``, the chance
    ``share`` of one more, and the last rank that the source takes."""
    words = folder.store(
        measured.groupBy("source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("words")), "lengths"
    )
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size"))).withColumnRenamed("source", "of")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    plan = folder.store(expected_copies(words.join(targets, same_source).drop("of")), "copies")
    wanted = plan.groupBy("source").agg(F.sum(F.col("share") * F.col("words")).alias("wanted")).filter("wanted > 0")
    ranked = with_plan(measured, plan.select("source", "length", "share")).select(
        "source", "size", pareto_rank(F.col("u"), F.col("share")).alias("rank")
    )
    ends = last_ranks(ranked.filter("rank is not null"), wanted, folder)
    return folder.store(plan.join(ends, same_source, "left").drop("of", "words"), "plan")


def times_taken(u: Column) -> Column:
    """How often the mix takes a document, given its row of the plan."""
    sampled = F.coalesce(pareto_rank(u, F.col("share")) <= F.col("last_rank"), F.lit(False))
    return F.col("copies") + sampled.cast("long")


def mix(docs: DataFrame, folder: RunFolder, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all columns are returned. A null
    source is a source of its own; texts without words are the least likely of their source,
    and are left out where it has no words at all. Equal rows are taken equally often, and
    reruns take the same.
    """
    plan = sampling_plan(measure(docs, folder, seed), folder).select("source", "length", "copies", "share", "last_rank")
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("source").alias("_of"),
        word_count().alias("_size"),
        uniform(seed).alias("_u"),
    )
    taken = with_plan(packed, plan, "_of", "_size").withColumn("_times", times_taken(F.col("_u")))
    return taken.filter("_times > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")


def mixed_sizes(docs: DataFrame, folder: RunFolder, seed: int = 0) -> DataFrame:
    """Every document with its ``size``, its source's size and target, and the words taken."""
    measured = measure(docs, folder, seed)
    return with_plan(measured, sampling_plan(measured, folder)).select(
        "doc_id", "size", "source_size", "target", (times_taken(F.col("u")) * F.col("size")).alias("taken")
    )
