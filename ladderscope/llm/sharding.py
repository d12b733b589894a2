"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Copies of one text form a group that stays in one shard. Groups sorted by size enter the
fullest bin that still holds them, found through a balanced tree of remaining capacities,
which keeps the number of fixed-capacity bins small. For a given number of shards, the
smallest capacity that needs no more bins is searched, which makes the shards near equal.

Only a bounded number of units is packed, however many groups there are: small groups are
first gathered by a hash of their text into ``UNITS_PER_SHARD`` units for each shard, and
only groups larger than such a unit are units themselves. A group that outgrows a fair
part of a shard is divided, since no other way keeps the shards equal.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder

UNITS_PER_SHARD = 512
#: Rows numbered in one task, about.
NUMBERED_ROWS = 4_000


class CapacityTree:
    """A treap of (remaining capacity, bin), balanced by random priorities."""

    def __init__(self, seed: int = 1):
        self._root: list | None = None
        self._random = random.Random(seed)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], high = self._split(node[2], key)
            return node, high
        low, node[1] = self._split(node[1], key)
        return low, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return high if low is None else low
        if low[3] > high[3]:
            low[2] = self._merge(low[2], high)
            return low
        high[1] = self._merge(low, high[1])
        return high

    def add(self, remaining: int, bin_number: int) -> None:
        low, high = self._split(self._root, (remaining, bin_number))
        self._root = self._merge(self._merge(low, [(remaining, bin_number), None, None, self._random.random()]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest remaining capacity that holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        path, node = None, high
        while node[1] is not None:
            path, node = node, node[1]
        if path is None:
            high = node[2]
        else:
            path[1] = node[2]
        self._root = self._merge(low, high)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; a size above ``capacity`` gets a bin of its own."""
    bins, used, tree = [0] * len(sizes), 0, CapacityTree()
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        place = tree.take_tightest(sizes[i])
        if place is None:
            place, used = (max(capacity, sizes[i]), used), used + 1
        bins[i] = place[1]
        tree.add(place[0] - sizes[i], place[1])
    return bins


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins 0 to ``shards - 1`` of the smallest capacity, by bisection, that suffices."""
    low = max([-(-sum(sizes) // shards), *sizes]) if sizes else 1
    high = 2 * low
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)


def assign_shards(docs: DataFrame, folder: RunFolder, shards: int = 8) -> DataFrame:
    """Every row of ``docs`` with its ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. A row's size is
    the text's UTF-8 bytes plus one; null texts count as no bytes and form one group. Slots
    number a shard's rows from 0 without gaps, in an order that only hashes decide.
    """
    text = F.coalesce("text", F.lit(""))
    measured = folder.store(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "measured",
    )
    group = ["text_hash", "text_crc32", "size"]
    total, rows = measured.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    units = shards * UNITS_PER_SHARD
    fair = max(1, total // units)
    # fewer than `units` groups can be this large
    large = measured.groupBy(*group).agg(F.sum("size").alias("weight")).filter(F.col("weight") > fair)
    large = large.withColumn("parts", F.ceil(F.col("weight") * 4 * shards / max(1, total)))
    large = large.withColumn("parts", F.when(F.col("weight") * shards > total, F.col("parts")).otherwise(1))
    own_unit = F.concat_ws(":", *group, F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    unit = F.when(F.col("parts").isNotNull(), own_unit).otherwise(F.pmod("text_hash", F.lit(units)).cast("string"))
    placed = folder.store(
        measured.join(F.broadcast(large.drop("weight")), group, "left").select("doc_id", *group, unit.alias("unit")), "units"
    )
    sizes = sorted(map(tuple, placed.groupBy("unit").agg(F.sum("size")).toLocalIterator()))
    bins = pack_into([size for _, size in sizes], shards)
    table = docs.sparkSession.createDataFrame([(u, b) for (u, _), b in zip(sizes, bins, strict=True)], "unit string, shard int")
    parts = max(1, rows // (NUMBERED_ROWS * shards))
    placed = placed.join(F.broadcast(table), "unit").withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)))

    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    firsts = firsts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(W.partitionBy("shard", "part").orderBy("doc_id", *group)) - 1
    numbered = placed.withColumn("number", number).join(firsts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))
