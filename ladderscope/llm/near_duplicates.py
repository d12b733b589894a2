"""Groups of near-duplicate documents by fast similarity sketching.

A document is the set of its distinct runs of ``SHINGLE_WORDS`` words, letters A-Z in
lower case. Two documents are linked when their sets have a Jaccard similarity of
``similarity`` or more, and a group is everything that links reach.

1. *Sketch.* Every set gets ``BINS`` coordinates. In each round all elements are hashed
   into random bins and every bin keeps its smallest value; later rounds rank behind
   earlier ones and only fill bins that are still empty, and rounds after the first
   ``BINS`` fill one given bin each, so no coordinate stays empty. Two sketches agree in a
   coordinate with a probability equal to the similarity.
2. *Banding.* ``BANDS`` bands of equal coordinates put similar sets into common buckets: two
   sets of similarity 0.75 miss each other with a probability of about 5 in a million.
3. *Exact verification.* Each bucket's members are compared with its smallest one on full
   sets. Where a bucket then still spans several groups, all its pairs across groups are
   compared too, inside tasks of at most two blocks of ``BLOCK_MEMBERS`` members that
   return only links which join groups. Nothing is capped, and pairs are never listed.

Equal sets are one node from the start, so many copies of one text cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder
from ladderscope.llm.words import Chunk, chunks, mix, windows

SHINGLE_WORDS = 5
BINS = 128
BANDS = 32
BLOCK_MEMBERS = 512

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text of a chunk, and where each text's begin.

    A text of fewer than ``SHINGLE_WORDS`` words is one shingle, one without words none.
    """
    words = chunk.hashes()
    found, at = windows(words, chunk.firsts, SHINGLE_WORDS)
    texts = chunk.texts_of_words[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(chunk.counts == size)
        if len(short):
            whole = np.zeros(len(short), dtype=np.uint64)
            for k in range(size):
                whole = mix(whole + words[chunk.firsts[short] + k], size)
            found, texts = np.concatenate([found, whole]), np.concatenate([texts, short])
    order = np.lexsort((found, texts))
    found, texts = found[order], texts[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
    found, texts = found[new], texts[new]
    return found, np.searchsorted(texts, np.arange(len(chunk.rows) + 1))


def sketches(elements: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sketch of every set ``elements[firsts[i]:firsts[i + 1]]``, one row of bins each."""
    count = len(firsts) - 1
    out = np.full(count * BINS, _EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(count), np.diff(firsts))
    active = np.arange(len(elements))
    for step in range(2 * BINS):
        if not len(active):
            break
        hashed = mix(elements[active], step + 1)
        bins = (hashed % np.uint64(BINS)).astype(np.int64) if step < BINS else step - BINS
        values = (np.uint64(step) << np.uint64(56)) | (hashed >> np.uint64(8))
        np.minimum.at(out, owner[active] * BINS + bins, values)
        open_sets = (out.reshape(count, BINS) == _EMPTY).any(axis=1)
        active = active[open_sets[owner[active]]]
    return out.reshape(count, BINS)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One bucket number per band of each sketch; a band's number is part of its hash."""
    rows = sketch.reshape(len(sketch), BANDS, BINS // BANDS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys + rows[:, :, k], k + 1)
    return keys


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1), lower=True):
            elements, firsts = shingle_sets(chunk)
            sizes = np.diff(firsts)
            keys = band_keys(sketches(elements, firsts))[sizes > 0]
            totals = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements, seed))]) for seed in (1001, 1002)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(chunk.rows.start, len(chunk.rows)),
                    pa.array(sizes.astype(np.int64)),
                    *[pa.array((t[firsts[1:]] - t[firsts[:-1]]).view(np.int64)) for t in totals],
                    _lists(keys.reshape(-1), np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)])),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1), lower=True):
            elements, firsts = shingle_sets(chunk)
            ids = batch.column(0).slice(chunk.rows.start, len(chunk.rows))
            yield pa.RecordBatch.from_arrays([ids, _lists(elements, firsts)], names=["node", "shingles"])


def joining_links(members: pd.DataFrame, similarity_percent: int) -> pd.DataFrame:
    """Links between members of different groups that join those groups.

    ``members`` has a ``node``, its ``label`` (group so far), its ``block`` and its
    ``shingles``. Every pair of members with different labels is decided, unless links
    found before have joined their groups already.
    """
    members = members.sort_values("node", kind="stable")
    nodes, labels = members["node"].to_numpy(), members["label"].to_numpy().copy()
    sizes = members["shingles"].map(len).to_numpy()
    _, codes = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, dtype=np.int32)
    values, counts = np.unique(labels, return_counts=True)
    links = []
    for i in np.flatnonzero(labels != values[np.argmax(counts)]):
        own = codes[firsts[i] : firsts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], firsts[:-1])
        marked[own] = 0
        linked = 100 * common >= similarity_percent * (sizes + sizes[i] - common)
        for label in np.unique(labels[linked & (labels != labels[i])]):
            j = np.flatnonzero(linked & (labels == label))[0]
            links.append((nodes[i], nodes[j]))
            labels[labels == label] = labels[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def components(links: DataFrame, folder: RunFolder) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``label``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Links only ever move closer to their
    group's smallest node, so the number of rounds grows with the logarithm of a group.
    """

    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        smallest = smallest.select("a", F.least("a", "least").alias("least"))
        moved = both.join(smallest, "a").filter("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = smallest.filter("a <> least").select("a", F.col("least").alias("b"))
        return moved.union(kept).filter("a > b").distinct()

    edges = folder.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(digest).first()[0]
    while True:
        edges = folder.store(towards_smallest(towards_smallest(edges, True), False), "links")
        after = edges.agg(digest).first()[0]
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = after


def near_duplicate_groups(docs: DataFrame, folder: RunFolder, similarity_percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``component_id`` is
    the smallest doc_id that links reach, ``kept`` marks that document. A text that is
    null or has no words is linked with nothing. A row without a doc_id takes part in no
    group: its component is null and it is kept. Repeated rows share one component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = folder.store(
        texts.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches",
    )
    linkable = sketched.filter("doc_id is not null and n_shingles > 0")
    sets = folder.store(
        linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "sets"
    )
    members = sets.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).filter("size > 1")
    members = folder.store(members.join(buckets, "bucket"), "buckets")
    pairs = members.filter("node <> centre").select("node", "centre").distinct()

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    shingles = folder.store(
        texts.join(wanted, "doc_id", "left_semi").mapInArrow(_set_batches, "node long, shingles array<long>").dropDuplicates(["node"]),
        "shingles",
    )
    common = F.size(F.array_intersect("shingles", "others"))
    first_links = folder.store(
        pairs.join(shingles, "node")
        .join(shingles.select(F.col("node").alias("centre"), F.col("shingles").alias("others")), "centre")
        .select(F.col("node").alias("a"), F.col("centre").alias("b"), common.alias("common"), (F.size("shingles") + F.size("others")).alias("both"))
        .filter(F.col("common") * 100 >= similarity_percent * (F.col("both") - F.col("common")))
        .select("a", "b"),
        "first-links",
    )

    # buckets of two are decided; larger ones are only where they span several groups
    labelled = members.filter("size > 2").join(components(first_links, folder), "node", "left").withColumn("label", F.coalesce("label", "node"))
    spanning = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        labelled.join(spanning.select("bucket"), "bucket")
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "label", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(shingles, "node")
    )
    more_links = dealt.groupBy("bucket", "low", "high").applyInPandas(
        lambda group: joining_links(group, similarity_percent), "a long, b long"
    )
    groups = components(first_links.union(more_links), folder)

    labels = sets.select("set_a", "set_b", "node").join(groups, "node", "left")
    labels = labels.select("set_a", "set_b", F.coalesce("label", "node").alias("component"))
    out = sketched.join(labels, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.least("component", "doc_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, folder: RunFolder, similarity_percent: int = 75) -> DataFrame:
    """One document of each group, with all its columns; repeated rows stay once."""
    groups = near_duplicate_groups(docs, folder, similarity_percent)
    kept = groups.filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])
