"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of the first d turns (role and text) is a node of depth d, below the
root that holds no turn. A conversation is a member of every node that it begins with.

*Truncation peeling.* Conversations are sorted by their turns, so members of a node stand
together. Starting from the greatest depth, the conversations that end there join the nodes
that survived from below, the last turn of all is stripped, and those that are now equal are
grouped again with their sums. Every node is found and finished in this one pass.

*In parts.* Tasks peel ranges of the sorted conversations. Only the nodes on the paths of a
range's first and last conversation can have members in other ranges; these two paths stay
open, and one last small pass over all of them finishes their nodes. Equal conversations are
one row from the start, and a turn is shuffled as a hash and a word count, never as text.
One conversation's turns are one row.

Turns are ordered by number, null first; those with equal numbers by a hash of their content.
Null roles and texts count as empty, rows without a conversation id are left out, and
without conversations there is no node, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that one task peels; more where that would leave too many open paths.
TASK_TURNS = 20_000
#: Conversation ids that are joined to one text before it is hashed.
JOINED_IDS = 100_000

_NO_MEMBER = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_OPEN = "task int, side int, path binary, words array<int>, n array<long>, low array<long>, kids array<long>, leaves array<long>, saved array<long>, ends array<string>"
_PEELED = f"{_NODE}, {_OPEN}"


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, its turns as 16 bytes each (``path``) and their numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        F.struct(
            "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")
        ).alias("said"),
    )
    listed = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    said = F.coalesce("said", F.array().cast("array<struct<turn:long,id:string,words:int>>"))
    return (
        conversations.where("conv_id is not null").select("conv_id").distinct().join(listed, "conv_id", "left").select(
            F.col("conv_id").cast("long"), F.unhex(F.array_join(said["id"], "")).alias("path"), said["words"].alias("words")
        )
    )


def _runs(values: pa.Array) -> np.ndarray:
    """Where the runs of equal values begin, and the end of the last one."""
    changed = pc.not_equal(values.slice(1), values.slice(0, len(values) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(values)]])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, JOINED_IDS):
            part = batch.slice(start, JOINED_IDS)
            bounds = _runs(part.column(0))
            ids = part.column(1)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), ids.cast(pa.string()))
            first = pa.array(bounds[:-1])
            columns = [part.column(0).take(first), ids.take(first), pa.array(np.diff(bounds)), pc.binary_join(lists, ",")]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "low", "n", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        done = []
        for key, low, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[0] == key:
                held = (*held[:2], held[2] + n, held[3])
                held[3].update(b",")
            else:
                done += [held] if held else []
                held = (key, low, n, hashlib.sha256())
            held[3].update(ids.encode())
        yield _digests(done)
    yield _digests([held] if held else [])


def _digests(groups: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([group[1] for group in groups], pa.int64()), pa.array([group[2] for group in groups], pa.int64())]
    ends = pa.array([group[3].hexdigest() for group in groups], pa.string())
    return pa.RecordBatch.from_arrays([*columns, ends], names=["low", "n", "ends"])


def distinct_conversations(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: their number, smallest id, and SHA-256 of all their ids.

    Ids are joined to texts in ranges, so only those texts of a large group meet in one task,
    which hashes them one after the other.
    """
    keyed = paths.select(F.md5("path").alias("key"), "conv_id")
    joined = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = joined.mapInArrow(_join_ids, "key string, low long, n long, ids string")
    groups = joined.repartition("key").sortWithinPartitions("key", "low").mapInArrow(_digest, "low long, n long, ends string")
    return paths.join(groups, F.col("conv_id") == F.col("low")).select("path", "words", "n", "low", "ends")


@dataclass
class Trie:
    """Sorted paths and the nodes on them.

    Path ``i`` has the places ``at[i]`` (its root) to ``at[i + 1] - 1`` (all its turns).
    ``node[place]`` is the first place that holds the same node; sums stand there.
    """

    at: np.ndarray
    depth: np.ndarray
    node: np.ndarray
    words: np.ndarray
    n: np.ndarray
    low: np.ndarray
    kids: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    ends: np.ndarray

    def peel(self, open_nodes: np.ndarray) -> np.ndarray:
        """Finish all nodes but the open ones, the deepest first; returns their places."""
        places = np.flatnonzero((self.node == np.arange(len(self.node))) & ~open_nodes)
        places = places[np.argsort(-self.depth[places], kind="stable")]
        levels = np.concatenate([np.flatnonzero(np.diff(self.depth[places], prepend=-1)), [len(places)]])
        for start, end in zip(levels[:-1], levels[1:]):
            here = places[start:end]
            self.leaves[here] += self.kids[here] == 0
            self.saved[here] += (self.n[here] - 1) * self.words[here]
            here = here[self.depth[here] > 0]
            above = self.node[here - 1]
            for sums, values in ((self.n, self.n), (self.leaves, self.leaves), (self.saved, self.saved)):
                np.add.at(sums, above, values[here])
            np.add.at(self.kids, above, 1)
            np.minimum.at(self.low, above, self.low[here])
        return places


def _flat(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind)


def build_trie(paths: pa.Array, words: pa.Array, sums: dict[str, np.ndarray] | None = None) -> Trie:
    """The trie of sorted paths; ``sums`` holds what is known of their places already."""
    sizes = pc.binary_length(paths).to_numpy().astype(np.int64) // 16
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    turns = np.frombuffer(b"".join(paths.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    both = np.minimum(sizes[1:], sizes[:-1])
    begin = np.concatenate([[0], np.cumsum(both)])
    step = np.arange(begin[-1]) - np.repeat(begin[:-1], both)
    differ = (turns[np.repeat(firsts[1:-1], both) + step] != turns[np.repeat(firsts[:-2], both) + step]).any(axis=1)
    breaks = np.append(np.flatnonzero(differ), begin[-1])
    common = np.minimum(breaks[np.searchsorted(breaks, begin[:-1])] - begin[:-1], both)

    node = np.arange(at[-1])
    for path, shared in enumerate(common.tolist(), start=1):
        node[at[path] : at[path] + shared + 1] = node[at[path - 1] : at[path - 1] + shared + 1]
    depth = np.arange(at[-1]) - np.repeat(at[:-1], sizes + 1)
    counted = np.zeros(at[-1], dtype=np.int64)
    counted[depth > 0] = _flat(words)
    trie = Trie(at, depth, node, counted, *(np.zeros(at[-1], dtype=np.int64) for _ in range(5)), np.full(at[-1], "", dtype=object))
    trie.low[:] = _NO_MEMBER
    if sums:
        for name in ("n", "kids", "leaves", "saved"):
            np.add.at(getattr(trie, name), node, sums[name])
        np.minimum.at(trie.low, node, sums["low"])
        known = np.flatnonzero(sums["ends"] != "")
        trie.ends[node[known]] = sums["ends"][known]
    return trie


def _node_columns(trie: Trie, places: np.ndarray, open_nodes: np.ndarray) -> dict[str, pa.Array]:
    above = trie.node[np.maximum(places - 1, 0)]
    unknown = (trie.depth[places] == 0) | open_nodes[above]
    ends = np.where(trie.ends[places] == "", _NO_ENDS, trie.ends[places])
    return {
        "conv_id": pa.array(trie.low[places]),
        "depth": pa.array(trie.depth[places]),
        "parent_conv_id": pa.array(trie.low[above], mask=unknown),
        "n_convs": pa.array(trie.n[places]),
        "n_children": pa.array(trie.kids[places]),
        "n_leaves": pa.array(trie.leaves[places]),
        "saved_tokens": pa.array(trie.saved[places]),
        "ends_sha256": pa.array(ends, type=pa.string()),
    }


def _table(columns: dict[str, pa.Array], schema: pa.Schema) -> list[pa.RecordBatch]:
    rows = len(next(iter(columns.values())))
    arrays = [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.Table.from_arrays(arrays, schema=schema).to_batches()


_LONGS = pa.list_(pa.int64())
_NODE_FIELDS = [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
_NODE_FIELDS.append(("ends_sha256", pa.string()))
_PLACE_FIELDS = [("task", pa.int32()), ("side", pa.int32())]
_OPEN_FIELDS = [("path", pa.binary()), ("words", pa.list_(pa.int32())), *((name, _LONGS) for name in ("n", "low", "kids", "leaves", "saved"))]
_PEELED_SCHEMA = pa.schema([*_NODE_FIELDS, *_PLACE_FIELDS, *_OPEN_FIELDS, ("ends", pa.list_(pa.string()))])
_FINAL_SCHEMA = pa.schema([*_NODE_FIELDS, *_PLACE_FIELDS])


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes of one range of paths; its first and last path go on as open ones."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    path, words = (table[name].combine_chunks() for name in ("path", "words"))
    trie = build_trie(path, words)
    last = trie.at[1:] - 1
    trie.n[last], trie.low[last] = table["n"].to_numpy(), table["low"].to_numpy()
    trie.ends[last] = table["ends"].to_numpy(zero_copy_only=False)

    begin, end = slice(0, trie.at[1]), slice(trie.at[-2], trie.at[-1])
    open_nodes = np.zeros(len(trie.node), dtype=bool)
    open_nodes[trie.node[end]] = True
    on_last = open_nodes.copy()
    open_nodes[begin] = True
    on_last[begin] = False
    places = trie.peel(open_nodes)
    above = trie.node[np.maximum(places - 1, 0)]
    task, known = TaskContext.get().partitionId(), ~open_nodes[above]
    yield from _table(
        {
            **_node_columns(trie, places, open_nodes),
            "task": pa.array(np.full(len(places), task), mask=known),
            "side": pa.array(on_last[above].astype(np.int32), mask=known),
        },
        _PEELED_SCHEMA,
    )
    for side, row, places in [(0, 0, np.arange(trie.at[1])), (1, table.num_rows - 1, trie.node[end])][: min(table.num_rows, 2)]:
        own = on_last[places] if side else np.ones(len(places), dtype=bool)
        sums = {name: np.where(own, getattr(trie, name)[places], 0) for name in ("n", "kids", "leaves", "saved")}
        sums["low"] = np.where(own, trie.low[places], _NO_MEMBER)
        columns = {name: pa.array([values.tolist()], type=_LONGS) for name, values in sums.items()}
        ends = pa.array([np.where(own, trie.ends[places], "").tolist()], type=pa.list_(pa.string()))
        opened = {"task": pa.array([task]), "side": pa.array([side]), "path": path.slice(row, 1), "words": words.slice(row, 1), "ends": ends}
        yield from _table({**opened, **columns}, _PEELED_SCHEMA)


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes on all open paths, and tell every range who its open nodes are."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    table = table.take(pa.array(sorted(range(table.num_rows), key=table["path"].to_pylist().__getitem__))).combine_chunks()
    column = {name: table[name].combine_chunks() for name in table.column_names}
    sums = {name: _flat(column[name], object if name == "ends" else np.int64) for name in ("n", "low", "kids", "leaves", "saved", "ends")}
    trie = build_trie(column["path"], column["words"], sums)
    none_open = np.zeros(len(trie.node), dtype=bool)
    yield from _table(_node_columns(trie, trie.peel(none_open), none_open), _FINAL_SCHEMA)
    rows = pa.array(np.repeat(np.arange(table.num_rows), np.diff(trie.at)))
    names = {"task": column["task"].take(rows), "side": column["side"].take(rows)}
    yield from _table({**names, "depth": pa.array(trie.depth), "parent_conv_id": pa.array(trie.low[trie.node])}, _FINAL_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame, folder: RunFolder) -> DataFrame:
    """One row per node of the trie of all ``conversations``, including those without ``turns``.

    ``conv_id`` is the smallest member and names the node together with ``depth``;
    ``n_leaves`` and ``saved_tokens`` cover all nodes below it and itself. A node that n
    conversations share saves the words of its last turn n - 1 times. ``ends_sha256`` is the
    digest of the ids of conversations that end there, ascending and joined by commas.
    """
    paths = folder.store(conversation_paths(turns, conversations), "paths")
    count = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = 1 + count // max(TASK_TURNS, isqrt(count))
    ranges = distinct_conversations(paths).repartitionByRange(parts, "path").sortWithinPartitions("path")
    peeled = folder.store(ranges.mapInArrow(_peel_range, _PEELED), "peeled")
    opened = peeled.where("path is not null").select(*[name for name in _PEELED_SCHEMA.names[len(_NODE_FIELDS) :]])
    final = folder.store(opened.repartition(1).mapInArrow(_peel_open, f"{_NODE}, task int, side int"), "open-nodes")
    nodes = [name for name, _ in _NODE_FIELDS]
    open_parents = final.where("task is not null").select("task", "side", (F.col("depth") + 1).alias("depth"), F.col("parent_conv_id").alias("open_parent"))
    below_open = peeled.where("path is null and task is not null").join(open_parents, ["task", "side", "depth"])
    return (
        peeled.where("path is null and task is null").select(*nodes)
        .unionByName(below_open.withColumn("parent_conv_id", F.col("open_parent")).select(*nodes))
        .unionByName(final.where("task is null").select(*nodes))
    )
