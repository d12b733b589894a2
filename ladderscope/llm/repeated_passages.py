"""Passages that occur more than once in a corpus, found with run-length indexes, and removed.

Every byte covered by a string of ``length`` bytes that also starts anywhere else goes, in
the same document or another one. Strings are judged on the input, never across documents.

1. *Anchors.* Of all byte runs of a fixed size inside a string, the one with the smallest hash
   is its anchor. Equal strings have equal anchors, so strings are compared only within an
   anchor's group. Neighbouring strings mostly share their anchor and form one segment.
2. *Copies.* Equal segments of a group are one variant; all strings of a variant that occurs
   twice are repeated. An anchor that occurs once ends here, and so does most of a corpus.
3. *Run-length index.* The texts of a group's variants get a Burrows-Wheeler transform. Within
   a run of equal letters, the longest match of a text position is one less than that of the
   position before it. So match lengths are measured at run ends alone, and streamed from
   there through the texts; where they reach ``length``, a string is repeated.
4. *Large groups.* A passage in very many documents, each with other text around it, makes a
   group that no task could hold. Its segments are cut again by longer anchors, which only the
   passage itself still shares, and in the end by whole strings, which need no index.

Memory is bounded by a block of text, a group, or one document, whichever is larger. Null texts
count as empty, equal rows are copies of each other, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder
from ladderscope.llm.words import mix

#: Bytes of text whose segments are found at once, and bytes of one index.
BLOCK_BYTES = 1 << 20
INDEX_BYTES = 1 << 20
#: Variants of more bytes than this are cut by longer anchors instead of indexed together.
GROUP_BYTES = 1 << 19
#: Text that one task indexes.
TASK_BYTES = 8 << 20
#: A variant with more than this share of all segments is joined apart from the others.
FREQUENT_SHARE = 20_000

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0xD1342543DE82EF95
_PIECE = ["id", "sub"]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    return np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8), offsets


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def segments(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int, powers: tuple) -> tuple[np.ndarray, ...]:
    """The segments of the texts ``data[bounds[i]:bounds[i + 1]]``.

    For each: its text, the place of its first string, its number of strings (each starts one
    byte after the one before), and hashes of its anchor and of all its bytes.
    """
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    up, down = powers
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[anchor:] - sums[:-anchor]) * down[: len(data) - anchor + 1])
    anchors = _smallest(hashes, length - anchor + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= bounds[text + 1]
    new, last = whole.copy(), whole.copy()
    # the next string has another anchor where its own starts with this string
    same = (anchors[1:] == anchors[:-1]) & (hashes[: len(anchors) - 1] != anchors[:-1]) & whole[1:] & whole[:-1]
    new[1:] &= ~same
    last[:-1] &= ~same
    starts, ends = np.flatnonzero(new), np.flatnonzero(last)
    counts = ends - starts + 1
    content = mix((sums[starts + counts + length - 1] - sums[starts]) * down[starts] + counts.astype(np.uint64), 3)
    return text[starts], starts, counts, anchors[starts].view(np.int64), content.view(np.int64)


def _cut(length: int, anchor: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(BLOCK_BYTES + length)
        for batch in batches:
            data, offsets = _buffers(batch.column("text"))
            row = 0
            while row < batch.num_rows:
                end = max(int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1, row + 1)
                low, high = int(offsets[row]), int(offsets[end])
                # a text longer than a block is cut in parts that share all but one byte of a string
                for start in range(low, max(high - length + 1, low + 1), BLOCK_BYTES):
                    stop = min(start + BLOCK_BYTES + length - 1, high)
                    bounds = np.clip(offsets[row : end + 1], start, stop) - start
                    text, at, *found = segments(data[start:stop], bounds, length, anchor, powers)
                    rows = pa.array(text + row)
                    columns = [batch.column(name).take(rows) for name in (*_PIECE, "copies")]
                    yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (at + start - offsets[text + row], *found))], names=_SEGMENT_NAMES)
                row = end

    return run


_SEGMENT_NAMES = [*_PIECE, "copies", "at", "strings", "anchor", "content"]
_SEGMENTS = ", ".join(f"{name} long" for name in _SEGMENT_NAMES)
_TEXTS = "anchor long, content long, copies long, large boolean, text binary"
_SPANS = "array<struct<at:long,strings:long>>"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """All suffixes in order, and ranks of their first 7, 21, 63, ... symbols (1 to 511)."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(7, dtype=np.int64)])
    key = np.zeros(size, dtype=np.int64)
    for k in range(7):
        key = key << 9 | padded[k : k + size]
    ranks, reach = [], 7
    while True:
        order = np.argsort(key)
        ordered = key[order]
        place = np.ones(size, dtype=np.int64)
        place[1:] += np.cumsum(ordered[1:] != ordered[:-1])
        rank = np.zeros(size + 1, dtype=np.int64)
        rank[order] = place
        ranks.append((reach, rank))
        if place[-1] == size:
            return order, ranks
        following = np.arange(size) + reach
        key = rank[:-1] << 42 | rank[np.minimum(following, size)] << 21 | rank[np.minimum(following + reach, size)]
        reach *= 3


def _common(one: np.ndarray, other: np.ndarray, symbols: np.ndarray, ranks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many symbols the suffixes at ``one`` and ``other`` share."""
    start, size = one, len(symbols)
    for reach, rank in reversed(ranks):
        for _ in range(2):
            equal = (rank[np.minimum(one, size)] == rank[np.minimum(other, size)]) * reach
            one, other = one + equal, other + equal
    padded = np.append(symbols, 0)
    going = np.ones(len(one), dtype=bool)
    for _ in range(6):
        going &= padded[np.minimum(one, size)] == padded[np.minimum(other, size)]
        one, other = one + going, other + going
    return one - start


def match_lengths(symbols: np.ndarray) -> np.ndarray:
    """For every position, the longest string from there that also starts at another one."""
    size = len(symbols)
    order, ranks = suffix_order(symbols)
    letters = np.where(order > 0, symbols[order - 1], -1)
    ends = np.flatnonzero(letters[1:] != letters[:-1])
    common = _common(order[ends], order[ends + 1], symbols, ranks)
    longest = np.zeros(size, dtype=np.int64)
    for sampled, outer in ((order[ends], order[-1]), (order[ends + 1], order[0])):
        reach = np.zeros(size, dtype=np.int64)
        reach[sampled] = sampled + common
        at = np.zeros(size, dtype=np.int64)
        at[sampled] = sampled
        # the first or last suffix of all has no neighbour on this side
        at[outer], reach[outer] = outer, outer
        np.maximum.accumulate(at, out=at)
        longest = np.maximum(longest, reach[at] - np.arange(size))
    return longest


def _lists(rows: np.ndarray, size: int, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    bounds = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], names=["at", "strings"])
    return pa.ListArray.from_arrays(pa.array(bounds), spans)


def _index(table: pa.Table, length: int) -> pa.RecordBatch:
    """Which strings of each variant also start elsewhere in these groups."""
    data, offsets = _buffers(table["text"].combine_chunks())
    sizes = np.diff(offsets)
    # one separator after each text; a match may run past it, but is only used up to there
    symbols = np.ones(sizes.sum() + len(sizes), dtype=np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    symbols[np.arange(len(owner)) + owner] = data[offsets[0] : offsets[-1]].astype(np.int64) + 2
    begins = offsets[:-1] - offsets[0] + np.arange(len(sizes))
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(symbols)) - begins[row]
    repeated = (match_lengths(symbols) >= length) & (place + length <= sizes[row])
    edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    spans = _lists(row[starts], len(sizes), place[starts], ends - starts)
    return pa.RecordBatch.from_arrays([*(table[name].combine_chunks() for name in ("anchor", "content")), spans], names=["anchor", "content", "spans"])


def _search(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            _, offsets = _buffers(batch.column("text"))
            edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if held and last != anchors[0]:
                edges = np.concatenate([[0], edges])
            start = 0
            # an index ends with the first group that fills it
            while (k := np.searchsorted(offsets[edges], offsets[start] + INDEX_BYTES - size)) < len(edges):
                yield _index(pa.Table.from_batches([*held, batch.slice(start, edges[k] - start)]), length)
                held, size, start = [], 0, edges[k]
            held.append(batch.slice(start))
            size, last = size + int(offsets[-1] - offsets[start]), anchors[-1]
        if held:
            yield _index(pa.Table.from_batches(held), length)

    return run


def _copy_texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = _buffers(batch.column("text"))
            texts = batch.column("text").cast(pa.large_binary())
            for row in range(batch.num_rows):
                wanted = batch.column("wanted").slice(row, 1).flatten()
                names = ["anchor", "content", "copies", "large", "at", "strings"]
                column = dict(zip(names, wanted.flatten()))
                text = texts[row].as_buffer()
                cut = [text.slice(a, n + length - 1).to_pybytes() for a, n in zip(column["at"].to_pylist(), column["strings"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*(column[name] for name in names[:4]), pa.array(cut, pa.binary())], names=[*names[:4], "text"])

    return run


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, of which ``groups`` has one row with its ``size``.

    Groups with more than one ``FREQUENT_SHARE``-th of all rows, so at most that many groups,
    are broadcast: their rows stay where they are instead of meeting in one task.
    """
    frequent = F.col(size) > total / FREQUENT_SHARE
    known = F.broadcast(groups.where(frequent))
    others = rows.join(known.select(*keys), keys, "left_anti").join(groups.where(~frequent), keys)
    return rows.join(known, keys).unionByName(others)


def repeated_strings(pieces: DataFrame, folder: RunFolder, length: int, anchors: tuple[int, ...]) -> DataFrame:
    """``id, sub, spans`` of the pieces that have repeated strings; a span is a run of starts.

    ``pieces`` has ``id, sub, text, copies``; ``anchors`` are the sizes of anchors to group by,
    ascending, the last one being ``length``.
    """
    anchor, *longer = anchors
    found = folder.store(pieces.mapInArrow(_cut(length, anchor), _SEGMENTS), f"segments-{anchor}")
    total = found.count()
    text_size = F.col("first.strings") + length - 1
    variants = found.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("segments"), F.min(F.struct(*_PIECE, "at", "strings")).alias("first")
    )
    groups = variants.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"), F.count(F.lit(1)).alias("variants"), F.min("copies").alias("fewest"), F.sum(text_size).alias("bytes")
    )
    shared = groups.where("occurrences > 1").drop("occurrences")
    variants = folder.store(_join_groups(variants, shared, ["anchor"], "variants", total), f"variants-{anchor}")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("at"), F.col("first.strings").alias("strings")))
    marks = variants.where("copies > 1").select("anchor", "content", "segments", whole.alias("spans"))

    compared, large = variants.where("variants > 1 and fewest = 1"), F.col("bytes") > GROUP_BYTES
    size, any_large = compared.agg(F.sum(text_size), F.max(large)).first()
    if size:
        wanted = F.struct("anchor", "content", F.least("copies", F.lit(2)).alias("copies"), large.alias("large"), "first.at", "first.strings")
        listed = compared.groupBy("first.id", "first.sub").agg(F.collect_list(wanted).alias("wanted"))
        texts = pieces.select(*_PIECE, "text").join(listed, _PIECE).select("text", "wanted")
        texts = folder.store(texts.mapInArrow(_copy_texts(length), _TEXTS), f"texts-{anchor}")
        small = texts.where("not large").select("anchor", "content", "text")
        small = small.repartition(1 + size // TASK_BYTES, "anchor").sortWithinPartitions("anchor")
        spans = small.mapInArrow(_search(length), f"anchor long, content long, spans {_SPANS}")
        if any_large:
            parts = texts.where("large").select(F.col("anchor").alias("id"), F.col("content").alias("sub"), "text", "copies")
            spans = spans.unionByName(repeated_strings(parts, folder, length, tuple(longer)).toDF("anchor", "content", "spans"))
        single = variants.where("copies = 1").select("anchor", "content", "segments")
        marks = marks.unionByName(spans.where(F.size("spans") > 0).join(single, ["anchor", "content"]))
    marks = folder.store(marks, f"marks-{anchor}")

    placed = F.transform("spans", lambda span: F.struct((span["at"] + F.col("at")).alias("at"), span["strings"].alias("strings")))
    marked = _join_groups(found.select(*_PIECE, "at", "anchor", "content"), marks, ["anchor", "content"], "segments", total)
    return marked.groupBy(*_PIECE).agg(F.flatten(F.collect_list(placed)).alias("spans"))


def _strip(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            spans = batch.column("spans")
            bounds, at, strings = spans.offsets.to_numpy(), *(field.to_numpy() for field in spans.values.flatten())
            removed, runs, kept = [], [], []
            for row in range(batch.num_rows):
                text = texts[row].as_py()
                places = slice(bounds[row], bounds[row + 1])
                order = np.argsort(at[places])
                starts = at[places][order]
                ends = np.maximum.accumulate(starts + strings[places][order] + length - 1)
                gaps = np.flatnonzero(starts[1:] > ends[:-1])
                starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
                edges = [0, *np.stack([starts, ends], axis=1).reshape(-1).tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(starts))
            sizes = pc.binary_length(texts).cast(pa.int64())
            columns = [batch.column("doc_id"), sizes, pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, folder: RunFolder, length: int = 400) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``n_spans`` counts the stretches that were removed, and ``kept`` holds the remaining bytes.
    ``length`` is at least 25.
    """
    pieces = docs.select(
        "doc_id", F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("id"), F.xxhash64("text", "doc_id").alias("sub"), "text", F.lit(1).cast("long").alias("copies")
    )
    spans = repeated_strings(pieces.drop("doc_id"), folder, length, (length * 8 // 25, length * 24 // 25, length))
    none = F.array().cast(_SPANS)
    marked = pieces.join(spans, _PIECE, "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    return marked.mapInArrow(_strip(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
