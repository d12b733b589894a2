"""Benchmark decontamination with an Aho-Corasick automaton.

Texts of test items and documents are normalised alike: letters A-Z in lower case, words
made of letters, digits and all characters beyond ASCII, one space between words. Every
run of ``WINDOW_WORDS`` words of an item is a pattern (a shorter item is one pattern), and
one automaton over all patterns scans each document once. Matches are mapped back to the
document's words and to character offsets of the original text.

The items are dealt into blocks of about ``BLOCK_BYTES``, so no task holds more patterns
than that at once. A usual set of benchmarks is one block and one pass; each further block
is a further pass over the documents that adds to what earlier ones found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_automata: dict[int, ahocorasick.Automaton] = {}

_SCHEMA = "n_words long, hits array<long>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """The text's normalised words; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def build_automaton(items: list[tuple[str | None, str | None]]) -> ahocorasick.Automaton | None:
    """An automaton over all windows of (item id, text) pairs; None without any words.

    A pattern's value is its number of words and the ids of the items that hold it.
    """
    owners: dict[bytes, tuple[int, set[str | None]]] = {}
    for item, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            window = words[k : k + WINDOW_WORDS]
            owners.setdefault(b" ".join(window), (len(window), set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, value in owners.items():
        # bytes as characters of the same number; the spaces keep matches on word borders
        automaton.add_word(f" {pattern.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton | None, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Ranges of words inside matched windows, merged and ascending, and the matched items."""
    if automaton is None or not words:
        return [], set()
    line = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(line.decode("latin-1")))
    if not matches:
        return [], set()
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in matches])
    items = set().union(*(owners for _, (_, owners) in matches))
    return merged(sorted((int(e) - size, int(e)) for e, (_, (size, _)) in zip(ends, matches, strict=True))), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in ranges:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of ranges of its words."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in ranges]


def _scanner(block: int, items: list[tuple[str | None, str | None]]):
    key = hash((block, tuple(items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _automata:
            _automata.clear()
            _automata[key] = build_automaton(items)
        automaton = _automata[key]
        for batch in batches:
            row, texts, earlier_hits, earlier_items = (batch.column(k) for k in range(4))
            counts, hits, found = [], [], []
            for text, old_hits, old_items in zip(texts, earlier_hits, earlier_items, strict=True):
                words = normal_words(text.as_py())
                ranges, names = scan(automaton, words)
                old = old_hits.as_py()
                if old:
                    ranges = merged(sorted([*ranges, *zip(old[::2], old[1::2], strict=True)]))
                counts.append(len(words))
                hits.append([x for r in ranges for x in r])
                found.append(sorted({*old_items.as_py(), *(str(n) for n in names if n is not None)}))
            yield pa.RecordBatch.from_arrays(
                [row, texts, pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))],
                names=["row", "text", "n_words", "hits", "items"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, folder: RunFolder) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    further columns are ignored. ``n_hit`` counts the words inside any occurrence of an
    item's window, ``items`` lists the ids of these items sorted as strings, and ``hits``
    holds the hit ranges of words as start, end, start, end, ... (see ``original_spans``).
    An item without an id marks words but has no name to list; rows that repeat an id are
    one item. Null texts have no words.
    """
    return _scan_rows(docs.select("doc_id", "text"), benchmark, folder).select("row.doc_id", "text", "n_words", "n_hit", "items", "hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, folder: RunFolder) -> DataFrame:
    """The rows of ``docs`` that are not ``contaminated``, with all their columns."""
    clean = _scan_rows(docs, benchmark, folder).filter(~contaminated())
    return clean.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _scan_rows(docs: DataFrame, benchmark: DataFrame, folder: RunFolder) -> DataFrame:
    """The hits of every text; ``row`` holds the other columns."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        "text",
        F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted(((r.item_id, r.text) for r in own.toLocalIterator()), key=str)
        if block:
            found = folder.store(found, "hits").drop("n_words")
        row = found.schema["row"].dataType.simpleString()
        found = found.mapInArrow(_scanner(block, rows), f"row {row}, text string, {_SCHEMA}")
    ends = F.filter("hits", lambda _, k: k % 2 == 1)
    starts = F.filter("hits", lambda _, k: k % 2 == 0)

    def total_of(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    return found.select("row", "text", "n_words", (total_of(ends) - total_of(starts)).alias("n_hit"), "items", "hits")


def contaminated() -> Column:
    """At least a twentieth of the document's words were hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
