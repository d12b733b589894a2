"""How far the vocabulary of every source lies from other sources and from its language.

A term is a run of letters A-Z and characters beyond ASCII, with A-Z in lower case. Each
language keeps the terms that at least ``min_documents`` of its documents use. With smoothed
shares p and q (in billionths) of a term, ``(p - q)² / (p + q)`` says how differently two
groups use it. The audit lists, for every source of a language,

- ``pair``: every other source of the language with the sum over all kept terms, and
- ``term``: the terms it uses more than the language as a whole does, strongest first.

*Counting.* Terms are sorted and counted in tasks, some megabytes of text at a time, in
buckets by length: up to 8 bytes fill one 64-bit word and up to 16 bytes two, which a radix
sort puts in order 16 bits at a time. Longer terms are sorted as byte strings, in one bucket
per power of two of their length. Only the counts of distinct terms are shuffled.

*Comparing.* Terms of a language are dealt to as many groups as their number needs, so a
large language is no large task; each group returns one partial sum per pair of sources.

All arithmetic is exact. Null languages, sources and texts count as empty. A source without
terms still has its pairs; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder
from ladderscope.llm.words import text_buffers

#: Bytes of text whose terms are sorted at once.
BLOCK_BYTES = 8 << 20
#: Counts of kept terms that one comparing group takes, and terms it compares at once.
GROUP_ROWS = 200_000
COMPARED_TERMS = 2048

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"


def term_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of the texts ``data[bounds[i]:bounds[i + 1]]`` start and end."""
    inside = _LETTER[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit columns, the last one deciding first."""
    order = np.arange(len(columns[0]))
    for column in columns:
        for shift in (0, 16, 32, 48):
            digits = (column >> np.uint64(shift)).astype(np.uint16)
            if len(digits) and digits.min() != digits.max():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _packed(padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one big-endian number, filled up with zeros."""
    words = np.ndarray(len(padded) - 7, dtype=">u8", buffer=padded, strides=(1,))[starts].astype(np.uint64)
    unused = (8 * (8 - np.clip(sizes, 1, 8))).astype(np.uint64)
    return np.where(sizes > 0, words >> unused << unused, np.uint64(0))


def _runs(order: np.ndarray, keys: list[np.ndarray], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first member of every run of equal keys, its length and its number of owners."""
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    other = new.copy()
    ordered = owners[order]
    other[1:] |= ordered[1:] != ordered[:-1]
    firsts = np.flatnonzero(new)
    return order[firsts], np.diff(np.append(firsts, len(order))), np.add.reduceat(other.astype(np.int64), firsts)


def count_block(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> pa.Table:
    """Occurrences of every term in each group of texts, and how many of its texts have it."""
    starts, ends = term_spans(data, bounds)
    sizes = ends - starts
    owners = np.searchsorted(bounds, starts, side="right") - 1
    group = groups[owners].astype(np.uint64)
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    found = []
    upper = 8
    while len(sizes) and upper < 2 * max(int(sizes.max()), 8):
        at = np.flatnonzero((sizes <= upper) & (sizes > (upper // 2 if upper > 8 else 0)))
        if len(at):
            if upper <= 16:
                keys = [_packed(padded, starts[at] + k, sizes[at] - k) for k in range(upper - 8, -1, -8)]
                order = radix_order([*keys, group[at]])
            else:
                place = np.minimum(starts[at, None] + np.arange(upper), len(data) - 1)
                rows = np.where(np.arange(upper) < sizes[at, None], data[place], 0).astype(np.uint8)
                keys = [rows.view(f"S{upper}").reshape(-1)]
                order = np.argsort(keys[0], kind="stable")
                order = order[radix_order([group[at][order]])]
            firsts, counts, texts = _runs(order, [*keys, group[at]], owners[at])
            found.append((at[firsts], counts, texts))
        upper *= 2
    if not found:
        found = [(np.zeros(0, dtype=np.int64),) * 3]
    terms, counts, texts = (np.concatenate(part) for part in zip(*found))
    offsets = np.concatenate([[0], np.cumsum(sizes[terms])]).astype(np.int32)
    letters = data[np.repeat(starts[terms] - offsets[:-1], sizes[terms]) + np.arange(offsets[-1])]
    strings = pa.Array.from_buffers(pa.string(), len(terms), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    columns = [group[terms].astype(np.int64), strings, counts.astype(np.int64), texts.astype(np.int64)]
    return pa.table(columns, names=["group", "term", "n", "docs"])


def _long_text(data: np.ndarray, group: np.ndarray) -> pa.Table:
    """``count_block`` of one text, in pieces that end between terms."""
    pieces, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and _LETTER[data[end]] and _LETTER[data[end - 1]]:
            end += 1
        pieces.append(count_block(data[start:end], np.array([0, end - start]), group))
        start = end
    merged = pa.concat_tables(pieces).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "max")])
    return merged.select(["group", "term", "n_sum", "docs_max"]).rename_columns(["group", "term", "n", "docs"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        langs, sources = (batch.column(k).dictionary_encode() for k in (0, 1))
        pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        names, groups = np.unique(pairs, return_inverse=True)
        data, offsets = text_buffers(batch.column(2))
        row = 0
        while row < batch.num_rows:
            end = max(int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1, row + 1)
            block = _LOWER[data[offsets[row] : offsets[end]]]
            if len(block) > BLOCK_BYTES:
                table = _long_text(block, groups[row:end])
            else:
                table = count_block(block, offsets[row : end + 1] - offsets[row], groups[row:end])
            pair = names[table["group"].to_numpy()]
            lang = langs.dictionary.take(pa.array(pair // len(sources.dictionary)))
            source = sources.dictionary.take(pa.array(pair % len(sources.dictionary)))
            out = pa.table([lang, source, table["term"], table["n"], table["docs"]], names=["lang", "source", "term", "n", "docs"])
            yield from out.combine_chunks().to_batches()
            row = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of every term in each (lang, source), in ``docs`` documents."""
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    partial = texts.mapInArrow(_count_batches, COUNTS_SCHEMA)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 as decimal(20, 0))) div ({total} + 2 * terms)")


def _compare(sources: pa.Table, terms: pa.Table) -> pa.Table:
    """Sums over the given terms for every ordered pair of one language's sources."""
    names = sources["source"].combine_chunks()
    size = len(names)
    unused = sources["unused_share"].to_numpy()
    sums = np.zeros((size, size), dtype=np.int64)
    if terms.num_rows:
        term = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        source = pc.index_in(terms["source"].combine_chunks(), names).to_numpy()
        share = terms["share"].to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], source[order], share[order]
        for first in range(0, int(term[-1]) + 1, COMPARED_TERMS):
            low, high = np.searchsorted(term, [first, first + COMPARED_TERMS])
            count = int(term[high - 1]) + 1 - first
            shares = np.repeat(unused[:, None], count, axis=1)
            shares[source[low:high], term[low:high] - first] = share[low:high]
            for one in range(size):
                gap = shares[one + 1 :] - shares[one]
                sums[one, one + 1 :] += (gap * gap // (shares[one + 1 :] + shares[one])).sum(axis=1)
    sums += sums.T
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    lang = sources["lang"].combine_chunks().take(pa.array(one))
    columns = [lang, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])]
    return pa.table(columns, names=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, folder: RunFolder, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` as the module describes them."""
    everywhere = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns(
        {
            "lang_n": F.sum("n").over(everywhere),
            "lang_docs": F.sum("docs").over(everywhere),
            "counted": F.col("source") == F.min("source").over(everywhere),
        }
    )
    kept = folder.store(counts.where(F.col("lang_docs") >= min_documents).drop("docs", "lang_docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("counted").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    sources = folder.store(
        sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"]),
        "sources",
    )
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total"))

    groups = 1 + kept.count() // GROUP_ROWS
    unused = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1).alias("unused_share")
    dealt = sources.select("lang", "source", unused, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    terms = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(groups)).cast("int").alias("part"))
    pairs = (
        dealt.groupBy("lang", "part")
        .cogroup(terms.groupBy("lang", "part"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    strongest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (
        shares.withColumn("lang_share", _share("lang_n", "lang_total"))
        .where("share > lang_share")
        .selectExpr("lang", "source", "term as item", "(share - lang_share) * (share - lang_share) div (share + lang_share) as value")
        .withColumn("rank", F.row_number().over(strongest))
        .where(F.col("rank") <= top_terms)
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", F.row_number().over(strongest))
        .withColumn("part", F.lit("pair"))
        .select(*columns)
        .unionByName(above.withColumn("part", F.lit("term")).select(*columns))
    )
