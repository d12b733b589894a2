"""The source audit against plain Python. All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ladderscope.llm import source_divergence
from ladderscope.llm.source_divergence import audit_sources
from ladderscope.llm.storage import RunFolder

# the last columns have names that the operator uses inside
DOCS = "doc_id long, text string, lang string, source string, term string, n long, part int, total long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    used, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = set()
    for lang, documents in having.items():
        kept = [term for term, count in documents.items() if count >= min_documents]
        own = {source: counts for (of, source), counts in used.items() if of == lang}

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        def gap(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        share, q = {source: shares(counts) for source, counts in own.items()}, shares(sum(own.values(), Counter()))
        for source, p in share.items():
            pairs = [(other, sum(gap(p[t], r[t]) for t in kept)) for other, r in share.items() if other != source]
            terms = [(t, gap(p[t], q[t])) for t in kept if own[source][t] and p[t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:last]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def documents() -> list[tuple]:
    rng = random.Random(2)
    words = ["a", "Zeit", "eightsix", "ninechars", "İstanbul", "straße", "sixteenletterswd", "seventeenletters1", "seventeenlettersx", "x" * 70, "é" * 300]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(150)]
    texts += [None, "", "123 !?", "A-a_a", "one-of-a-kind", " ".join(words) * 40]
    rows = [(i, text, ["en", "de", None][i % 3], ["web", "book", "", None, "news"][i % 5], "x", 1, 2, 3) for i, text in enumerate(texts)]
    return [*rows, rows[0], (900, "42", "nb", "silent", *rows[0][4:]), (901, None, "nb", "mute", *rows[0][4:]), (902, "a", "xx", "alone", *rows[0][4:])]


@pytest.mark.parametrize("group_rows", [200_000, 3])
def test_the_audit_equals_plain_python(spark, monkeypatch, group_rows):
    monkeypatch.setattr(source_divergence, "GROUP_ROWS", group_rows)
    rows = documents()
    found = [tuple(row) for row in audit_sources(spark.createDataFrame(rows, DOCS), RunFolder(spark, "test"), 5, 4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 5, 4)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 64)
    text = " ".join(["alpha", "beta", "x" * 100, "alpha"] * 20)
    table = source_divergence._long_text(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0]))
    counted = {row["term"]: (row["n"], row["docs"]) for row in table.to_pylist()}
    assert counted == {"alpha": (40, 1), "beta": (20, 1), "x" * 100: (20, 1)}


def test_an_empty_table_gives_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], DOCS), RunFolder(spark, "test")).count() == 0
