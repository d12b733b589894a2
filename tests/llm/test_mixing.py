"""The mix against a plain Python version that sorts all documents. All texts are made up."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest

from ladderscope.llm import mixing
from ladderscope.llm.storage import RunFolder


def _level(docs, target):
    """The level at which expected copies meet the target, found by halving."""
    low, high = 0.0, 2.0
    for _ in range(100):
        level = (low + high) / 2
        taken = sum(min(2.0, level * (d.size.bit_length() + 1)) * d.size for d in docs)
        low, high = (level, high) if taken < target else (low, level)
    return low


def _taken(docs, target):
    """How often each document is taken, by sorting the whole source."""
    level = _level(docs, target)
    copies, ranked = {}, []
    for d in docs:
        expected = min(2.0, level * (d.size.bit_length() + 1))
        copies[d.doc_id] = int(expected + 1e-6)
        share = expected - copies[d.doc_id]
        if share > 1e-6:
            ranked.append((d.u / (1 - d.u) / (share / (1 - share)), d.size, d.doc_id, share * d.size))
    left = sum(r[3] for r in ranked)
    for _, size, doc_id, _ in sorted(ranked):
        if size / 2 > left:
            break
        copies[doc_id] += 1
        left -= size
    return copies


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * 37 % 300 if i % 10 else 0), [None, "a", "b", "b", "b", "b"][i % 6]) for i in range(3000)]
    return spark.createDataFrame([*rows, (3000, "long " * 5000, "a"), (3001, None, "only empty")], "doc_id long, text string, source string")


def test_the_mix_equals_a_sorted_pareto_sample(spark, docs):
    folder = RunFolder(spark, "tests")
    measured = sorted(mixing.measure(docs, folder).collect(), key=lambda r: r.source or "")
    mixed = {r.doc_id: r for r in mixing.mixed_sizes(docs, folder).collect()}
    assert len(mixed) == 3002
    for _, rows in groupby(measured, key=lambda r: r.source or ""):
        rows = list(rows)
        want = _taken(rows, mixed[rows[0].doc_id].target)
        assert {r.doc_id: mixed[r.doc_id].taken for r in rows} == {r.doc_id: want[r.doc_id] * r.size for r in rows}
        target, taken = mixed[rows[0].doc_id].target, sum(mixed[r.doc_id].taken for r in rows)
        assert abs(taken - target) <= max(r.size for r in rows)


def test_long_documents_are_taken_more_often_and_reruns_agree(spark, docs):
    first, second = (Counter(r.doc_id for r in mixing.mix(docs, RunFolder(spark, "tests")).collect()) for _ in range(2))
    assert first == second and max(first.values()) <= 2
    sizes = {r.doc_id: r.size for r in mixing.measure(docs.where("source = 'b'"), RunFolder(spark, "tests")).collect()}
    short = [first[d] for d, size in sizes.items() if 0 < size < 16]
    long = [first[d] for d, size in sizes.items() if size > 200]
    assert sum(long) / len(long) > 1.2 * sum(short) / len(short)
