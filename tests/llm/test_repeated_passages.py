"""Repeated passages against a dictionary of all strings. All texts are made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ladderscope.llm import repeated_passages
from ladderscope.llm.repeated_passages import match_lengths, remove_repeats
from ladderscope.llm.storage import RunFolder

LENGTH = 50
# the last columns have names that the operator uses inside
DOCS = "doc_id long, text string, id long, sub string, copies int"


def expected(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + LENGTH] for text in data for i in range(len(text) - LENGTH + 1))
    out = []
    for text in data:
        gone = np.zeros(len(text) + 2, dtype=np.int8)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i + 1 : i + LENGTH + 1] = 1
        kept = bytes(byte for byte, flag in zip(text, gone[1:]) if not flag)
        out.append((len(text), len(text) - len(kept), int((np.diff(gone) == 1).sum()), kept))
    return out


def documents() -> list[str | None]:
    rng = random.Random(3)

    def prose(size: int) -> str:
        return "".join(rng.choice("abcdefgh é") for _ in range(size))

    passage, base = prose(90), prose(700)
    around = [prose(rng.randint(0, 80)) + passage + prose(rng.randint(0, 80)) for _ in range(60)]
    near = [base[:k] + "#" + base[k + 1 :] for k in rng.sample(range(700), 12)]
    odd = [None, "", "a", "b" * LENGTH, "c" * (LENGTH + 1), "ab" * 200, prose(LENGTH - 1), prose(3000)]
    touching = [base[:LENGTH] + passage[:LENGTH] + "!"]
    return [*around, *near, *odd, *touching, base, base, odd[-2] + "x", "\0" * 60 + base[-60:]]


@pytest.mark.parametrize("group_bytes", [1 << 19, 1000])
def test_documents_lose_what_a_dictionary_finds_twice(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    texts = documents()
    docs = spark.createDataFrame([(i or None, text, 1, "x", 2) for i, text in enumerate(texts)], DOCS)
    found = remove_repeats(docs, RunFolder(spark, "test"), LENGTH).collect()
    assert Counter((row.doc_id, *row[1:4], bytes(row.kept)) for row in found) == Counter(
        (i or None, *result) for i, result in enumerate(expected(texts))
    )


def test_segments_cover_every_string_once():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 101, 5000, dtype=np.uint8)
    powers = repeated_passages._powers(6000)
    whole = repeated_passages.segments(text, np.array([0, 5000]), LENGTH, 20, powers)
    covered = np.concatenate([np.arange(at, at + strings) for at, strings in zip(whole[1], whole[2])])
    assert covered.tolist() == list(range(5000 - LENGTH + 1))


def test_match_lengths_equal_those_of_all_pairs():
    rng = np.random.default_rng(1)
    text = rng.integers(2, 5, 300)
    text[200:260] = text[10:70]

    def common(i: int, j: int) -> int:
        size = 0
        while max(i, j) + size < 300 and text[i + size] == text[j + size]:
            size += 1
        return size

    assert match_lengths(text).tolist() == [max(common(i, j) for j in range(300) if j != i) for i in range(300)]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS), RunFolder(spark, "test")).count() == 0
