"""The language model's parts against plain sums, and its gain on held-out texts of invented
languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderscope.llm import language_model as lm
from ladderscope.llm.storage import RunFolder


def test_fitted_words_are_where_the_contrast_with_noise_is_best():
    rng = np.random.default_rng(1)
    fixed = rng.normal(0, 0.5, (40, 5))
    real, noise = rng.poisson(3, (6, 40)).astype(float), rng.uniform(1, 30, (6, 40))
    vectors = lm.fit_words(real, noise, np.full((6, 40), -2.0), fixed)

    def value(vector, word):
        score = fixed @ vector - 2.0
        return -real[word] @ np.log1p(np.exp(-score)) - noise[word] @ np.log1p(np.exp(score)) - lm.PRIOR / 2 * vector @ vector

    for word, vector in enumerate(vectors.astype(float)):
        others = [vector + rng.normal(0, 0.1, 5) for _ in range(50)]
        assert all(value(vector, word) > value(other, word) for other in others)


def test_word_probabilities_of_a_class_sum_to_one():
    rng = np.random.default_rng(2)
    model = lm.ClassModel(*(rng.normal(0, 0.5, (lm.CLASSES, lm.DIMENSIONS)).astype(np.float32) for _ in range(2)), np.zeros(lm.CLASSES))
    assert np.exp(model.log_probabilities()).sum(axis=1) == pytest.approx(1)
    suffix, counts = np.array([3, 7, 3]), np.array([20, 30, 40])
    owners = np.arange(6)[::-1] + lm.CLASSES
    vectors = rng.normal(0, 0.1, (6, lm.DIMENSIONS + 1)).astype(np.float32)
    fitted = pa.table({"owner": owners, "vector": pa.array(list(vectors)), "log_sum": np.zeros(6, np.float32)})
    totals = np.ones(lm.SUFFIX_CLASSES)
    # class 3 has two learned words, one of 5 occurrences without vectors, and one part for unseen words
    totals[3] += 21 + 41 + 6
    totals[7] += 31
    words = lm._word_model(fitted, model, suffix, counts, totals)
    for context in (0, 600):
        offered = [(counts[w] + 1) * np.exp(model.before[context] @ words.tilt[w][:-1] + words.tilt[w][-1]) for w in (0, 2)]
        assert words.class_sums[context, 3] == pytest.approx(sum(offered) + 6 + 1, rel=1e-4)


def test_more_text_gives_more_words_vectors_of_their_own_and_better_scores(spark, monkeypatch):
    rng = random.Random(5)
    # all words end alike, so only vectors of their own tell rarer words' languages apart
    languages = [[f"{letter}{k}xx" for k in range(600)] for letter in "ab"]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=1000))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def held_out_score():
        return lm.score_documents(docs, RunFolder(spark, "tests")).where("held_out").agg(F.sum("score")).first()[0]

    learned = held_out_score()
    monkeypatch.setattr(lm, "LEARNED_COUNT", 10**9)
    # half of the words stand beside a frequent word that tells the language, worth log10(2) of about 3 each
    assert learned > 0.97 * held_out_score()

    monkeypatch.undo()
    words, suffixes = np.arange(5000, dtype=np.uint64), np.zeros(5000, dtype=np.int64)
    sizes = [(lm.Lexicon.of(words, scale * 20_000 // (np.arange(5000) + 10), suffixes).learned >= 0).sum() for scale in (1, 2, 4)]
    assert sizes[0] < sizes[1] < sizes[2]
