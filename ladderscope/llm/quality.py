"""Quality rules: isolation forests over rule statistics of every document.

Rule statistics (symbols per word, repeated lines and windows, capitals, ...) describe
each text. Every statistic has an isolation forest: random splits isolate an unusual value
after few steps, so short paths mark anomalous documents. Forests and thresholds come from
labelled documents. The trees grow on good ones and a few poor ones; on others, held out
from the trees, a forest's threshold is the highest one that rejects almost only poor
documents. A statistic that does not tell them apart so rejects nothing, and where no
document is labelled only the base rules reject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder
from ladderscope.llm.words import Chunk, chunks, mix, span_hashes, windows

#: Labelled documents that the forest is fitted on at most, chosen by a hash of the id.
LABELLED_ROWS = 40_000
TREES = 50
TREE_ROWS = 256
#: Poor documents among the rows that a tree sees.
POOR_SHARE = 0.04
#: Good documents among those that a threshold rejects, at most.
GOOD_AMONG_REJECTED = 0.005
#: Base rules: fewest words, and most percent of words in repeated windows of three.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits"]
FEATURES = ["symbols_per_word", "chars_per_word", "dup_line_share", "repeat_word_share", "capital_share", "marks_per_word", "digit_share"]


def _byte_class(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS = _byte_class("#*$%&|<>")
_CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_class("0123456789")
_MARKS = _byte_class("!?\"'()[]{}=_~^@/\\+;:")
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _lengths(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[firsts[1:]] - sums[firsts[:-1]]


def _repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its text hold an equal one, and does it hold one further left?"""
    own = mix(keys ^ mix(texts.astype(np.uint64)))
    order = np.argsort(own)
    sorted_keys = own[order]
    firsts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(own) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(firsts, len(own)))
    any_equal, later = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    any_equal[order] = np.repeat(sizes > 1, sizes)
    if len(own):
        later[order] = order != np.repeat(np.minimum.reduceat(order, firsts), sizes)
    return any_equal, later


def statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text of a chunk."""
    data, bounds, n = chunk.data, chunk.bounds, len(chunk.rows)
    words, texts = chunk.hashes(), chunk.texts_of_words
    # every white space character is one byte
    spaces = np.diff(bounds) - _lengths(chunk.ends - chunk.starts, chunk.firsts)
    inner_bytes = _per_text(~_FIRST_BYTES[data], bounds)

    runs, at = windows(words, chunk.firsts, 3)
    twice = at[_repeats(runs, texts[at])[0]]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[twice + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = np.where((data[ends - 1] == 0x0A) & (ends > starts), ends - 1, ends)
    full = np.searchsorted(chunk.starts, ends) > np.searchsorted(chunk.starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    repeated = _repeats(span_hashes(data, starts, ends), owner)[1]

    return {
        "n_words": chunk.counts,
        "word_chars": np.diff(bounds) - spaces - inner_bytes,
        "n_symbols": _per_text(_SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(owner[repeated], minlength=n),
        "n_repeat_words": np.bincount(texts[covered], minlength=n),
        "n_lines": np.bincount(owner, minlength=n),
        "n_capitals": _per_text(_CAPITALS[data], bounds),
        "n_marks": _per_text(_MARKS[data], bounds),
        "n_digits": _per_text(_DIGITS[data], bounds),
    }


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            found = statistics(chunk)
            ids = batch.column(0).slice(chunk.rows.start, len(chunk.rows))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(found[c].astype(np.int64)) for c in COUNTS]], names=["doc_id", *COUNTS])


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that do not depend on a text's length, one row per text."""
    c = {k: v.astype(np.float64) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack(
        [
            c["n_symbols"] / words,
            c["word_chars"] / words,
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_repeat_words"] / words,
            c["n_capitals"] / chars,
            c["n_marks"] / words,
            c["n_digits"] / chars,
        ]
    )


def expected_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``rows`` rows."""
    n = np.maximum(np.asarray(rows, dtype=np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees over one statistic; node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``."""

    inner: np.ndarray
    split: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(cls, draw: Callable[[], np.ndarray], rng: np.random.Generator) -> IsolationForest:
        """Grow ``TREES`` trees; ``draw()`` gives the values that one tree sees."""
        depth = int(np.ceil(np.log2(TREE_ROWS)))
        shape = (TREES, 2 ** (depth + 1) - 1)
        forest = cls(np.zeros(shape, dtype=bool), np.zeros(shape), np.zeros(shape))
        for t in range(TREES):
            pending = [(0, 0, draw())]
            while pending:
                node, level, values = pending.pop()
                if level == depth or len(values) < 2 or values.min() == values.max():
                    forest.path[t, node] = level + expected_path(len(values))
                    continue
                split = rng.uniform(values.min(), values.max())
                forest.inner[t, node], forest.split[t, node] = True, split
                pending += [(2 * node + 1, level + 1, values[values < split]), (2 * node + 2, level + 1, values[values >= split])]
        return forest

    def mean_path(self, values: np.ndarray) -> np.ndarray:
        """Mean path length of each value over all trees; short paths mark anomalies."""
        values, places = np.unique(values, return_inverse=True)
        total = np.zeros(len(values))
        for inner, split, path in zip(self.inner, self.split, self.path, strict=True):
            at = np.zeros(len(values), dtype=np.int64)
            while (going := inner[at]).any():
                at = np.where(going, 2 * at + 1 + (values >= split[at]), at)
            total += path[at]
        return (total / TREES)[places]


def calibrated_threshold(paths: np.ndarray, good: np.ndarray) -> float:
    """The highest path length below which almost only poor documents lie; 0 if none does."""
    values, places = np.unique(paths, return_inverse=True)
    good_below = np.cumsum(np.bincount(places[good], minlength=len(values)))
    poor_below = np.cumsum(np.bincount(places[~good], minlength=len(values)))
    fine = np.flatnonzero(good_below <= GOOD_AMONG_REJECTED * poor_below)
    if not len(fine) or not poor_below[fine[-1]]:
        return 0.0
    last = fine[-1]
    return float(values[last : last + 2].mean()) if last + 1 < len(values) else float(values[last])


def fit_rules(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> list[tuple[int, IsolationForest, float]]:
    """The statistics that tell good from poor labelled documents: column, forest, threshold."""
    rng = np.random.default_rng(seed)
    held = rng.random(len(rows)) < 0.4
    if not (good & ~held).any() or not (~good & ~held).any():
        return []
    poor_rows = max(1, int(TREE_ROWS * POOR_SHARE))
    forests = []
    for values in rows.T:
        fit_good, fit_poor = values[good & ~held], values[~good & ~held]
        forests.append(
            IsolationForest.fit(
                lambda g=fit_good, p=fit_poor: np.concatenate([rng.choice(g, TREE_ROWS - poor_rows), rng.choice(p, poor_rows)]), rng
            )
        )
    paths = np.column_stack([forest.mean_path(values[held]) for forest, values in zip(forests, rows.T, strict=True)])
    left, rules = good[held], []
    while True:
        # the next rule is the one that finds most of the poor documents still kept
        thresholds = np.array([calibrated_threshold(p, left) for p in paths.T])
        found = ((paths < thresholds) & ~left[:, None]).sum(axis=0)
        best = int(np.argmax(found)) if len(left) else 0
        if not len(left) or not found[best]:
            return rules
        rules.append((best, forests[best], float(thresholds[best])))
        keep = paths[:, best] >= thresholds[best]
        paths, left = paths[keep], left[keep]


def anomalous(rows: np.ndarray, rules: list[tuple[int, IsolationForest, float]]) -> np.ndarray:
    """Does any rule isolate the row earlier than its threshold?"""
    out = np.zeros(len(rows), dtype=bool)
    for column, forest, threshold in rules:
        out |= forest.mean_path(rows[:, column]) < threshold
    return out


def base_failed() -> Column:
    few = F.col("n_words") < LEAST_WORDS
    return few | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def count_statistics(docs: DataFrame, folder: RunFolder) -> DataFrame:
    """``doc_id``, the ``COUNTS`` and ``base_failed`` of every document, stored."""
    fields = ", ".join(f"{c} long" for c in COUNTS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return folder.store(texts.mapInArrow(_statistics_batches, f"doc_id long, {fields}"), "statistics").withColumn("base_failed", base_failed())


def learn_rules(counted: DataFrame, labels: DataFrame) -> list[tuple[int, IsolationForest, float]]:
    """Fit forests and thresholds on labelled documents that pass the base rules.

    A hash of the id thins the labels out where they are, so that the sort and the driver
    see about ``LABELLED_ROWS`` rows however many there are.
    """
    usable = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, LABELLED_ROWS / max(1, usable.count()))
    sampled = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1_000_000)) < int(1_000_000 * share))
    labelled = (
        counted.filter("not base_failed")
        .join(sampled.distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), *COUNTS, "quality")
        .limit(LABELLED_ROWS)
        .select("quality", *COUNTS)
        .toPandas()
    )
    rows = features({c: labelled[c].to_numpy() for c in COUNTS})
    return fit_rules(rows, labelled["quality"].to_numpy() == 1)


def judge_quality(docs: DataFrame, labels: DataFrame, folder: RunFolder) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and the verdict ``kept``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1
    good, 0 poor, others are ignored); further columns are ignored. A null text has no
    words and fails the base rules. Documents without an id are judged like all others.
    """
    counted = count_statistics(docs, folder)
    rules = learn_rules(counted, labels)

    @F.pandas_udf("boolean")
    def isolated(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(anomalous(features({c: counts[c].to_numpy() for c in COUNTS}), rules))

    verdicts = counted.withColumn("isolated", isolated(F.struct(*COUNTS)))
    return verdicts.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & ~F.col("isolated")).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, folder: RunFolder) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Each text is judged where it is, so none is moved.
    """
    rules = learn_rules(count_statistics(docs, folder), labels)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        verdicts = [np.zeros(0, dtype=bool)]
        for chunk in chunks(texts):
            counts = statistics(chunk)
            failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
            verdicts.append(~failed & ~anomalous(features(counts), rules))
        return pa.array(np.concatenate(verdicts))

    return docs.filter(good("text"))
