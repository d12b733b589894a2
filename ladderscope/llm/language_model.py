"""Language-model scores from a log-bilinear model trained with noise contrast.

*Classes.* The ``WORD_CLASSES`` most frequent words are classes of their own; all others fall
into ``SUFFIX_CLASSES`` classes by their last two bytes, which tell much about language and
word form. Spark counts which classes follow which in all training documents. The score of
class w after class v is a product of two learned vectors plus a bias of w, which numpy fits
by noise-contrastive estimation: real pairs are told from pairs whose second class is drawn
from the class frequencies. A batched matrix product then gives the normalised
log-probabilities of every class after every class.

*Words.* Every further word with ``LEARNED_COUNT`` occurrences gets two vectors of its own, so
the model grows with the corpus. One tells which classes follow the word; the other tells
after which classes it is likelier than its share of its class's counts. Spark gathers the
classes before and after each such word. With the class vectors fixed, the words do not depend
on each other, so tasks fit them by noise contrast in parallel. Words without vectors have
their count plus one as their share of their class, and one part is kept for all unseen words.

All pairs take part in every step, with their counts as weights, so nothing is sampled and
reruns agree.

*Scores.* Frequent words are looked up where a document is scored. Rare ones, whose number
grows with the corpus, are joined with the count table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderscope.llm.storage import RunFolder
from ladderscope.llm.words import Chunk, chunks

WORD_CLASSES = 512
SUFFIX_CLASSES = 512
CLASSES = WORD_CLASSES + SUFFIX_CLASSES
#: Occurrences from which on a word has vectors of its own.
LEARNED_COUNT = 20
#: Words that every task holds with their counts and vectors, at most.
FREQUENT_WORDS = 1 << 17
#: Words counted together before their counts leave a task.
COUNTED_WORDS = 1 << 22
DIMENSIONS = 32
STEPS = 150
NOISE = 10
#: Newton steps for the vectors of single words, the longest one, and how strongly they are
#: held to those of the word's class.
WORD_STEPS = 4
LONGEST_STEP = 4.0
PRIOR = 10.0
#: Words that are fitted together.
FITTED_WORDS = 512
#: Pairs counted together before their counts leave a task.
COUNTED_PAIRS = 1 << 22

#: The end of a text: a token of its own and the context of the first word.
END = np.uint64(0)
END_SUFFIX = 0


def suffixes(chunk: Chunk) -> np.ndarray:
    """The suffix class of every word of a chunk, from 0."""
    last = chunk.data[chunk.ends - 1].astype(np.int64)
    before = np.where(chunk.ends - chunk.starts > 1, chunk.data[np.maximum(chunk.ends - 2, 0)], 0).astype(np.int64)
    return (last * 257 + before * 7919) % SUFFIX_CLASSES


def _with_ends(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers and suffixes of all texts, an end after each, and where the ends are."""
    after = chunk.firsts[1:]
    ends = after + np.arange(len(after))
    return np.insert(chunk.hashes(), after, END), np.insert(suffixes(chunk), after, END_SUFFIX), ends


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, tails, size = [], [], 0

    def counted() -> pa.RecordBatch:
        found, first, counts = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        columns = [found.view(np.int64), np.concatenate(tails)[first], counts]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["word", "suffix", "n"])

    for batch in batches:
        for chunk in chunks(batch.column(0), lower=True):
            own, tail, _ = _with_ends(chunk)
            words.append(own)
            tails.append(tail)
            size += len(own)
            if size >= COUNTED_WORDS:
                yield counted()
                words, tails, size = [], [], 0
    if words:
        yield counted()


@dataclass
class Lexicon:
    """The frequent words in ascending order: their counts, suffix classes, and own classes below ``WORD_CLASSES``
    or -1 for words that fall into suffix classes. ``learned`` numbers the words that have
    vectors of their own, and is -1 for others."""

    words: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray
    classes: np.ndarray
    learned: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, suffixes: np.ndarray) -> Lexicon:
        order = np.argsort(words)
        words, counts, suffixes = words[order], counts[order], suffixes[order]
        classes = np.full(len(words), -1)
        # the end of a text is always class 0
        ranked = np.lexsort((words, -counts, words != END))[:WORD_CLASSES]
        classes[ranked] = np.arange(len(ranked))
        own = (classes < 0) & (counts >= LEARNED_COUNT)
        return cls(words, counts, suffixes, classes, np.where(own, np.cumsum(own) - 1, -1))

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def classes_of(self, places: np.ndarray, tails: np.ndarray) -> np.ndarray:
        own = np.where(places >= 0, self.classes[places], -1) if len(self.words) else places
        return np.where(own >= 0, own, WORD_CLASSES + tails)

    def learned_of(self, places: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, self.learned[places], -1) if len(self.words) else places


def _previous(values: np.ndarray, ends: np.ndarray, end: int) -> np.ndarray:
    """The value before each token; a text's first token follows an end, which has ``end``."""
    out = np.empty_like(values)
    out[0], out[1:] = end, values[:-1]
    out[ends[:-1] + 1] = end
    return out


def _pair_counter(lexicon: Lexicon):
    """Counts the classes that follow each class, and those around each learned word.

    A class is the owner of the classes after it. Learned word i owns the classes after it as
    ``CLASSES + 2 * i`` and those before it as the next number.
    """

    def counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [keys // CLASSES, keys % CLASSES, counts]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["owner", "class", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        around, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True):
                words, tails, ends = _with_ends(chunk)
                places = lexicon.find(words)
                classes, learned = lexicon.classes_of(places, tails), lexicon.learned_of(places)
                before, learned_before = _previous(classes, ends, 0), _previous(learned, ends, -1)
                totals += np.bincount(before * CLASSES + classes, minlength=len(totals))
                after_word, at_word = learned_before >= 0, learned >= 0
                around.append((CLASSES + 2 * learned_before[after_word]) * CLASSES + classes[after_word])
                around.append((CLASSES + 2 * learned[at_word] + 1) * CLASSES + before[at_word])
                size += len(around[-1]) + len(around[-2])
                if size >= COUNTED_PAIRS:
                    yield counted(*np.unique(np.concatenate(around), return_counts=True))
                    around, size = [], 0
        if size:
            yield counted(*np.unique(np.concatenate(around), return_counts=True))
        pairs = np.flatnonzero(totals)
        yield counted(pairs, totals[pairs])

    return run


@dataclass
class ClassModel:
    """Vectors of classes as context and as next class, and each next class's bias."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Log-probabilities (natural) of each class (column) after each class (row)."""
        scores = self.before @ self.after.T + self.bias
        return scores - _log_sums(scores)[:, None]


def _log_sums(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


def fit_log_bilinear(pairs: np.ndarray, seed: int = 3) -> ClassModel:
    """The class model by noise-contrastive estimation.

    ``pairs`` counts the classes that follow each class. Classes never seen share the
    probability of one occurrence each.
    """
    rng = np.random.default_rng(seed)
    size = len(pairs)
    smoothed = pairs.sum(axis=0) + 1.0
    noise = (smoothed / smoothed.sum()).astype(np.float32)
    contexts = pairs.sum(axis=1, keepdims=True).astype(np.float64)
    # rare contexts count more than their share, as each has a row to learn
    weight = np.sqrt(contexts / max(1.0, contexts.sum()))
    real = (pairs / np.maximum(contexts, 1) * weight).astype(np.float32)
    drawn = (NOISE * weight * noise).astype(np.float32)
    offset = np.log(NOISE * noise)
    parameters = [
        rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32),
        np.log(noise),
    ]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        before, after, bias = parameters
        is_real = 1 / (1 + np.exp(np.clip(offset - (before @ after.T + bias), -30, 30)))
        slope = real * (1 - is_real) - drawn * is_real
        gradients = [slope @ after - 1e-6 * before, slope.T @ before - 1e-6 * after, slope.sum(axis=0)]
        rate = 0.1 * (1 - step / (STEPS + 1)) + 0.002
        for p, (mean, square), g in zip(parameters, moments, gradients, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return ClassModel(*parameters)


def fit_words(real: np.ndarray, noise: np.ndarray, offset: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """A vector for each word (row) that tells its real pairs from noise.

    ``real`` and ``noise`` weigh the pairs of each word with each class (column), ``fixed``
    has the vectors of the classes, and ``offset`` is the score that a zero vector leaves.
    """
    size = fixed.shape[1]
    upper = np.triu_indices(size)
    products = fixed[:, upper[0]] * fixed[:, upper[1]]
    vectors = np.zeros((len(real), size), dtype=np.float32)
    curvature = np.empty((len(real), size, size), dtype=np.float32)
    for _ in range(WORD_STEPS):
        is_real = 1 / (1 + np.exp(-np.clip(vectors @ fixed.T + offset, -30, 30)))
        slope = (real * (1 - is_real) - noise * is_real) @ fixed - PRIOR * vectors
        curvature[:, upper[0], upper[1]] = ((real + noise) * is_real * (1 - is_real)) @ products
        curvature[:, upper[1], upper[0]] = curvature[:, upper[0], upper[1]]
        step = np.linalg.solve(curvature + PRIOR * np.eye(size, dtype=np.float32), slope[:, :, None])[:, :, 0]
        vectors += step * np.minimum(1, LONGEST_STEP / np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-9))
    return vectors


def _word_fitter(model: ClassModel, pairs: np.ndarray, word_classes: np.ndarray, shares: np.ndarray):
    """Fits learned words from the classes around them.

    ``word_classes`` has the class of each learned word, ``shares`` its share of that class.
    """
    totals = pairs.sum(axis=0) + 1.0
    frequency = (totals / totals.sum()).astype(np.float32)
    ones = np.ones((CLASSES, 1), dtype=np.float32)
    after, before = np.hstack([model.after, ones]), np.hstack([model.before, ones])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), FITTED_WORDS):
                batch = whole.slice(start, FITTED_WORDS)
                owners = batch.column(0).to_numpy() - CLASSES
                real = np.zeros((len(owners), CLASSES), dtype=np.float32)
                rows = np.repeat(np.arange(len(owners)), batch.column(1).value_lengths().to_numpy())
                real[rows, batch.column(1).flatten().to_numpy()] = batch.column(2).flatten().to_numpy()
                vectors = np.empty((len(owners), DIMENSIONS + 1), dtype=np.float32)
                log_sums = np.zeros(len(owners), dtype=np.float32)
                follows = owners % 2 == 0
                if follows.any():
                    own = model.before[word_classes[owners[follows] // 2]]
                    noise = NOISE * real[follows].sum(axis=1, keepdims=True) * frequency
                    offset = own @ model.after.T + model.bias - np.log(NOISE * frequency)
                    fitted = fit_words(real[follows], noise, offset, after)
                    fitted[:, :DIMENSIONS] += own
                    vectors[follows] = fitted
                    log_sums[follows] = _log_sums(fitted[:, :DIMENSIONS] @ model.after.T + model.bias)
                if not follows.all():
                    words = owners[~follows] // 2
                    noise = (NOISE * pairs[:, word_classes[words]].T * shares[words, None]).astype(np.float32)
                    vectors[~follows] = fit_words(real[~follows], noise, np.float32(-np.log(NOISE)), before)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(vectors), pa.list_(pa.float32())), pa.array(log_sums)], names=["owner", "vector", "log_sum"]
                )

    return run


@dataclass
class WordModel:
    """Vectors of learned words: ``context`` with the log of its normalising sum, and ``tilt``
    within the word's class. ``class_sums`` normalises the words of each suffix class
    (column) after each class (row)."""

    context: np.ndarray
    log_sums: np.ndarray
    tilt: np.ndarray
    class_sums: np.ndarray


def _word_model(fitted: pa.Table, model: ClassModel, suffix: np.ndarray, counts: np.ndarray, suffix_totals: np.ndarray) -> WordModel:
    """Sort the fitted vectors of learned words and sum up what each suffix class offers."""
    n = len(suffix)
    vectors = np.zeros((2 * n, DIMENSIONS + 1), dtype=np.float32)
    log_sums = np.zeros(2 * n, dtype=np.float32)
    owners = fitted.column("owner").to_numpy() - CLASSES
    vectors[owners] = fitted.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS + 1)
    log_sums[owners] = fitted.column("log_sum").to_numpy()
    tilt = vectors[1::2].copy()
    sums = np.tile(suffix_totals, (CLASSES, 1))
    before = np.hstack([model.before, np.ones((CLASSES, 1), dtype=np.float32)])
    order = np.argsort(suffix, kind="stable")
    bounds = np.searchsorted(suffix[order], np.arange(SUFFIX_CLASSES + 1))
    for s in np.flatnonzero(np.diff(bounds)):
        words = order[bounds[s] : bounds[s + 1]]
        sums[:, s] += np.expm1((before @ tilt[words].T).astype(np.float64)) @ (counts[words] + 1.0)
    return WordModel(vectors[::2, :DIMENSIONS].copy(), log_sums[::2].copy(), tilt, sums)


def _scorer(lexicon: Lexicon, model: ClassModel, learned: WordModel):
    """Scores texts; counts of words that tasks do not hold are left to add."""
    log_counts = np.log10(lexicon.counts + 1.0)
    after_class = model.log_probabilities() / np.log(10)
    log_class_sums = np.log10(learned.class_sums)

    def score(places: np.ndarray, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = lexicon.learned_of(places)
        before, own_before = _previous(classes, ends, 0), _previous(own, ends, -1)
        out = after_class[before, classes].astype(np.float64)
        at = np.flatnonzero(own_before >= 0)
        word, follower = own_before[at], classes[at]
        scores = np.einsum("ij,ij->i", learned.context[word], model.after[follower]) + model.bias[follower]
        out[at] = (scores - learned.log_sums[word]) / np.log(10)
        at = np.flatnonzero(classes >= WORD_CLASSES)
        out[at] -= log_class_sums[before[at], classes[at] - WORD_CLASSES]
        at = np.flatnonzero(own >= 0)
        tilt = learned.tilt[own[at]]
        out[at] += (np.einsum("ij,ij->i", tilt[:, :DIMENSIONS], model.before[before[at]]) + tilt[:, DIMENSIONS]) / np.log(10)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                words, tails, ends = _with_ends(chunk)
                n = len(ends)
                firsts = np.concatenate([[0], ends + 1])
                texts = np.repeat(np.arange(n), np.diff(firsts))
                places = lexicon.find(words)
                known = places >= 0
                classes = lexicon.classes_of(places, tails)
                seen = np.where(known, log_counts[places], 0.0) if len(log_counts) else np.zeros(len(words))
                scores = score(places, classes, ends) + np.where(classes >= WORD_CLASSES, seen, 0.0)
                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(n)),
                        batch.column(0).slice(chunk.rows.start, n),
                        pa.array(np.diff(firsts)),
                        pa.array(np.bincount(texts[known], minlength=n).astype(np.int64)),
                        pa.array(np.bincount(texts, seen, n)),
                        pa.array(np.bincount(texts, scores, n)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(texts[rare], np.arange(n + 1)).astype(np.int32)), pa.array(words[rare].view(np.int64))
                        ),
                    ],
                    names=["row", "doc_id", "n_tokens", "n_known", "seen", "model", "rare"],
                )
                row += n

    return run


def is_held_out() -> Column:
    """A seventh of the documents, by a checksum of the id; a null id counts as no text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(docs: DataFrame, folder: RunFolder) -> DataFrame:
    """Every row of ``docs`` with its base score and the model's score, both log10.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Only documents that
    are not held out are learned from. A null or empty text has one token, its end. The base
    score takes every token by its frequency alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = texts.filter(~is_held_out()).select("text")
    counts = folder.store(
        training.mapInArrow(_count_batches, "word long, suffix long, n long").groupBy("word", "suffix").agg(F.sum("n").alias("n")), "counts"
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # the lowest count above which no more words lie than tasks may hold
    by_count = sorted(map(tuple, counts.filter("n > 1").groupBy("n").count().toLocalIterator()), reverse=True)
    held, cutoff = 0, None
    for count, words in by_count:
        held += words
        if held > FREQUENT_WORDS:
            break
        cutoff = count
    frequent_rows = F.col("word") == 0
    if cutoff is not None:
        frequent_rows = frequent_rows | (F.col("n") >= cutoff)
    frequent = counts.filter(frequent_rows).toPandas().astype(np.int64)
    lexicon = Lexicon.of(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), frequent["suffix"].to_numpy())

    around = training.mapInArrow(_pair_counter(lexicon), "owner long, class long, n long")
    around = around.groupBy("owner", "class").agg(F.sum("n").alias("n"))
    around = folder.store(around.groupBy("owner").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("counts")), "pairs")
    pairs = np.zeros((CLASSES, CLASSES))
    for owner, classes, numbers in around.filter(F.col("owner") < CLASSES).toLocalIterator():
        pairs[owner, classes] = numbers
    model = fit_log_bilinear(pairs)

    suffix_totals = np.ones(SUFFIX_CLASSES)
    for suffix, size in counts.groupBy("suffix").agg(F.sum("n") + F.count("*")).toLocalIterator():
        suffix_totals[suffix] += size
    held = lexicon.classes >= 0
    np.subtract.at(suffix_totals, lexicon.suffixes[held], lexicon.counts[held] + 1)

    own = lexicon.learned >= 0
    suffix, own_counts = lexicon.suffixes[own], lexicon.counts[own]
    fitter = _word_fitter(model, pairs, WORD_CLASSES + suffix, (own_counts + 1) / suffix_totals[suffix])
    words = around.filter(F.col("owner") >= CLASSES).repartition(F.col("owner"))
    fitted = words.mapInArrow(fitter, "owner long, vector array<float>, log_sum float").toArrow()
    learned = _word_model(fitted, model, suffix, own_counts, suffix_totals)

    scored = folder.store(
        texts.mapInArrow(
            _scorer(lexicon, model, learned),
            "row long, doc_id long, n_tokens long, n_known long, seen double, model double, rare array<long>",
        ),
        "scored",
    )
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts.filter(~frequent_rows).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_seen"))
    more = F.coalesce("rare_seen", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("seen") + more - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
