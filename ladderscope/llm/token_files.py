"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

Documents are encoded in ascending order of their ids and written as segments of about
``SEGMENT_TOKENS`` tokens. A segment keeps the ids of all its documents in one array of 16-
or 32-bit numbers, and the documents' ends as an Elias-Fano sequence: the low bits of each
end packed side by side, the high bits in unary code. That takes about two bits more than
the low bits for each document, and a select sample every ``SAMPLE_EVERY`` documents finds
any boundary without decoding the others.

Segments are rows of a Parquet dataset. Spark's committer makes them appear whole or not
at all, on any file system, also when executors are lost while they write.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ladderscope.llm.words import span_hashes, text_buffers

SEGMENT_TOKENS = 1 << 20
SAMPLE_EVERY = 256
#: Bytes of text that are encoded at once.
BLOCK_BYTES = 4 << 20
#: Words whose token ids a worker remembers; one block has no more than half of them.
CACHED_WORDS = 4_000_000
#: Words that are encoded in one call of the tokenizer.
JOINED_WORDS = 100

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SEGMENT_SCHEMA = (
    "first_id long, last_id long, number long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples array<long>"
)


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, side by side."""
    bits = (values[:, None] >> np.arange(width)) & 1
    return np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


@dataclass
class EliasFano:
    """An ascending sequence of ``count`` numbers in near-minimal space."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", np.zeros(0, dtype=np.int64))
        low_bits = max(0, int(values[-1] // count).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(count)
        unary = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        unary[ones] = 1
        return cls(count, low_bits, _pack(values, low_bits), np.packbits(unary, bitorder="little").tobytes(), ones[::SAMPLE_EVERY])

    def select(self, i: int) -> int:
        """The ``i``-th number, reading only the bits after the nearest sample."""
        start = int(self.samples[i // SAMPLE_EVERY])
        left, byte = i % SAMPLE_EVERY, start // 8
        chunk = self.high[byte] >> (start % 8)
        position = start
        while (ones := chunk.bit_count()) <= left:
            left -= ones
            byte += 1
            position, chunk = byte * 8, self.high[byte]
        while left or not chunk & 1:
            left -= chunk & 1
            chunk >>= 1
            position += 1
        first = i * self.low_bits
        field = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return ((position - i) << self.low_bits) | ((field >> (first % 8)) & ((1 << self.low_bits) - 1))


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words across spaces.

    Such a tokenizer gives a text the ids of its words one after another, so each distinct
    word is encoded once: words are found, told apart by a 64-bit hash and replaced by their
    ids for a whole block of text at a time. Only spaces and line feeds separate words here;
    whatever else stands between them is left to the tokenizer. Where the tokenizer ignores
    case, or separates letters from a comma or full stop after them, words share more work.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_piece = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends_piece[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        letters = string.ascii_uppercase
        self._ignores_case = self._ids([letters, *letters]) == self._ids([letters.lower(), *letters.lower()])
        stem, *marks, with_comma, with_stop = self._ids(["ab", ",", ".", "ab,", "ab."])
        self._marks = {",": marks[0], ".": marks[1]} if [stem + m for m in marks] == [with_comma, with_stop] else {}
        self._forget()

    def _forget(self) -> None:
        """Start an empty table of words: their hashes, ascending, and where their ids stand."""
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts, self._sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self._pool = np.zeros(0, dtype=self.dtype)

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(tokens.ids, dtype=self.dtype).tobytes() for tokens in found]

    def _ids_of_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words made only of letters, many in one call.

        Some tokenizers mark the last token of each piece that they separate. Where that
        does not give one piece for each word, the words are encoded one by one.
        """
        if not self._ends_piece.any():
            return self._ids(words)
        groups = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        out: list[bytes] = []
        joined = self._tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)
        for group, tokens in zip(groups, joined, strict=True):
            ids = np.array(tokens.ids, dtype=self.dtype)
            cuts = ((np.flatnonzero(self._ends_piece[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) == len(group):
                data = ids.tobytes()
                out += [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
            else:
                out += self._ids(group)
        return out

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those that end in a mark use the ids of their letters."""
        stems = [word[:-1] if word[-1:] in self._marks and word[:-1].lower().isalpha() else word for word in words]
        plain, other = [], []
        for stem in dict.fromkeys(stems):
            (plain if stem.isalpha() else other).append(stem)
        known = dict(zip([*plain, *other], [*self._ids_of_letters(plain), *self._ids(other)], strict=True))
        return [known[stem] if stem is word else known[stem] + self._marks[word[-1]] for stem, word in zip(stems, words, strict=True)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words with their ascending hashes to the table."""
        ids = self._ids_of_words(words)
        sizes = np.array([len(x) // self.dtype.itemsize for x in ids], dtype=np.int64)
        starts = len(self._pool) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self._hashes, hashes)
        self._pool = np.concatenate([self._pool, np.frombuffer(b"".join(ids), dtype=self.dtype)])
        self._hashes, self._starts = np.insert(self._hashes, at, hashes), np.insert(self._starts, at, starts)
        self._sizes = np.insert(self._sizes, at, sizes)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as numbers of ``dtype``; null counts as empty."""
        data, offsets = text_buffers(texts)
        row = 0
        while row < len(texts):
            end = max(int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1, row + 1)
            yield from self._encode_block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end

    def _encode_block(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if self._ignores_case:
            lower = _LOWER[data]
            # special tokens, which start with this character, are told apart by case
            for text in np.unique(np.searchsorted(bounds, np.flatnonzero(data == ord("<")), side="right") - 1):
                lower[bounds[text] : bounds[text + 1]] = data[bounds[text] : bounds[text + 1]]
            data = lower
        inside = (data != ord(" ")) & (data != ord("\n"))
        opens, closes = inside.copy(), inside.copy()
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1

        distinct, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) + len(distinct) > CACHED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        entry = np.searchsorted(self._hashes, distinct)[word]
        sizes = self._sizes[entry]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._pool[np.repeat(self._starts[entry] - upto[:-1], sizes) + np.arange(upto[-1])]
        return np.split(ids, upto[np.searchsorted(starts, bounds[1:-1])])


_encoders: dict[str, WordEncoder] = {}


def _segment(number: int, doc_ids: list[int | None], ids: list[bytes], dtype: np.dtype) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // dtype.itemsize for x in ids])
    known = [d for d in doc_ids if d is not None]
    bounds = EliasFano.encode(ends)
    row = {
        "first_id": known[0] if known else None,
        "last_id": known[-1] if known else None,
        "number": number,
        "n_tokens": int(ends[-1]),
        "doc_ids": doc_ids,
        "id_bytes": dtype.itemsize,
        "ids": b"".join(ids),
        "low_bits": bounds.low_bits,
        "low": bounds.low,
        "high": bounds.high,
        "samples": bounds.samples.tolist(),
    }
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.strip().split(" ") for f in SEGMENT_SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array([row[n]], types[t]) for n, t in fields], names=[n for n, _ in fields])


def _encoder_of_segments(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        doc_ids, ids, size, number = [], [], 0, 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                ids.append(tokens.tobytes() + end)
                size += len(tokens) + 1
                if size >= SEGMENT_TOKENS:
                    yield _segment(number, doc_ids, ids, encoder.dtype)
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield _segment(number, doc_ids, ids, encoder.dtype)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the segments to ``path``.

    ``end_id`` follows every document; a null or empty text is only that id. Rows without a
    doc_id come first. ``tokenizer_file`` must exist under the same path on every executor.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encoder_of_segments(tokenizer_file, end_id), SEGMENT_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            bounds = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], np.array(row["samples"]))
            ends = np.array([bounds.select(i) for i in range(bounds.count)])
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            key = [pa.array([row[c]] * n, pa.int64()) for c in ("first_id", "last_id", "number")]
            columns = [row["doc_ids"], starts, ends - starts, sums]
            yield pa.RecordBatch.from_arrays(
                [*key, *[pa.array(c, pa.int64()) for c in columns]],
                names=["first_id", "last_id", "number", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in all segments.
    """
    segments = spark.read.parquet(path)
    key = ["first_id", "last_id", "number"]
    order = W.orderBy(*key).rowsBetween(W.unboundedPreceding, -1)
    before = segments.select(*key, "n_tokens").withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))).drop("n_tokens")
    before = before.select(*[F.col(c).alias(f"of_{c}") for c in key], "before")
    own = segments.mapInArrow(_documents, ", ".join(f"{c} long" for c in [*key, "doc_id", "start", "n_tokens", "ids_crc32"]))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in key]
    return own.join(before, same).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
