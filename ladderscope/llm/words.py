"""Word arrays of whole text columns, computed with numpy on Arrow's buffers.

The corpus operators need the same thing first: every word of every text, as a number
that is equal for equal words. Arrow hands a batch of texts over as one UTF-8 buffer, so
a few passes over that buffer find all words of the batch at once. White space is the
space and the ASCII control characters tab to carriage return; every other byte, and so
every other character, belongs to a word.

Memory stays bounded: a batch is cut into chunks of ``CHUNK_BYTES`` of whole texts, and a
longer text is hashed in pieces that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into word arrays at once.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        inverse = pow(_MULTIPLIER, -1, 2**64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans are ascending and disjoint."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, side="right"))
        last = max(last, first + 1)
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _power_tables(max(high - low, CHUNK_BYTES))
        sums = np.empty(high - low + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_CODES[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


@dataclass
class Chunk:
    """Some whole texts of a batch and their words.

    ``rows`` is the range of the batch's rows; text ``i`` of the chunk is
    ``data[bounds[i]:bounds[i + 1]]`` and has the words ``firsts[i]`` to ``firsts[i + 1]``.
    """

    rows: range
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def chunks(column: pa.Array, lower: bool = False) -> Iterator[Chunk]:
    """Every text of the column with its words, in order, a bounded number of bytes at a time."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1, row + 1)
        part = data[offsets[row] : offsets[end]]
        if lower:
            part = _LOWER[part]
        bounds = offsets[row : end + 1] - offsets[row]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[part]
        # a word also ends where its text does
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = bounds[:-1][np.diff(bounds) > 0]
        opens[edges] = inside[edges + 1]
        edges = edges[edges > 0]
        closes[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Chunk(range(row, end), part, bounds, starts, ends, np.searchsorted(starts, bounds))
        row = end


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    whole = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        whole = whole * np.uint64(_MULTIPLIER) + hashes[k : len(hashes) - size + 1 + k]
    last_of_text = np.repeat(firsts[1:], np.diff(firsts))[: len(whole)]
    at = np.flatnonzero(np.arange(len(whole)) + size <= last_of_text)
    return mix(whole[at], size), at
