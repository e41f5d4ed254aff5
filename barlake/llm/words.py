"""Words of whole text columns as 64-bit hashes, one Arrow block at a time.

UTF-8 keeps every byte of a multi-byte character at 0x80 or above, so rules that
name only ASCII separators can be applied to bytes: the words are exactly those
that a regular expression finds in the decoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes that the hashing works on at once, and of text that one block may hold (a longer text is a block of its own).
HASH_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Marks the bytes of words: all but white space, and letters, digits and non-ASCII characters only.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LINES = np.ones(256, bool)
LINES[0x0A] = False

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones((2, 1), np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the bytes of their texts: text i is ``data[bounds[i]:bounds[i + 1]]``; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + BLOCK_BYTES, side="right")) - 1)
            yield batch.slice(low, high - low), data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
            low = high


def spans(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes that ``keep`` marks; no run crosses from one text into the next."""
    inside = keep[data]
    start, stop = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    stop[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    start[first], stop[last] = inside[first], inside[last]
    return np.flatnonzero(start), np.flatnonzero(stop) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that any of their bits can be used as a random key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span stands."""
    global _powers
    out, low = np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + HASH_BYTES, side="right")))
        size = int(ends[high - 1] - origin)
        if size >= _powers.shape[1]:
            steps = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
            _powers = np.multiply.accumulate(np.hstack([np.ones((2, 1), np.uint64), np.repeat(steps, max(size, HASH_BYTES), 1)]), axis=1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[origin : origin + size]] * _powers[0, :size], out=total[1:])
        at, to = starts[low:high] - origin, ends[low:high] - origin
        out[low:high] = (total[to] - total[at]) * _powers[1, at]
        low = high
    return mixed(out)


def words(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the bounds of each text's words among them."""
    starts, ends = spans(data, bounds, keep)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def word_hash(word: str) -> int:
    """The hash that ``words`` gives to this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def window_hashes(hashes: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each of ``firsts`` on."""
    out = np.full(len(firsts), size, np.uint64)
    for k in range(size):
        out = out * _JOIN + hashes[firsts + k]
    return mixed(out)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Index of the first word of every run of ``size`` words inside one text."""
    inside = np.zeros(int(bounds[-1]) + 1, np.int64)
    low, high = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - size + 1)
    np.add.at(inside, low, 1)
    np.add.at(inside, high, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]) > 0)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


def keep_texts(docs: DataFrame, verdict: Callable[[np.ndarray, np.ndarray], np.ndarray], column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts ``verdict`` marks; it gets a block's bytes and bounds."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, column):
            yield rows.filter(pa.array(verdict(data, bounds), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
