"""Vectorised access to the text of Arrow batches.

Tasks see a batch as one array of UTF-8 bytes with document offsets and hash
words or lines with prefix sums, so no Python object is made per word. Work
arrays stay small because a batch is cut into blocks of about a megabyte; a
longer document forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelens.session import fresh_dir

BLOCK_BYTES = 1 << 20
U = np.uint64
# An odd multiplier, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, U), np.ones(1, U)]

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def byte_table(seed: int = 0, lower: bool = True, ignore: bytes = b"") -> np.ndarray:
    """A 64-bit weight per byte. ``lower`` makes A-Z weigh as a-z; ignored
    bytes weigh nothing, so a word hashes alike with and without them at its
    end."""
    table = mix(np.arange(1 + 256 * seed, 257 + 256 * seed, dtype=U) * U(_BASE))
    if lower:
        table[65:91] = table[97:123]
    table[list(ignore)] = 0
    return table


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 2 * BLOCK_BYTES), base, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers


class SpanHash:
    """Hashes any byte span of a block in constant time."""

    def __init__(self, data: np.ndarray, table: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U)
        np.cumsum(table[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, document offsets) for runs
    of rows of about ``size`` bytes. A null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes other than ASCII white
    space, within one document), and per document the index of its first word,
    followed by the number of words."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within a document, the word at which it
    starts, and per document the index of its first run. A document of fewer
    words, but at least one, has one run: all of its words."""
    n = len(words)
    rolled = np.zeros(n, U)
    place = np.arange(n)
    last = np.repeat(first[1:], np.diff(first))
    for j in range(k):
        there = np.minimum(place + j, n - 1)
        rolled = mix(rolled + np.where(place + j < last, words[there], U(0)) + U(2 * j + 1))
    begins = np.repeat(first[:-1], np.diff(first))
    keep = (place + k <= last) | (place == begins)
    starts = np.flatnonzero(keep)
    return rolled[starts], starts, np.searchsorted(starts, first)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs that Spark stores."""
    return x.view(np.int64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back: what follows
    neither computes it again nor depends on any one executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
