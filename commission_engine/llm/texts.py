"""Vectorised word hashing over Arrow text columns.

The corpus operators look at every word of every document. Inside a task they
receive Arrow string arrays, whose bytes numpy can read in place: ``blocks``
cuts such an array into slices of bounded size and ``WordTable`` finds the
words of a slice and gives each a 64-bit hash without a Python loop.

A word is a run of bytes other than ASCII white space (space, \\t to \\r), or
other than a given set of separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def _power_table(length: int) -> np.ndarray:
    """1, f, f^2, ... modulo 2^64, at least ``length`` long."""
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 2 * len(_powers)), _FACTOR, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``; empty ranges give 0."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column of about ``block_bytes`` each; nulls become empty.

    A single longer text makes a slice of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def _offsets(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(column.buffers()[1], dtype=np.int64)
    return raw[column.offset:column.offset + len(column) + 1]


class WordTable:
    """Words of a slice of texts.

    ``data``   bytes of all texts, one after the other;
    ``rows``   byte offset of each text, and the end;
    ``starts``, ``ends``  byte offsets of each word;
    ``first``  index of each text's first word, and the number of words;
    ``hashes`` 64-bit hash of each word.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = WHITE_SPACE):
        offsets = _offsets(column)
        buffer = column.buffers()[2]
        self.data = (np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]]
                     if buffer is not None else np.zeros(0, dtype=np.uint8))
        self.rows = offsets - offsets[0]
        self.in_word = ~separators[self.data]
        before = np.zeros(len(self.data) + 1, dtype=bool)
        before[1:] = self.in_word
        before[self.rows] = False  # a word never runs on into the next text
        self.starts = np.flatnonzero(self.in_word & ~before[:-1])
        after = np.zeros(len(self.data) + 1, dtype=bool)
        after[:-1] = self.in_word
        after[self.rows] = False
        self.ends = np.flatnonzero(self.in_word & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, self.rows)
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        letters = self.data[self.in_word].astype(np.uint64) + np.uint64(1)
        begins = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(begins, lengths)
        letters *= _power_table(int(lengths.max()))[place]
        return mix(np.add.reduceat(letters, begins))

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all runs of ``length`` words inside one text."""
        row_end = np.repeat(self.first[1:], np.diff(self.first))
        starts = np.flatnonzero(np.arange(len(self)) + length <= row_end)
        return starts, run_hashes(self.hashes, length)[starts] if len(starts) else self.hashes[:0]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every run of ``length`` neighbouring values.

    Runs are put together from runs of 1, 2, 4, ... values, so the cost grows
    with the logarithm of ``length``.
    """
    factor, out, done, block, size = _FACTOR, None, 0, values, 1
    rest = length
    while True:
        if rest & 1:
            if out is None:
                out = block
            else:
                n = len(values) - done - size + 1
                if n <= 0:
                    return values[:0]
                out = mix(out[:n] * factor + block[done:done + n])
            done += size
        rest >>= 1
        if not rest:
            return out
        if len(block) <= size:
            return values[:0]
        block = mix(block[:-size] * factor + block[size:])
        size *= 2
