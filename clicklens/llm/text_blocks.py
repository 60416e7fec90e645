"""Vectorised access to the words and lines of Arrow text columns.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  A block is a bounded number of whole texts in
one byte array, so memory stays small however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LINE_END = (pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, dtype=np.uint64)[LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    steps = np.full((2, size), _BASE, dtype=np.uint64)
    steps[1] = pow(_BASE, -1, 2**64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``length`` consecutive hashes."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        total = total * np.uint64(_BASE) + hashes[step : step + count]
    return mix(total)


@dataclass
class TextBlock:
    """``data`` holds the texts one after another, each followed by a line feed; text i begins at ``starts[i]``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~WHITE[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """64-bit hash of every word, the same for letters A-Z in either case."""
        begins, ends = self.words
        return self.span_hashes(begins, ends)

    def span_hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of every span."""
        return self._run_hashes(_BYTE_VALUES[self.data], begins, ends)

    def phrase_hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of every run of words, given by word indexes, whatever white space is between them."""
        return self._run_hashes(self.word_hashes, begins, ends)

    def _run_hashes(self, values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverses = _powers(max(2 * BLOCK_BYTES, 1 << (len(self.data) + 1).bit_length()))
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[begins]) * inverses[begins] + (ends - begins).astype(np.uint64))

    def first_words(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.starts)


def text_blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The rows of a batch in blocks of whole texts; a null text counts as empty."""
    texts = pc.binary_join_element_wise(pc.fill_null(batch.column(column).cast(pa.large_string()), ""), *_LINE_END)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + max_bytes, side="right")) - 1)
        yield TextBlock(row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
        row = end
