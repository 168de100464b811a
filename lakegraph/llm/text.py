"""Helpers shared by the operators: reading texts from Arrow columns in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def slice_bounds(lengths: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes; a longer row stands alone."""
    start, total = 0, np.concatenate([[0], np.cumsum(lengths)])
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        yield start, end
        start = end


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive rows and the rows' offsets into them; null reads as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for a, b in slice_bounds(np.diff(offsets), limit):
        yield data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Lists of consecutive texts of bounded size; null reads as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    for a, b in slice_bounds(np.diff(offsets), limit):
        yield column.slice(a, b - a).to_pylist()


SEED = np.random.default_rng(7)
BYTE_VALUE = SEED.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, dtype=np.uint64), np.full(size, INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """Words of consecutive texts with 64-bit hashes of their bytes.

    ``inside`` tells which bytes belong to words; words never cross texts.
    ``starts`` and ``ends`` are byte positions, ``owner`` is each word's text and
    ``bounds`` the first word of each text (and the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        whole = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, dtype=bool)
        self.starts, self.ends = cuts[:-1][whole], cuts[1:][whole]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.owner = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))
        up, self.down = _powers(1 << max(20, int(len(data)).bit_length()))
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64)])

    def hashes(self, most: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first ``most`` bytes."""
        return self.range_hashes(self.starts, self.ends if most is None else np.minimum(self.ends, self.starts + most))

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each range."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
