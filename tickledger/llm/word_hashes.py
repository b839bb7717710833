"""Hashes of words and of runs of words, for whole batches of texts at once.

A word is a run of bytes other than space and the control characters 9-13. The
texts of an Arrow batch are read from its buffers, and every word gets a 64-bit
polynomial hash from one running sum over the bytes; runs of k words get theirs
the same way from one running sum over the words. No Python object is made per
word, and a batch is cut into slices of whole documents so that the working
arrays stay small whatever the batch size (a single document is never cut).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(n).bit_length()))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each pair of bounds; equal code runs hash alike."""
    up, down = _powers_for(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a slice of documents; document i holds words bounds[i]:bounds[i + 1]."""

    first: int  # row of the slice's first document in its batch
    text: np.ndarray  # bytes of the slice
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of k words that lies in one document."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))  # end of each word's document
        at = np.flatnonzero(np.arange(k, n + k) <= last[:n])
        return at, range_hashes(self.hashes, at, at + k)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8), bounds


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES, rows: int = 1000) -> Iterator[tuple[int, int]]:
    """Cut rows into stretches of at most `rows` rows and `limit` bytes, or of one row where that is longer."""
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        end = min(end, at + rows, n)
        yield at, end
        at = end


def words(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES, rows: int = 10_000) -> Iterator[Words]:
    """The words of each slice of a text column; `lower` reads A-Z as a-z."""
    data, offsets = text_buffer(column)
    for first, end in slices(offsets, limit, rows):
        text = data[offsets[first] : offsets[end]]
        limits = offsets[first : end + 1] - offsets[first]
        inside = ~_SEPARATOR[text]
        edge = np.zeros(len(text) + 1, dtype=bool)
        edge[limits] = True  # a word never runs on into the next document
        before = np.concatenate(([False], inside[:-1])) if len(text) else inside
        after = np.concatenate((inside[1:], [False])) if len(text) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[text]
        yield Words(first, text, starts, ends, range_hashes(codes, starts, ends), np.searchsorted(starts, limits))
