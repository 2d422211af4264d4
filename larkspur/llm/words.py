"""Vectorised word hashing over Arrow text columns, for use inside Spark tasks.

Words are hashed to 64 bits straight from the UTF-8 bytes, A to Z in lower case, without making a
Python string of each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# For comparing edited texts: everything in ASCII but letters and digits parts words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_random = np.random.default_rng(20_240_601)
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**64, 1 << 16, np.uint64)
_STEP = _random.integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
# The arrays made from so much text stay small enough to be used again, not given back to the system each time.
_SLICE_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    hashes: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]
    begins: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` neighbouring words within a text, and their bounds per
        text."""
        counts = np.maximum(self.counts() - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        total = max(len(self.hashes) - size + 1, 0)
        hashes = np.zeros(total, np.uint64)
        for i in range(size):
            hashes += self.hashes[i:i + total] * _STEP[i]
        first = np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        return mix(hashes[first]), bounds


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a quarter of a MB of text each, or one row where that alone has more."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        base = sizes[begin - 1] if begin else 0
        end = max(int(np.searchsorted(sizes, base + _SLICE_BYTES, "right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def hash_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Hash the words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[firsts] = inside[firsts]
    begins = np.flatnonzero(fresh)
    bounds = np.searchsorted(begins, offsets)
    if not len(begins):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), bounds, none, none, data)
    spans = np.diff(begins, append=len(data))
    lengths = np.add.reduceat(inside, begins, dtype=np.int64)
    place = np.arange(begins[0], len(data)) - np.repeat(begins, spans)
    terms = _BYTE[data[begins[0]:]] * _PLACE[place & 0xFFFF] * (place >> 16 << 1 | 1).astype(np.uint64)
    terms[~inside[begins[0]:]] = 0
    return Words(mix(np.add.reduceat(terms, begins - begins[0])), bounds, begins, begins + lengths, data)
