"""Words and their hashes for whole Arrow batches, as numpy arrays.

A word is a run of bytes other than ASCII white space. Texts are hashed in chunks of a few megabytes:
one pass over the bytes gives every word's hash, and the same prefix sums over word hashes give the
hash of any run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: What each byte is to a word: 0 parts words, others belong to one; a word is also cut where a 1 meets a 2.
SPACED = np.full(256, 4, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: Words without punctuation: every ASCII character but letters and digits parts words.
ALNUM = np.array([0 if i < 128 and not chr(i).isalnum() else 4 for i in range(256)], np.uint8)
_LOWER_ASCII = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


class _Powers:
    """Powers of the hash factor and of its inverse modulo 2**64, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), CHUNK_BYTES)
            for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Hashes of runs of ``values``, equal for equal runs wherever they stand."""

    def __init__(self, values: np.ndarray):
        up, self._down = _Powers.to(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair."""
    return Runs(values).of(starts, ends)


def byte_runs(data: np.ndarray) -> Runs:
    """Hashes of runs of bytes."""
    return Runs(_BYTE_VALUES[data])


@dataclass
class Words:
    """The words of some consecutive texts: hash and byte span of each, and where each text begins.

    ``first`` counts words and ``offsets`` bytes; both have one entry more than there are texts.
    """

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    runs: Runs

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; a shorter word counts as a whole."""
        return self.runs.of(self.starts, np.minimum(self.starts + size, self.ends))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within one text, and each text's first run."""
        per_text = np.maximum(np.diff(self.first) - size + 1, 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], per_text)
        return at, first


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary() if pa.types.is_binary(column.type) else pa.string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(
    column: pa.Array,
    lower: bool = False,
    kinds: np.ndarray = SPACED,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[Words]:
    """Words of a string column, some texts at a time; a text is never split.

    ``lower`` maps A-Z to a-z before hashing. ``kinds`` says what parts words, see ``SPACED``.
    """
    every, offsets = text_bytes(column)
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, "right")) - 1)
        data = every[offsets[lo] : offsets[hi]]
        if lower:
            data = _LOWER_ASCII[data]
        edges = offsets[lo : hi + 1] - offsets[lo]
        kind = kinds[data]
        inside = np.zeros(len(data) + 2, bool)
        np.not_equal(kind, 0, out=inside[1:-1])
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        if len(data) and 2 in kinds:
            meet = kind[:-1] + kind[1:] == 3
            starts[1:] |= meet
            ends[:-1] |= meet
        cut = edges[(edges > 0) & (edges < len(data))]
        starts[cut] = inside[cut + 1]
        ends[cut - 1] = inside[cut]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        runs = Runs(_BYTE_VALUES[data])
        first = np.searchsorted(starts, edges)
        yield Words(slice(lo, hi), data, starts, ends, runs.of(starts, ends), first, edges, runs)
        lo = hi
