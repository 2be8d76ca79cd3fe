"""Sorting suffixes by hash comparison.

Prefix sums of a polynomial hash give the hash of any substring at once, so the common extension of two
suffixes is found by binary search on its length. A comparison thus takes a logarithmic number of
steps, however long the shared text is. The sort is a bottom-up mergesort whose comparisons run
side by side as numpy arrays.
"""

from __future__ import annotations

import numpy as np

from sectorscope.llm.hashing import byte_runs


class Suffixes:
    """Suffixes of ``data``, compared on their first ``length`` bytes; all of them must be that long."""

    def __init__(self, data: np.ndarray, length: int):
        if length < 8:
            raise ValueError("suffixes are compared on 8 bytes or more")
        self.data, self.length = np.ascontiguousarray(data), length
        self._hashes = byte_runs(self.data)
        # The eight bytes from each position on, as one number that sorts like them.
        self._words = np.ndarray(max(len(data) - 7, 0), ">u8", self.data, strides=(1,))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair of suffixes, ``length`` at most."""
        found = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(self._hashes.of(a, a + self.length) != self._hashes.of(b, b + self.length))
        found[:] = self.length
        a, b, low = a[open_], b[open_], np.zeros(len(open_), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            ends = np.minimum(low + step, self.length)
            same = self._hashes.of(a + low, a + ends) == self._hashes.of(b + low, b + ends)
            low = np.where(same, ends, low)
            step >>= 1
        found[open_] = np.minimum(low, self.length - 1)
        return found

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes of each pair agree byte for byte."""
        same = np.ones(len(a), bool)
        for at in [*range(0, self.length - 8, 8), self.length - 8]:
            left = np.flatnonzero(same)
            same[left] = self._words[a[left] + at] == self._words[b[left] + at]
        return same

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the suffixes at ``starts`` within each group, and how many each run of equal heads holds.

        Returns the positions in ``starts`` in sorted order, and for each place the first place of its run:
        suffixes of one group that begin with the same eight bytes. Only those need comparing.
        """
        head = self._words[starts].astype(np.uint64)
        order = np.lexsort((head, groups))
        head, group = head[order], groups[order]
        new = np.concatenate([[True], (head[1:] != head[:-1]) | (group[1:] != group[:-1])])[: len(order)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        size = np.diff(np.append(np.flatnonzero(new), len(order)))[np.cumsum(new) - 1] if len(order) else first
        width = 1
        places = np.flatnonzero(size > width)
        while len(places):
            order[places] = order[places][np.argsort(self._merged(starts[order], places, first, size, width))]
            width *= 2
            places = places[size[places] > width]
        return order, first

    def _merged(self, at: np.ndarray, places: np.ndarray, first: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
        """New place of each suffix when neighbouring sorted blocks of ``width`` are merged."""
        begin, inner = first[places], places - first[places]
        block = inner // width
        end = begin + size[places]
        low = np.minimum(begin + (block ^ 1) * width, end)
        high = np.minimum(low + width, end)
        other, right = low.copy(), block % 2 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            a, b = at[places[open_]], at[middle]
            common = self.common(a, b)
            tie = common == self.length
            common[tie] = 0
            # Equal suffixes keep their order: those of the right block go behind those of the left.
            behind = np.where(tie, right[open_], self.data[b + common] < self.data[a + common])
            low[open_] = np.where(behind, middle + 1, low[open_])
            high[open_] = np.where(behind, high[open_], middle)
        return begin + (block & ~1) * width + inner % width + low - other

    def repeated(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Whether each suffix has an equal one in its group; neighbours in sorted order are verified by their bytes."""
        found = np.zeros(len(starts), bool)
        order, first = self.sort(starts, groups)
        one = np.flatnonzero(first[1:] == first[:-1])
        a, b = order[one], order[one + 1]
        near = self.common(starts[a], starts[b]) == self.length
        a, b = a[near], b[near]
        same = self.equal(starts[a], starts[b])
        found[a[same]] = found[b[same]] = True
        return found
