"""Tokenising whole columns with a vocabulary file of the ``tokenizers`` library.

The vocabularies used here never join text across white space, nor across a place where an ASCII letter
and a punctuation mark meet. So a text's ids are those of its pieces in a row. Web text repeats its
pieces, and a worker encodes each distinct one once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sectorscope.llm.hashing import SPACED, Words, split_words

#: Distinct pieces that one worker remembers before it starts afresh; about 150 MB.
REMEMBERED = 3_000_000
#: Letters are of kind 1 and marks of kind 2. The apostrophe belongs to endings like 't, and the bar to
#: special tokens like <|endoftext|>, so neither is cut off.
_KINDS = SPACED.copy()
_KINDS[[i for i in range(128) if chr(i).isalpha()]] = 1
_KINDS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in "'|"]] = 2
#: Slots of the table of recently seen pieces.
_SLOTS = 1 << 20
#: A character that stands between pieces while many are encoded at once.
_BETWEEN = "\x01"


def vocabulary(path: str) -> str:
    """The JSON of a vocabulary file, read once on the Spark driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceTokenizer:
    """Encodes string columns to flat arrays of ids. ``definition`` is the JSON of a vocabulary file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_str(definition)
        normal = json.loads(definition)["normalizer"] or {}
        self._lower = any(n["type"] == "Lowercase" for n in normal.get("normalizers", [normal]) if n)
        self._between = self._encoder.encode(_BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # All pieces by sorted hash, with the number under which the flat arrays hold them.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)
        # One recent piece per slot; most lookups end here.
        self._recent, self._recent_number = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        if len(self._between) != 1 or any(_BETWEEN in p for p in pieces):
            found = [e.ids for e in self._encoder.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int32)
        mark = f" {_BETWEEN} "
        runs = [mark.join(pieces[i : i + 200]) + mark for i in range(0, len(pieces), 200)]
        found = self._encoder.encode_batch_fast(runs, add_special_tokens=False)
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        marks = np.flatnonzero(flat == self._between[0])
        return np.delete(flat, marks), (np.diff(marks, prepend=-1) - 1).astype(np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, sizes = self._encode_pieces(pieces)
        at = np.searchsorted(self._hashes, hashes)
        numbers = np.arange(len(self._sizes), len(self._sizes) + len(pieces), dtype=np.int32)
        self._hashes, self._numbers = np.insert(self._hashes, at, hashes), np.insert(self._numbers, at, numbers)
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self._sizes, self._ids = np.append(self._sizes, sizes), np.append(self._ids, ids)

    def _find(self, words: Words) -> np.ndarray:
        """The number of each word's piece; new ones are encoded first."""
        slot = (words.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        numbers = self._recent_number[slot]
        missed = np.flatnonzero(self._recent[slot] != words.hashes)
        distinct, sample, which = np.unique(words.hashes[missed], return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, distinct)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == distinct[known]
        if not known.all():
            new = missed[sample[~known]]
            raw = words.data.tobytes()
            spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
            self._learn(distinct[~known], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self._hashes, distinct)
        numbers[missed] = self._numbers[at][which]
        self._recent[slot[missed]], self._recent_number[slot[missed]] = words.hashes[missed], numbers[missed]
        return numbers

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For some rows at a time: the rows, all their ids, and the offsets of each text's ids.

        ``end_id`` closes every text; null counts as empty.
        """
        for words in split_words(column, self._lower, _KINDS):
            if len(self._hashes) > REMEMBERED:
                self._forget()
            index = self._find(words)
            sizes = self._sizes[index]
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            flat = self._ids[np.arange(ends[-1]) + np.repeat(self._starts[index] - ends[:-1], sizes)]
            closing = ends[words.first[1:]]
            yield words.rows, np.insert(flat, closing, end_id), np.append(0, closing + np.arange(1, len(closing) + 1))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> PieceTokenizer:
    """The tokenizer of this worker process. Later tasks find the pieces that earlier ones have encoded."""
    return PieceTokenizer(definition)
