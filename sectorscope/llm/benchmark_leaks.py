"""Finding benchmark passages in documents by the q-gram lemma.

Texts are compared on their letters and digits alone, A-Z in lower case, so spacing, punctuation and
line breaks don't matter. If an item of m characters occurs with at most e edits, the place shares at
least ``m + 1 - q - q * e`` q-grams with it, all within e diagonals. Shared q-grams are therefore
counted in overlapping bands of diagonals, and only bands that reach the bound are aligned, within the
band. The benchmark's q-grams form an index in each worker; a benchmark too large for one index is
searched in blocks of items, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StructField, StructType

from sectorscope.llm.hashing import ALNUM, CHUNK_BYTES, text_bytes
from sectorscope.llm.tables import read_text_table, texts_of

Q = 12
#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Characters of benchmark text in one index, about; it takes some 40 bytes for each.
BLOCK_CHARS = 4_000_000

_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)
_HEAD, _TAIL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit key of the q-gram at each position of ``chars``, which ends with Q spare bytes."""
    eight = np.ndarray(len(chars) - 7, "<u8", chars, strides=(1,))
    return eight[: -(Q - 8)] * _HEAD + (eight[Q - 8 :] >> np.uint64(8)) * _TAIL


def _padded(chars: np.ndarray) -> np.ndarray:
    return np.concatenate([chars, np.zeros(Q, np.uint8)])


def banded_edits(item: np.ndarray, text: np.ndarray, at: int, width: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text`` starting within ``width`` of ``at``.

    Returns the edits and the stretch. Only cells within ``width`` diagonals of ``at`` are filled.
    """
    band, far = 2 * width + 1, len(item) + 1
    shift = np.arange(band)
    cost, origin = np.zeros(band, np.int64), at - width + shift
    cost[(origin < 0) | (origin > len(text))] = far
    for i, char in enumerate(item):
        place = at - width + i + shift
        inside = (place >= 0) & (place < len(text))
        differs = np.ones(band, np.int64)
        differs[inside] = text[place[inside]] != char
        step = np.where(inside, cost + differs, far)
        skipped = np.append(cost[1:] + 1, far)
        from_next = skipped < step
        best = np.where(from_next, skipped, step)
        start = np.where(from_next, np.append(origin[1:], 0), origin)
        # Extra characters of the text: the cheapest cell to the left, one edit for each step.
        lead = np.minimum.accumulate((best - shift) * band + shift)
        source = lead % band
        cost, origin = lead // band + shift, start[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), int(at - width + len(item) + end)


class LeakFinder:
    """The q-gram index of some benchmark items. Items of fewer than ``Q`` letters and digits never match."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = items
        self._ready = False

    def __getstate__(self):
        return {"items": self.items, "_ready": False}

    def _build(self) -> None:
        chars = [_LOWER[(b := np.frombuffer((t or "").encode(), np.uint8))[ALNUM[b] > 0]] for _, t in self.items]
        self._chars = chars
        size = np.array([len(c) for c in chars], np.int64)
        self._edits = np.minimum((size * EDIT_RATE).astype(np.int64), np.maximum(size // Q - 1, 0))
        self._bound = np.maximum(size + 1 - Q - Q * self._edits, 1)
        self._width = int(self._edits.max(initial=0)) + 1
        grams = [_grams(_padded(c))[: max(len(c) - Q + 1, 0)] for c in chars]
        count = np.array([len(g) for g in grams], np.int64)
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._item = np.repeat(np.arange(len(chars)), count)[order]
        self._at = (np.arange(len(keys)) - np.repeat(np.cumsum(count) - count, count))[order]
        bits = int(np.clip(np.ceil(np.log2(16 * len(keys) + 1)), 16, 26))
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[(keys >> self._shift).astype(np.int64)] = True
        self._ready = True

    def find(self, column: pa.Array) -> Iterator[list[dict]]:
        """For each text: its leaks, as ``item_id``, character span and edits."""
        if not self._ready:
            self._build()
        data, offsets = text_bytes(column)
        lo = 0
        while lo < len(offsets) - 1:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
            yield from self._find_some(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            lo = hi

    def _find_some(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        kept = np.flatnonzero(ALNUM[data])
        chars = _LOWER[data[kept]]
        if not len(self._keys) or len(chars) < Q:
            return found
        edges = np.searchsorted(kept, offsets)
        keys = _grams(_padded(chars))[: len(chars) - Q + 1]
        hits = np.flatnonzero(self._seen[(keys >> self._shift).astype(np.int64)])
        first, last = (np.searchsorted(self._keys, keys[hits], side) for side in ("left", "right"))
        ways = last - first
        where = np.arange(ways.sum()) + np.repeat(first - (np.cumsum(ways) - ways), ways)
        at = np.repeat(hits, ways)
        item, diagonal = self._item[where], at - self._at[where] + max(map(len, self._chars))
        text = np.searchsorted(edges, at, "right") - 1
        # Each band spans two steps of diagonals and the next begins one step on.
        bands = int(diagonal.max(initial=0)) // self._width + 2
        key = (text * len(self.items) + item) * bands + diagonal // self._width
        key, count = np.unique(np.concatenate([key, key + 1]), return_counts=True)
        pair, band = key // bands, key % bands
        enough = np.flatnonzero(count >= self._bound[pair % len(self.items)])
        for i in enough:
            text, item = divmod(int(pair[i]), len(self.items))
            own, wanted = chars[edges[text] : edges[text + 1]], self._chars[item]
            middle = int(band[i]) * self._width - max(map(len, self._chars)) - int(edges[text])
            edits, a, b = self._align(wanted, own, middle)
            if edits <= self._edits[item]:
                place = kept[edges[text] + a], kept[edges[text] + b - 1] + 1
                start, end = (int((data[offsets[text] : p] & 0xC0 != 0x80).sum()) for p in place)
                leak = {"item_id": self.items[item][0], "start": start, "end": end, "edits": edits}
                same = [x for x in found[text] if x["item_id"] == leak["item_id"] and x["start"] < end and start < x["end"]]
                if not same:
                    found[text].append(leak)
        return found

    def _align(self, item: np.ndarray, text: np.ndarray, middle: int) -> tuple[int, int, int]:
        for at in range(max(middle - self._width, 0), min(middle + self._width, len(text) - len(item)) + 1):
            if text[at] == item[0] and np.array_equal(text[at : at + len(item)], item):
                return 0, at, at + len(item)
        return banded_edits(item, text, middle, 2 * self._width)


def _finders(benchmark: DataFrame) -> Iterator[LeakFinder]:
    """Indexes over all items, a bounded block of the benchmark in each."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield LeakFinder([tuple(r) for r in own.distinct().collect()])


def _leaks_in(finder: LeakFinder, item_type: DataType):
    fields = [("item_id", item_type), *((name, IntegerType()) for name in ("start", "end", "edits"))]
    kind = ArrayType(StructType([StructField(*f) for f in fields]))

    @arrow_udf(kind)
    def leaks(text: pa.Array) -> pa.Array:
        return pa.array(list(finder.find(text)), to_arrow_type(kind))

    return leaks


def _is_clean(finder: LeakFinder):
    @arrow_udf(BooleanType())
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([not leaks for leaks in finder.find(text)], pa.bool_())

    return clean


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark passage found in a text: ``doc_id, item_id, start, end, edits``.

    ``start`` and ``end`` are character positions. Null and empty texts hold none, and items without
    text match nothing. Rows are judged one by one, so equal rows give equal leaks.
    """
    item_type, texts = benchmark.schema["item_id"].dataType, texts_of(docs)
    found = [
        texts.select("doc_id", F.explode(_leaks_in(finder, item_type)("text")).alias("leak")).select("doc_id", "leak.*")
        for finder in _finders(benchmark)
    ]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; all columns stay."""
    for finder in _finders(benchmark):
        docs = docs.where(_is_clean(finder)("text"))
    return docs


def benchmark_leaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in any document."""
    return benchmark_leaks(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
