"""Packing documents into training sequences by lexical retrieval.

Documents are dealt by content into shards of at most a few million tokens: a tree of splits, learnt from a sample,
puts those with similar terms into one leaf. The leaves are then measured, and those below one node of the tree
are joined if they fit into a shard. Each shard has a BM25 inverted index over its documents, with
term frequencies of the whole corpus. A sequence starts with a seed
document. The index returns the seed's nearest neighbours that are still unused, and they fill the
sequence, best first. The one that no longer fits is cut, and its rest is the next seed. So only
the last sequence of a shard can fall short; it is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm.hashing import mix
from sectorscope.llm.tables import read_text_table, texts_of, written
from sectorscope.llm.token_files import TOKEN_COLUMNS, encode_texts
from sectorscope.llm.tokens import vocabulary, worker_tokenizer

SEQUENCE = 2048
SHARD_TOKENS = 4_000_000
#: Leaves of the tree for each shard.
LEAVES = 4
#: BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75
#: Numbers that stand for a document's terms when it is dealt to a shard.
DIMENSIONS = 64
#: Documents that the splits are learnt from: so many for each shard, within these bounds.
SAMPLE, LEAST_SAMPLE, MOST_SAMPLE = 32, 4096, 400_000
#: Terms in more than one of so many documents of a shard are scored for all documents at once.
COMMON = 8


def _documents_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # All texts are encoded by now, and a worker's tokenizer takes more memory than packing a shard.
    worker_tokenizer.cache_clear()
    counts = np.zeros(1 << 17, np.int64)
    for batch in batches:
        for ids, width in zip(batch.column("ids"), batch.column("width"), strict=True):
            # A repeated index adds only once.
            counts[np.frombuffer(ids.as_py(), f"<u{width.as_py()}")] += 1
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": seen, "docs": counts[seen]})


def _outlines(batch: pa.RecordBatch, rarity: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """A unit vector for each document, close for documents that share rare terms."""
    out = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
    for i, (ids, width) in enumerate(zip(batch.column("ids"), batch.column("width"), strict=True)):
        terms, count = np.unique(np.frombuffer(ids.as_py(), f"<u{width.as_py()}"), return_counts=True)
        out[i] = (rarity[terms] * count / (count + K1)).astype(np.float32) @ axes[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _axes(terms: int) -> np.ndarray:
    return np.random.default_rng(3).standard_normal((terms, DIMENSIONS), np.float32)


def _sampled(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    axes = _axes(len(rarity))
    for batch in batches:
        size = [len(ids.as_py()) // width.as_py() for ids, width in zip(batch.column("ids"), batch.column("width"), strict=True)]
        outline = [v.tobytes() for v in _outlines(batch, rarity, axes).astype(np.float16)]
        yield pa.RecordBatch.from_pydict({"size": pa.array(size, pa.int64()), "outline": pa.array(outline, pa.binary())})


def split_by_content(outlines: np.ndarray, sizes: np.ndarray, first: int = 0) -> tuple:
    """A tree that deals documents to shards, from a sample whose ``sizes`` are in shards.

    A node is ``(direction, cut, low, high, end)`` and a leaf ``(first, end)``, a range of shard numbers. A leaf
    has several only if its documents can't be told apart; they are then dealt evenly.
    """
    shards = max(int(np.ceil(sizes.sum())), 1)
    if shards == 1 or len(sizes) < 2:
        return first, first + shards
    centred = outlines - outlines.mean(axis=0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    along = outlines @ direction
    order = np.argsort(along, kind="stable")
    x, n = along[order].astype(np.float64), np.arange(1, len(along))
    apart = np.diff(x) > 1e-4
    if not apart.any():
        return first, first + shards
    share = np.cumsum(sizes[order])[:-1] / sizes.sum()
    even = apart & (share > 0.1) & (share < 0.9)
    total = np.cumsum(x)
    # The cut that leaves both sides most alike within themselves.
    gain = n * (len(x) - n) * (total[:-1] / n - (total[-1] - total[:-1]) / (len(x) - n)) ** 2
    at = int(np.argmax(np.where(even if even.any() else apart, gain, -1)))
    cut = (x[at] + x[at + 1]) / 2
    low = split_by_content(outlines[along <= cut], sizes[along <= cut], first)
    high = split_by_content(outlines[along > cut], sizes[along > cut], low[-1])
    return direction, cut, low, high, high[-1]


def shards_of(tree: tuple, outlines: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The shard of each document; ``spread`` is a hash that deals those of a leaf with several shards."""
    if len(tree) == 2:
        return tree[0] + (spread % np.uint64(tree[1] - tree[0])).astype(np.int64)
    direction, cut, low, high, _ = tree
    out, is_low = np.zeros(len(outlines), np.int64), outlines @ direction <= cut
    for side, rows in ((low, is_low), (high, ~is_low)):
        if rows.any():
            out[rows] = shards_of(side, outlines[rows], spread[rows])
    return out


def _dealt(batches: Iterator[pa.RecordBatch], tree: tuple, rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    axes = _axes(len(rarity))
    for batch in batches:
        # By place, not by id, so rows that share an id spread too.
        part, before = (batch.column(n).to_numpy().astype(np.uint64) for n in ("part", "before"))
        shard = shards_of(tree, _outlines(batch, rarity, axes), mix(mix(part + np.uint64(1)) ^ before))
        yield batch.append_column("leaf", pa.array(shard, pa.int64()))


def join_leaves(tree: tuple, sizes: dict[int, int], limit: int) -> list[tuple[int, int, int]]:
    """``(leaf, shard, ways)``: the leaves below a node share a shard if their ids fit into ``limit``.

    A leaf that is too large alone is dealt evenly to ``ways`` shards, with some room, as documents differ in length.
    """
    def joined(node: tuple) -> list[list[int]]:
        parts = [[leaf] for leaf in range(*node)] if len(node) == 2 else joined(node[2]) + joined(node[3])
        every = sum(parts, [])
        return [every] if sum(sizes.get(leaf, 0) for leaf in every) <= limit else parts

    out, shard = [], 0
    for leaves in joined(tree):
        size = sum(sizes.get(leaf, 0) for leaf in leaves)
        ways = 1 if size <= limit else -(-5 * size // (4 * limit))
        out += [(leaf, shard, ways) for leaf in leaves]
        shard += ways
    return out


class ShardIndex:
    """BM25 postings of one shard. ``rarity`` is the inverse document frequency by token id."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray):
        sizes = np.array([len(t) for t in texts], np.int64)
        # A shard has millions of ids, so they are sorted in place, and positions are 32 bits wide.
        key = np.concatenate(texts, dtype=np.int64)
        key *= len(texts)
        key += np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        key.sort()
        at = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        count = np.diff(at, append=len(key)).astype(np.int32)
        key = key[at]
        term, self.doc = (key // len(texts)).astype(np.int32), (key % len(texts)).astype(np.int32)
        length = K1 * (1 - B + B * sizes / max(sizes.mean(), 1))
        self.weight = (rarity[term] * count * (K1 + 1) / (count + length[self.doc])).astype(np.float32)
        self.terms, self.first = np.unique(term, return_index=True)
        self.first = np.append(self.first, len(term))
        by_doc = np.argsort(self.doc, kind="stable")
        self._term_of = np.searchsorted(self.terms, term)[by_doc]
        self._from = np.searchsorted(self.doc[by_doc], np.arange(len(texts) + 1))
        # Common terms have a row with a weight for every document, the others only their postings.
        common = np.flatnonzero(np.diff(self.first) * COMMON > len(texts))
        self._row = np.full(len(self.terms), -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), len(texts)), np.float32)
        for row, at in enumerate(common):
            postings = slice(self.first[at], self.first[at + 1])
            self._rows[row, self.doc[postings]] = self.weight[postings]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all terms of the seed."""
        terms = self._term_of[self._from[seed] : self._from[seed + 1]]
        row = self._row[terms]
        rare = terms[row < 0]
        size = self.first[rare + 1] - self.first[rare]
        at = np.arange(size.sum()) + np.repeat(self.first[rare] - (np.cumsum(size) - size), size)
        score = np.bincount(self.doc[at], self.weight[at], len(self._from) - 1)
        return score + self._rows[row[row >= 0]].sum(axis=0)

    def nearest(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents, the most similar first; those that share no term come last, in order."""
        score = self.scores(seed)
        free = np.flatnonzero(~used)
        if len(free) > SEQUENCE:  # a document has a token at least, so no more are needed
            free = np.sort(free[np.argpartition(-score[free], SEQUENCE)[:SEQUENCE]])
        return free[np.argsort(-score[free], kind="stable")]


def pack_shard(texts: list[np.ndarray], rarity: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(text, start, length, sequence, offset)`` of all texts of one shard, in sequence order."""
    pieces, sequence = [], 0
    index = ShardIndex(texts, rarity)
    used, start, offset = np.zeros(len(texts), bool), 0, 0
    following = iter(range(len(texts)))
    seed = next(following, None)
    while seed is not None:
        used[seed] = True
        for text in [seed] if len(texts[seed]) - start >= SEQUENCE else [seed, *index.nearest(seed, used).tolist()]:
            at = start if text == seed else 0
            used[text] = True
            length = min(len(texts[text]) - at, SEQUENCE - offset)
            pieces.append((text, at, length, sequence, offset))
            offset += length
            if offset == SEQUENCE:
                break
        if offset < SEQUENCE:
            break
        sequence, offset = sequence + 1, 0
        seed, start = text, at + length
        if start == len(texts[seed]):
            seed, start = next((i for i in following if not used[i]), None), 0
    return _in_powers_of_two(pieces, sequence, offset) if offset else pieces


def _in_powers_of_two(pieces: list[tuple], sequence: int, size: int) -> list[tuple]:
    """Cut the last, short sequence into ones that need no padding."""
    done = [p for p in pieces if p[3] < sequence]
    ends = np.cumsum([1 << i for i in range(size.bit_length() - 1, -1, -1) if size >> i & 1]).tolist()
    for text, at, length, _, offset in pieces[len(done) :]:
        while length:
            part = next(i for i, end in enumerate(ends) if offset < end)
            here = min(length, ends[part] - offset)
            done.append((text, at, here, sequence + part, offset - (ends[part - 1] if part else 0)))
            at, length, offset = at + here, length - here, offset + here
    return done


def _pack(shard: pa.Table, rarity: np.ndarray) -> pa.Table:
    shard = shard.sort_by([("part", "ascending"), ("before", "ascending")])
    raw = zip(shard["ids"].to_pylist(), shard["width"].to_pylist(), strict=True)
    texts = [np.frombuffer(ids, f"<u{width}") for ids, width in raw]
    text, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pack_shard(texts, rarity), strict=True))
    ids = [texts[t][a : a + n].astype("<u4").tobytes() for t, a, n in zip(text, start, length, strict=True)]
    return pa.table({
        "doc_id": shard["doc_id"].take(pa.array(text)),
        "start": start,
        "length": length,
        "doc_tokens": np.array([len(t) for t in texts], np.int64)[text],
        "sequence_id": sequence + (shard["shard"][0].as_py() << 32),
        "offset": offset,
        "ids": pa.array(ids, pa.binary()),
    })


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """All texts, tokenised and cut into sequences of ``SEQUENCE`` ids.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``. Every id
    of every text lies in exactly one piece. ``end_id`` closes each text, so null and empty texts are
    one id long. Repeated rows are packed as often as they occur.
    """
    definition, kind = vocabulary(tokenizer_file), dict(docs.dtypes)["doc_id"]
    tokens = written(texts_of(docs).mapInArrow(lambda it: encode_texts(it, definition, end_id), TOKEN_COLUMNS.format(kind)))
    size = tokens.agg(F.count("*").alias("docs"), F.sum(F.octet_length("ids") / F.col("width")).alias("ids")).first()
    shards = int((size["ids"] or 0) // shard_tokens) + 1
    # One row for each id of the vocabulary.
    terms = tokens.select("width", "ids").mapInArrow(_documents_with_term, "id long, docs long").groupBy("id").agg(
        F.sum("docs").alias("docs")).toPandas()
    rarity = np.zeros(int(terms["id"].max() if len(terms) else 0) + 1, np.float32)
    rarity[terms["id"].to_numpy(np.int64)] = np.log1p((size["docs"] - terms["docs"] + 0.5) / (terms["docs"] + 0.5))
    if shards > 1:
        wanted = min(max(SAMPLE * shards, LEAST_SAMPLE), MOST_SAMPLE) / size["docs"]
        some = tokens.where(F.pmod(F.xxhash64("part", "before"), F.lit(1 << 30)) < int(wanted * (1 << 30)))
        sample = some.select("width", "ids").mapInArrow(lambda it: _sampled(it, rarity), "size long, outline binary").toPandas()
        outlines = np.frombuffer(b"".join(sample["outline"]), np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
        sizes = sample["size"].to_numpy(np.float64)
        tree = split_by_content(outlines, sizes * (LEAVES * size["ids"] / shard_tokens / max(sizes.sum(), 1)))
        placed = written(tokens.mapInArrow(lambda it: _dealt(it, tree, rarity), f"{TOKEN_COLUMNS.format(kind)}, leaf long"))
        measured = placed.groupBy("leaf").agg(F.sum(F.octet_length("ids") / F.col("width")).cast("long")).collect()
        # One row for each leaf, so for about a million ids.
        leaves = docs.sparkSession.createDataFrame(join_leaves(tree, dict(measured), shard_tokens), "leaf long, first long, ways long")
        turn = F.pmod(F.xxhash64("part", "before"), F.col("ways"))
        dealt = placed.join(F.broadcast(leaves), "leaf").withColumn("shard", F.col("first") + turn).drop("leaf", "first", "ways")
    else:
        dealt = tokens.withColumn("shard", F.lit(0))
    return dealt.groupBy("shard").applyInArrow(
        lambda shard: _pack(shard, rarity),
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packing_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece comes from and goes to."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_text_table(spark, root, "documents"), tokenizer_file, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
