"""Removing byte strings that occur more than once anywhere in a corpus, with a suffix sort.

Sorting every suffix of a corpus moves many times its size. Suffixes can only share their first ``window``
bytes if they also share the anchor there, the ``anchor_bytes`` long string with the smallest hash, so:

1. Consecutive suffixes with one anchor form a block. A block whose anchor occurs once has no repeats.
2. If all blocks of an anchor are equal, all their suffixes repeat.
3. The other anchors mark places where copies begin, end or differ. One block of each kind is read
   again, and the suffixes of an anchor's blocks are sorted together (see :mod:`~sectorscope.llm.suffixes`).
   Neighbours in that order which agree on ``window`` bytes repeat.
4. An anchor with more than ``CROWD`` different blocks doesn't fit into one task. Its suffixes
   are counted by their hashes instead, which combines equal ones before the shuffle.

The results return to all copies of a block, and the bytes they cover are cut. Equal blocks are taken for
equal on 128 bits; sorted neighbours are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sectorscope.llm.hashing import byte_runs, text_bytes
from sectorscope.llm.suffixes import Suffixes
from sectorscope.llm.tables import BROADCAST_IDS, free_name, read_text_table, written

WINDOW = 200
ANCHOR_BYTES = 32
#: Different blocks of one anchor that are sorted in one task.
CROWD = 4096
#: Keys with more than one in so many of all rows are joined by broadcast.
FREQUENT = 10_000
#: Suffixes whose anchors are found at a time, and blocks that are sorted at a time.
_STEP, _BATCH = 1 << 18, 4096
_POSITION_BITS = np.uint64(20)


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of some texts, a few at a time: text, first byte in it, suffixes, and hashes of anchor and bytes."""
    for begin in range(0, max(len(data) - window + 1, 0), _STEP):
        part = data[begin : begin + _STEP + window - 1]
        runs, n = byte_runs(part), len(part) - window + 1
        place = np.arange(len(part) - k + 1)
        low = runs.of(place, place + k) >> _POSITION_BITS << _POSITION_BITS | place.astype(np.uint64)
        span = 1
        while 2 * span <= window - k + 1:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        rest = window - k + 1 - span
        low = np.minimum(low[:n], low[rest : rest + n])
        anchor = (low & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(begin, begin + n), "right") - 1
        whole = np.flatnonzero(np.arange(begin, begin + n) + window <= offsets[text + 1])
        if not len(whole):
            continue
        anchor, text = anchor[whole], text[whole]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
        size = np.diff(np.append(new, len(whole)))
        start, anchor, text = whole[new], anchor[new], text[new]
        yield text, start + begin - offsets[text], size, runs.of(anchor, anchor + k), runs.of(start, start + size + window - 1)


def _find_blocks(batches: Iterator[pa.RecordBatch], window: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, check = (batch.column(c).to_numpy() for c in ("key", "check"))
        for text, at, size, anchor, block in _blocks(*text_bytes(batch.column("text")), window, k):
            yield pa.RecordBatch.from_pydict({
                "key": key[text], "check": check[text], "at": at.astype(np.int32), "size": size.astype(np.int32),
                "anchor": anchor.view(np.int64), "block": block.view(np.int64),
            })


def _read_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks listed for each text. Equal rows follow each other and are read once."""
    last = None
    for batch in batches:
        rows = zip(*(batch.column(c) for c in ("key", "check", "text", "blocks")), strict=True)
        for key, check, text, blocks in rows:
            if (key, check) == last:
                continue
            last = key, check
            data, listed = text.as_py().encode(), pa.RecordBatch.from_struct_array(blocks.values)
            spans = zip(listed.column("at").to_pylist(), listed.column("size").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    *(listed.column(c) for c in ("anchor", "block", "size")),
                    pa.array([data[at : at + size + window - 1] for at, size in spans], pa.binary()),
                ],
                ["anchor", "block", "size", "data"],
            )


def _suffixes_of(blocks: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some blocks, and for each suffix its start there, its block and its place in the block."""
    data, offsets = text_bytes(blocks.column("data"))
    size = blocks.column("size").to_numpy().astype(np.int64)
    block = np.repeat(np.arange(len(size)), size)
    inner = np.arange(len(block)) - np.repeat(np.cumsum(size) - size, size)
    return data, offsets[block] + inner, block, inner


def _sort_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each anchor's blocks; returns the stretches of each block that repeat.

    Blocks arrive in the order of their anchors, and an anchor's blocks are sorted together.
    """
    waiting: list[pa.RecordBatch] = []

    def sort(blocks: pa.Table) -> pa.RecordBatch:
        anchor = blocks.column("anchor").to_numpy()
        data, start, block, inner = _suffixes_of(blocks, window)
        again = Suffixes(data, window).repeated(start, anchor[block])
        first = again & ~(np.concatenate([[False], again[:-1]]) & (inner > 0))
        stretch = np.cumsum(first)[again]
        first = np.flatnonzero(first)
        return pa.RecordBatch.from_pydict({
            "anchor": anchor[block[first]],
            "block": blocks.column("block").to_numpy()[block[first]],
            "skip": inner[first].astype(np.int32),
            "size": np.bincount(stretch, minlength=len(first) + 1)[1:].astype(np.int32),
        })

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _BATCH:
            blocks = pa.Table.from_batches(waiting)
            anchor = blocks.column("anchor").to_numpy()
            # The last anchor may have more blocks in the next batch.
            done = int(np.searchsorted(anchor, anchor[-1]))
            if done:
                yield sort(blocks.slice(0, done))
            waiting = blocks.slice(done).to_batches()
    if waiting:
        yield sort(pa.Table.from_batches(waiting))


def _hash_suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, start, block, inner = _suffixes_of(pa.Table.from_batches([batch]), window)
        yield pa.RecordBatch.from_pydict({
            "anchor": batch.column("anchor").to_numpy()[block],
            "block": batch.column("block").to_numpy()[block],
            "skip": inner.astype(np.int32),
            "suffix": byte_runs(data).of(start, start + window).view(np.int64),
        })


def _with_keys(docs: DataFrame, key: str, check: str) -> DataFrame:
    """Two hashes of id and text name a row; equal rows share them."""
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).withColumn(check, F.xxhash64("text", F.lit(1), "doc_id"))


def _join_kinds(rows: DataFrame, kinds: DataFrame, on: list[str], total: int) -> DataFrame:
    """Join ``kinds``, one row for each key with the number ``n`` of its rows; frequent keys are not shuffled.

    A key is frequent if it has more than one in ``FREQUENT`` of all rows, so there are fewer than that.
    """
    often = F.col("n") * FREQUENT > total
    frequent = F.broadcast(kinds.where(often).drop("n"))
    others = rows.join(frequent.select(*on), on, "left_anti").join(kinds.where(~often).drop("n"), on)
    return rows.join(frequent, on).unionByName(others)


def repeated_stretches(
    docs: DataFrame, window: int = WINDOW, anchor_bytes: int = ANCHOR_BYTES, crowd: int = CROWD
) -> DataFrame:
    """Strings of ``window`` bytes that also start elsewhere in ``docs``: ``key, check, at, size``.

    ``size`` consecutive ones start at byte ``at`` of the row's text. ``key`` and ``check`` are hashes of
    the row's id and text. Null texts and those shorter than a window have none.
    """
    k = min(anchor_bytes, window)
    texts = _with_keys(docs.select("doc_id", "text"), "key", "check").select("key", "check", "text")
    blocks = written(texts.mapInArrow(
        lambda it: _find_blocks(it, window, k), "key long, check long, at int, size int, anchor long, block long"
    ))
    total = blocks.count()
    anchors = written(blocks.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high")
    ).where("n > 1").select("anchor", "n", (F.col("low") != F.col("high")).alias("mixed")))
    shared = written(_join_kinds(blocks, anchors, ["anchor"], total))
    mixed = shared.where("mixed").drop("mixed")

    kinds = written(mixed.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "check", "at", "size")).alias("one")
    ))
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > crowd).select("anchor")
    listed = kinds.groupBy("one.key", "one.check").agg(
        F.collect_list(F.struct("anchor", "block", "one.at", "one.size")).alias("blocks")
    )
    parts = written(texts.join(listed, ["key", "check"]).mapInArrow(
        lambda it: _read_blocks(it, window), "anchor long, block long, size int, data binary"
    ))
    stretch = "anchor long, block long, skip int, size int"
    found = parts.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda it: _sort_blocks(it, window), stretch
    )
    suffixes = parts.join(crowds, "anchor", "left_semi").mapInArrow(
        lambda it: _hash_suffixes(it, window), "anchor long, block long, skip int, suffix long"
    )
    again = suffixes.groupBy("anchor", "suffix").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "suffix")
    counted = suffixes.join(again, ["anchor", "suffix"]).select("anchor", "block", "skip", F.lit(1).alias("size"))
    # A block with copies repeats as a whole, whatever the sort found in it.
    parted = written(found.union(counted)).join(kinds.where("n = 1"), ["anchor", "block"])
    copied = kinds.where("n > 1").select("anchor", "block", "n")
    whole = _join_kinds(mixed, copied, ["anchor", "block"], total).select("key", "check", "at", "size")
    parts_of = parted.select("one.key", "one.check", F.col("one.at") + F.col("skip"), "size")
    return shared.where("not mixed").select("key", "check", "at", "size").union(whole).union(parts_of)


def _byte_cutter(window: int):
    @arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(text: pa.Array, stretches: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for one, found in zip(text, stretches, strict=True):
            data = np.frombuffer((one.as_py() or "").encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            at, size = (c.to_numpy().astype(np.int64) for c in found.values.flatten())
            np.add.at(depth, at, 1)
            np.add.at(depth, at + size + window - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["n_removed", "n_spans", "kept"],
        )

    return cut


def cut_repeated_bytes(
    docs: DataFrame, out: str, window: int = WINDOW, anchor_bytes: int = ANCHOR_BYTES, crowd: int = CROWD
) -> DataFrame:
    """``docs`` with a new column ``out``: ``struct<n_bytes, n_removed, n_spans, kept>``.

    Every byte of ``text`` goes that is covered by a string of ``window`` bytes which also starts anywhere else,
    in the same row or another one, so no copy stays. Strings are judged on the texts as they come in
    and never reach from one row into the next. ``n_spans`` counts the stretches removed and
    ``kept`` holds the other bytes, which may cut a character in two. A null or empty text has no bytes. Repeated rows
    are copies of each other. All rows and other columns stay.
    """
    key, check, found = (free_name(docs, name) for name in ("row_key", "row_check", "stretches"))
    per_row = written(
        repeated_stretches(docs, window, anchor_bytes, crowd)
        .groupBy(F.col("key").alias(key), F.col("check").alias(check))
        .agg(F.collect_set(F.struct("at", "size")).alias(found))
    )
    keyed = _with_keys(docs, key, check)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")

    def with_result(rows: DataFrame, removed: Column, spans: Column, kept: Column) -> DataFrame:
        result = F.struct(size, removed.alias("n_removed"), spans.alias("n_spans"), kept.alias("kept"))
        return rows.select(*docs.columns, result.alias(out))

    # Texts without repeats are not shuffled while the keys of the others are few enough to broadcast.
    rows = per_row.select(key, check)
    rows = F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows
    none = F.lit(0).cast("long")
    clean = with_result(
        keyed.join(rows, [key, check], "left_anti"), none, none, F.coalesce(F.col("text"), F.lit("")).cast("binary")
    )
    cut = free_name(keyed, "cut")
    touched = keyed.join(rows, [key, check], "left_semi").join(per_row, [key, check])
    touched = touched.withColumn(cut, _byte_cutter(window)("text", found))
    return clean.union(with_result(touched, *(F.col(cut)[c] for c in ("n_removed", "n_spans", "kept"))))


def repeated_bytes_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those removed because they repeat somewhere, and a hash of the rest."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    return cut_repeated_bytes(docs, "cut").select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
