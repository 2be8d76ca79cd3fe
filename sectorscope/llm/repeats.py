"""Removing long passages that repeat across documents, by compacting their de Bruijn graph.

Every run of ``window`` words is an edge of the graph. A document is a walk along its edges, and
text shared by documents is a path that they have in common. Storing each edge would cost more than
the text, so paths are compacted first:

1. Each edge is filed under its anchor, the smallest hash among the short word k-mers inside it.
   Consecutive edges with the same anchor have no other way to go on and form one path. Equal
   passages always give equal paths, about one row for every twenty words.
2. Equal paths meet on their hash. Every copy but the one in the first document repeats as a whole.
3. Two different paths with the same anchor mark a branch: documents agree up to a point and then
   part. The first document of each such path opens it into its edges, at every place where it has
   the path, and edges meet on their own hashes.
4. The coordinates of repeated paths and edges return to their documents, where the words they cover
   are cut.

A hash only counts together with the anchor's, so two runs of words are taken for equal on 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sectorscope.llm.hashing import Words, mix, run_hashes, split_words
from sectorscope.llm.tables import free_name, read_text_table, rows_with_ids, texts_of, written

WINDOW = 50
ANCHOR_WORDS = 8
_POSITION_BITS = 28


def _anchors(words: Words, at: np.ndarray, window: int, k: int) -> np.ndarray:
    """For the window at each position in ``at``: where its smallest k-mer starts (the first of equals)."""
    n = len(words.hashes)
    starts = np.arange(n - k + 1)
    order = run_hashes(words.hashes, starts, starts + k) >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)
    order |= starts.astype(np.uint64)
    span, low = 1, order
    while 2 * span <= window - k + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    smallest = np.minimum(low[at], low[at + window - k + 1 - span])
    return (smallest & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)


def _paths(words: Words, window: int, k: int) -> tuple[np.ndarray, ...]:
    """For each path: its text, first word, number of edges, and the hashes of its anchor and its words."""
    at, first = words.windows(window)
    if not len(at):
        return at, at, at, at.astype(np.uint64), at.astype(np.uint64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    anchor = _anchors(words, at, window, k)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    size = np.diff(np.append(new, len(at)))
    start, anchor = at[new], anchor[new]
    whole = run_hashes(words.hashes, start, start + size + window - 1)
    return text[new], start, size, run_hashes(words.hashes, anchor, anchor + k), whole


def _paths_of(batches: Iterator[pa.RecordBatch], window: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for words in split_words(batch.column("text")):
            text, start, size, anchor, path = _paths(words, window, k)
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids[words.rows][text],
                "at": (start - words.first[text]).astype(np.int32),
                "edges": size.astype(np.int32),
                "anchor": anchor.view(np.int64),
                "path": path.view(np.int64),
            })


def _edges_of(batches: Iterator[pa.RecordBatch], window: int, k: int) -> Iterator[pa.RecordBatch]:
    """Open the listed paths of each document, wherever they stand in it, into one row per edge."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        listed = batch.column("paths")
        offsets, hashes = listed.offsets.to_numpy(), listed.values.to_numpy().view(np.uint64)
        for words in split_words(batch.column("text")):
            rows = np.arange(words.rows.start, words.rows.stop)
            wanted = np.repeat(np.arange(len(rows)), offsets[rows + 1] - offsets[rows])
            text, start, size, anchor, path = _paths(words, window, k)
            own = hashes[offsets[rows[0]] : offsets[rows[-1] + 1]]
            # Each text opens only what is listed for it, so its number goes into the comparison.
            open_ = np.isin(path ^ mix(text.astype(np.uint64)), own ^ mix(wanted.astype(np.uint64)))
            text, start, size, anchor = text[open_], start[open_], size[open_], anchor[open_]
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text, start = np.repeat(text, size), np.repeat(start, size) + inner
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids[rows][text],
                "at": (start - words.first[text]).astype(np.int32),
                "anchor": np.repeat(anchor, size).view(np.int64),
                "edge": run_hashes(words.hashes, start, start + window).view(np.int64),
            })


def repeated_runs(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of edges that also start in a document with a smaller id: ``doc_id, at, edges``.

    ``at`` is the first word, counted from 0; ``edges`` consecutive windows start there. Texts that
    are null or shorter than a window have none, and neither have rows without an id. Repeats within
    one document do not count. Rows that share an id count as one document.
    """
    texts = texts_of(docs).where(F.col("doc_id").isNotNull())
    id_type = dict(docs.dtypes)["doc_id"]
    k = min(anchor_words, window)
    paths = written(
        texts.mapInArrow(
            lambda it: _paths_of(it, window, k), f"doc_id {id_type}, at int, edges int, anchor long, path long"
        )
    )
    key = ["anchor", "path", "edges"]
    distinct = written(
        paths.groupBy(*key).agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    )
    copied = distinct.where("source_id < last").select(*key, "source_id")
    whole = paths.join(copied, key).where("doc_id > source_id").select("doc_id", "at", "edges")

    branches = distinct.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1").select("anchor")
    opened = written(
        distinct.join(branches, "anchor").groupBy(F.col("source_id").alias("doc_id")).agg(F.collect_list("path").alias("paths"))
    )
    edges = written(
        rows_with_ids(texts, opened.select("doc_id")).join(opened, "doc_id").mapInArrow(
            lambda it: _edges_of(it, window, k), f"doc_id {id_type}, at int, anchor long, edge long"
        )
    )
    shared = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    single = edges.join(shared.where("source_id < last"), ["anchor", "edge"]).where("doc_id > source_id")
    return whole.union(single.select("doc_id", "at", F.lit(1)))


def _word_cutter(window: int):
    @arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for one, spans in zip(text, runs, strict=True):
            words = (one.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid and len(spans.values):
                at, edges = (c.to_numpy().astype(np.int64) for c in spans.values.flatten())
                depth = np.zeros(len(words) + 1, np.int64)
                fits = at < len(words)
                np.add.at(depth, at[fits], 1)
                np.add.at(depth, np.minimum(at + edges + window - 1, len(words))[fits], -1)
                keep = np.cumsum(depth[:-1]) == 0
                words = list(compress(words, keep.tolist()))
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    return cut


def cut_repeats(docs: DataFrame, out: str, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs`` with a new column ``out``: ``struct<n_words, n_removed, kept>``.

    Every word is removed that a repeated window covers (see :func:`repeated_runs`); windows are
    judged on the texts as they come in. ``kept`` is the remaining words joined by single spaces, an
    empty string for null, empty and wholly repeated texts. All other columns and rows stay.
    """
    own, spans = free_name(docs, "run_doc_id"), free_name(docs, "runs")
    runs = repeated_runs(docs, window, anchor_words)
    of = runs.groupBy(F.col("doc_id").alias(own)).agg(F.collect_list(F.struct("at", "edges")).alias(spans))
    joined = docs.join(of, F.col("doc_id") == F.col(own), "left")
    return joined.withColumn(out, _word_cutter(window)("text", spans)).drop(own, spans)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` brought up to date where it exists.

    Texts without repeats stay as they are, white space included.
    """
    cut = free_name(docs, "cut")
    text = F.when(F.col(cut)["n_removed"] > 0, F.col(cut)["kept"]).otherwise(F.col("text"))
    done = cut_repeats(docs, cut).withColumn("text", text).drop(cut)
    if "n_chars" not in docs.columns:
        return done
    kind = docs.schema["n_chars"].dataType
    return done.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def repeats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeats of an earlier document, and a hash of the rest."""
    docs = texts_of(read_text_table(spark, root, "documents"))
    return cut_repeats(docs, "cut").select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
