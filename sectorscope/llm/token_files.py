"""Compressed files of token ids, in ascending document order.

A set of token files is a folder with two Parquet tables. ``frequencies`` holds the one frequency table
that all blocks share. ``blocks`` holds one row per block of whole documents: the ids coded by
:mod:`sectorscope.llm.rans`, the checkpoints for decoding its stretches side by side, a checksum of the
ids, and the documents' ids and lengths. Blocks are independent, so any task can read any of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import rans
from sectorscope.llm.tables import read_text_table, texts_of, written
from sectorscope.llm.tokens import vocabulary, worker_tokenizer
from sectorscope.session import run_folder

#: Ids of a block, about; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
TOKEN_COLUMNS = "part int, doc_id {}, before long, width int, ids binary"


def encode_texts(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text, ``width`` bytes each, with its partition and the ids before it there."""
    tokenizer, part, before = worker_tokenizer(definition), TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows, ids, at in tokenizer.encode(batch.column("text"), end_id):
            raw = ids.astype("<u4" if ids.max(initial=0) > 0xFFFF else "<u2").tobytes()
            width = len(raw) // max(len(ids), 1)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * (len(at) - 1), pa.int32()),
                "doc_id": batch.column("doc_id")[rows],
                "before": before + at[:-1],
                "width": pa.array([width] * (len(at) - 1), pa.int32()),
                "ids": pa.array([raw[a:b] for a, b in zip(at[:-1] * width, at[1:] * width, strict=True)], pa.binary()),
            })
            before += len(ids)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids, width in zip(batch.column("ids"), batch.column("width"), strict=True):
            more = np.bincount(np.frombuffer(ids.as_py(), f"<u{width.as_py()}"))
            if len(more) > len(counts):
                counts = np.append(counts, np.zeros(len(more) - len(counts), np.int64))
            counts[: len(more)] += more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": seen, "count": counts[seen]})


def _code_blocks(
    batches: Iterator[pa.RecordBatch], table: rans.FrequencyTable, offsets: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    def block(part, start, docs, pieces):
        ids = np.concatenate(pieces)
        stream, checkpoints = rans.encode(ids, table)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()),
            "start": [start],
            "doc_ids": pa.array([docs], pa.list_(id_type)),
            "lengths": [[len(p) for p in pieces]],
            "stream": [stream],
            "checkpoints": [checkpoints],
            "checksum": [zlib.crc32(ids.astype("<u4"))],
        })

    part, start, docs, pieces, size, id_type = None, 0, [], [], 0, pa.null()
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for row in zip(*(batch.column(n) for n in ("part", "doc_id", "before", "width", "ids")), strict=True):
            own_part, doc, before, width, raw = (x.as_py() for x in row)
            at = offsets[own_part] + before
            # Files may be read in any order; a block only takes documents that follow each other.
            if pieces and (size >= BLOCK_IDS or own_part != part or at != start + size):
                yield block(part, start, docs, pieces)
                docs, pieces, size = [], [], 0
            if not pieces:
                part, start = own_part, at
            ids = np.frombuffer(raw, f"<u{width}")
            docs.append(doc)
            pieces.append(ids)
            size += len(ids)
    if pieces:
        yield block(part, start, docs, pieces)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise every text and write the ids to ``path``, a folder that must not exist yet.

    Documents are stored in ascending ``doc_id`` order, null first and rows that share an id side by
    side. Each text is followed by ``end_id``; null and empty texts are ``end_id`` alone.
    """
    spark, definition = docs.sparkSession, vocabulary(tokenizer_file)
    id_field = docs.select("doc_id").schema[0]
    kind = id_field.dataType.simpleString()
    # Ordered before they are tokenised: finding the ranges reads the rows once more.
    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = written(ordered.mapInArrow(
        lambda it: encode_texts(it, definition, end_id),
        TOKEN_COLUMNS.format(kind),
    ))
    # One row for each id of the vocabulary, and one for each partition: both are small at any size.
    counts = tokens.select("width", "ids").mapInArrow(_count_ids, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count")
    ).toPandas()
    table = rans.FrequencyTable.from_counts(counts["id"].to_numpy(np.int64), counts["count"].to_numpy(np.int64))
    spark.createDataFrame(counts.astype("int64"), "id long, count long").coalesce(1).write.parquet(f"{path}/frequencies")
    last = F.max(F.struct("before", (F.octet_length("ids") / F.col("width")).cast("long").alias("own"))).alias("last")
    sizes = tokens.groupBy("part").agg(last).select("part", F.expr("last.before + last.own").alias("size")).collect()
    offsets, total = {}, 0
    for row in sorted(sizes):
        offsets[row["part"]] = total
        total += row["size"]
    blocks = tokens.mapInArrow(
        lambda it: _code_blocks(it, table, offsets),
        f"part int, start long, doc_ids array<{kind}>, lengths array<long>, stream binary, checkpoints binary, checksum long",
    )
    parts = max(offsets, default=0) + 1
    blocks.repartitionById(parts, F.col("part")).sortWithinPartitions("start").drop("part").write.parquet(f"{path}/blocks")


def _decode_blocks(batches: Iterator[pa.RecordBatch], table: rans.FrequencyTable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            lengths = row["lengths"].values.to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            ids = rans.decode(row["stream"].as_py(), row["checkpoints"].as_py(), int(ends[-1]), table).astype("<u4")
            if zlib.crc32(ids) != row["checksum"].as_py():
                raise ValueError(f"the block at id {row['start'].as_py()} is damaged")
            raw = ids.tobytes()
            own = [raw[4 * a : 4 * b] for a, b in zip(ends - lengths, ends, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["doc_ids"].values,
                "start": row["start"].as_py() + ends - lengths,
                "n_tokens": lengths,
                "ids": pa.array(own, pa.binary()),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a set of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers. A block whose checksum does not hold fails the read.
    """
    counts = spark.read.parquet(f"{path}/frequencies").toPandas()
    table = rans.FrequencyTable.from_counts(counts["id"].to_numpy(), counts["count"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(
        lambda it: _decode_blocks(it, table), f"doc_id {kind}, start long, n_tokens long, ids binary"
    )


def token_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    path = run_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_text_table(spark, root, "documents"), path, tokenizer_file, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
