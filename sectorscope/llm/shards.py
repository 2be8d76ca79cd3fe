"""Assigning records to shards by weighted rendezvous hashing.

Every shard bids for every key with a number drawn from a hash of both, and the highest bid wins. A
shard's bids do not depend on the other shards, so adding one moves only the keys that it wins, and
removing one moves only its own. The bid ``-weight / ln(u)`` with u uniform in (0, 1) makes a shard's
expected share proportional to its weight. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorscope.llm.tables import texts_of, written
from sectorscope.sources.tables import table_path

#: Rows of one shard that are numbered together, about.
ROWS_PER_BLOCK = 100_000


def _bid(key: Column, shard: int, weight: float) -> Column:
    # The top 52 bits of the hash, moved off both ends of (0, 1).
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
    return F.struct((-weight / F.ln(u)).alias("bid"), F.lit(-shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``.

    Equal bids go to the smaller shard number. A null key is a key like any other. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    bids = [_bid(key, shard, float(w)) for shard, w in enumerate(weights)]
    return -(F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def number_rows(rows: DataFrame, shard: str, key: str, out: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``out``.

    A shard is cut into blocks by a hash of the key; blocks are numbered side by side and shifted by
    the sizes of the blocks before them, so no task sorts a whole shard. Repeated keys get numbers
    of their own.
    """
    shards = max(1, rows.select(shard).distinct().count())
    blocks = 1 + rows.count() // (shards * ROWS_PER_BLOCK)
    # The row number spreads a key that repeats very often over all blocks.
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(7), key, F.monotonically_increasing_id()), F.lit(blocks)))
    cut = written(cut) if blocks > 1 else cut.withColumn("_block", F.lit(0).cast("long"))
    sizes = cut.groupBy(shard, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key))
    numbered = cut.withColumn("_place", place).join(offsets, [shard, "_block"])
    return numbered.withColumn(out, F.col("_place") - 1 + F.col("_offset")).drop("_block", "_place", "_offset")


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Each document's shard and its slot there, and its shard if one more of mean weight joined.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``. ``size`` is the text's UTF-8 bytes
    plus 16 for the record's head; a null text has no bytes. Only ids and numbers are shuffled.
    """
    more = [*weights, sum(weights) / len(weights)]
    text = F.coalesce("text", F.lit(""))
    placed = written(texts_of(docs).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), more).alias("grown_shard"),
    ))
    return number_rows(placed, "shard", "doc_id", "slot")


def shards_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents over forty equal shards, with the move that a forty-first would cause."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return shard_documents(docs, [1.0] * 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
