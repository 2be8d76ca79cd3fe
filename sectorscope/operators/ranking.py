"""Numbering rows within large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.sources.store import shared


def sequence_within(df: DataFrame, group: str, order: str) -> DataFrame:
    """Number rows from 1 within ``group`` by a unique ``order`` column, without sorting a whole group in one task.

    Rows are sorted into ranges once, and a range is numbered on its own; the sizes of a group's earlier ranges,
    one number for each task, are added. Ranges have about equal numbers of rows however far apart the values are.
    """
    ranged = shared(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy(group, "_part").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_part", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    return ranged.withColumn("_place", place).join(offsets, [group, "_part"]).withColumn("seq", F.col("_off") + F.col("_place")).drop(
        "_part", "_place", "_off"
    )


def rank_in_blocks(df: DataFrame, groups: Sequence[str], order: Sequence[str], block: Column) -> DataFrame:
    """``rank`` (from 1) of each row within ``groups`` by ``order``, computed block by block.

    ``block`` must be a long that never decreases along ``order`` (for example the minute of a
    timestamp that leads the order). Rows are numbered inside their (group, block) only, and each
    block is offset by the row counts of the earlier blocks of its group, taken from a small
    per-block count table. No window ever spans a whole group.
    """
    g = list(groups)
    with_blk = df.withColumn("_blk", block.cast("long"))
    counts = with_blk.groupBy(*g, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_c").over(Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_c")
    w = Window.partitionBy(*g, "_blk").orderBy(*[F.col(c) for c in order])
    return (
        with_blk.join(offsets, [*g, "_blk"])
        .withColumn("rank", (F.col("_off") + F.row_number().over(w)).cast("int"))
        .drop("_blk", "_off")
    )
