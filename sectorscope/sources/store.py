"""Committed job outputs.

Each table of a run is written by Spark into a fresh ``attempt-*`` folder; Spark's own commit
protocol adds ``_SUCCESS`` only when every task has finished. Every run writes a new attempt, so new
input always shows; readers take the newest committed one, and nothing of an earlier run is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Committed attempts of a table as (name, path), oldest first (names sort by write time)."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(
        (st.getPath().getName(), st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("attempt-") and fs.exists(hpath(st.getPath(), "_SUCCESS"))
    )


def committed_attempt(spark: SparkSession, table: str) -> str | None:
    """The newest committed attempt of ``table`` (its current version), or None."""
    done = _committed(spark, table)
    return done[-1][1] if done else None


def attempt_name() -> str:
    return f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_table(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table``, which becomes the current one once complete."""
    path = f"{table.rstrip('/')}/{attempt_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_committed(spark: SparkSession, table: str) -> DataFrame:
    path = committed_attempt(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed output in {table}")
    return spark.read.parquet(path)


def commit_and_read(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` and return it read back: downstream steps start from the written table, which
    cuts the lineage and survives the loss of executors."""
    return spark.read.parquet(commit_table(spark, df, table, partition_by))


def upsert(spark: SparkSession, updates: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Merge ``updates`` over the current version of ``table`` by ``keys`` and publish the result as
    the new version: rows with an updated key are replaced, others kept. Re-applying the same
    updates yields the same content."""
    current = committed_attempt(spark, table)
    merged = updates
    if current is not None:
        old = spark.read.parquet(current).select(*updates.columns)
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    return commit_and_read(spark, merged, table)


def shared(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches of one plan read.

    Spark reuses a shuffle between branches only when their subtrees are identical, which column
    pruning usually prevents; a reliable checkpoint (in the shared ``spark.checkpoint.dir``) runs
    the work once, cuts the lineage and survives the loss of executors.
    """
    from sectorscope.session import checkpoint_root

    spark = df.sparkSession
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
