"""Loading the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def plan_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame (file sizes for scans, an upper bound for
    filters and projections of them), read from the optimized plan without running a job."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a dimension only when its estimated size is within ``max_bytes``; a larger one is
    left to Spark, which then shuffles both sides (or, with AQE, broadcasts on measured size)."""
    return F.broadcast(df) if plan_size_bytes(df) <= max_bytes else df
