"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.session import run_folder, ship_library
from sectorscope.sources.tables import table_path


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder; Python workers can import this package afterwards."""
    ship_library(spark)
    return spark.read.parquet(table_path(root, name))


def texts_of(docs: DataFrame) -> DataFrame:
    """The two columns that operators read, whatever else the table carries."""
    return docs.select("doc_id", "text")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor repeats the tasks it had, never the steps before.
    """
    path = run_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Ids that are broadcast to pick rows of a large table; beyond this, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def rows_with_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``doc_id`` is in ``ids`` (already written), or with ``left_anti`` the others.

    The ids are counted first. Up to ``BROADCAST_IDS`` they are broadcast, so the texts of other
    documents are never shuffled; more of them meet the table in a shuffle join.
    """
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, "doc_id", how)
