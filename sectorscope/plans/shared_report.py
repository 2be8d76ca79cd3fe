"""The report that the news job and the registry job fill together.

Each job keeps its half in a table of its own, and the report is the join of both halves with the newest landed
version, which has the editorial blocks. No job changes what the other wrote, so they may run in any order or at
the same time, and a sector gets its registry figures whether or not an earlier report had it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators import report as P
from sectorscope.sources import reports as RS
from sectorscope.sources.store import commit_table, committed_attempt
from sectorscope.sources.tables import read_table

NEWS, STRUCTURE = "report_news", "report_structure"


def _newest_version(spark: SparkSession, root: str) -> int | None:
    newest = RS.newest_versions(read_table(spark, root, "report_versions"), 1).select("version_id").first()
    return newest and newest[0]


def keep_half(spark: SparkSession, root: str, half: str, rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the newest ``half`` of the report in ``folder``; it counts until a newer version lands."""
    version = F.lit(_newest_version(spark, root)).cast("long")
    commit_table(spark, rows.withColumn("version_id", version), f"{folder}/{half}")


def _half(spark: SparkSession, half: str, folder: str, landed: int | None) -> DataFrame | None:
    path = committed_attempt(spark, f"{folder}/{half}")
    if path is None:
        return None
    rows = spark.read.parquet(path)
    return rows.drop("version_id") if landed is None or not rows.where(F.col("version_id") >= landed).isEmpty() else None


def current_report(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The report as it stands, one row per sector.

    With a news half it has the configured sectors, else those of the newest landed version. A half that is
    older than that version gives way to it.
    """
    landed = _newest_version(spark, root)
    news, structure = (_half(spark, half, folder, landed) for half in (NEWS, STRUCTURE))
    report = RS.report_read(read_table(spark, root, "report_versions"))
    if news is not None:
        blocks = news.select("sector_id", "count", "trend", "news"), news.select("sector_id", "feed", "feed_items")
        report = P.merge_news(news, *blocks, report)
    if structure is not None:
        report = P.merge_structure(report.select(*P.REPORT_ROW), structure)
    return report.select("sector_id", F.lit(landed).cast("long").alias("version_id"), *P.REPORT_ROW[1:])


def write_report(spark: SparkSession, rows: DataFrame, as_of, folder: str) -> str:
    """Write the report document for ``rows`` (one per sector) with meta derived from the blocks."""
    meta = spark.range(1).select(*P.meta_row(as_of, P.registry_source(rows)))
    return RS.write_document(spark, RS.report_document(rows, P.meta_json(meta)), f"{folder}/document")


def publish_report(spark: SparkSession, root: str, as_of, folder: str) -> None:
    """Write the document of the current report, again if a half was renewed meanwhile.

    So the newest document always has the newest halves, also when both jobs end at once.
    """
    def halves() -> list[str | None]:
        return [committed_attempt(spark, f"{folder}/{half}") for half in (NEWS, STRUCTURE)]

    written = None
    while written != (written := halves()):
        write_report(spark, current_report(spark, root, folder), as_of, folder)


def read_document(spark: SparkSession, folder: str) -> DataFrame:
    """The newest document below ``folder``, one row per sector."""
    path = RS.newest_document(spark, f"{folder}/document")
    if path is None:
        raise FileNotFoundError(f"no report document in {folder}")
    text = spark.read.text(path, wholetext=True)
    return RS.report_read(text.select(F.lit(1).alias("version_id"), F.lit(None).alias("written_at"), F.col("value").alias("body")))
