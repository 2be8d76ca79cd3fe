"""Report queries: reading versions, writing the document, merges, meta and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.operators import counts as C
from sectorscope.operators import report as P
from sectorscope.plans import news as N
from sectorscope.plans import registry as G
from sectorscope.session import use_utc
from sectorscope.sources import reports as S
from sectorscope.sources.store import shared
from sectorscope.sources.tables import read_table


def _versions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "report_versions")


def report_read(spark: SparkSession, root: str) -> DataFrame:
    """The newest readable report version, one row per sector, blocks as JSON text."""
    return S.report_read(_versions(spark, root))


def report_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The newest readable report re-serialised as one document from its per-sector rows.

    The document is also written as a single UTF-8 file (moved into place only when complete)
    and the sector rows as a table, in the run folder.
    """
    from sectorscope.plans.jobs import run_key
    from sectorscope.session import run_folder
    from sectorscope.sources.store import commit_and_read

    versions = _versions(spark, root)
    folder = out or run_folder(spark, "report_json", run_key(root, DEFAULT_AS_OF))
    rows = commit_and_read(spark, S.report_read(versions), f"{folder}/sector_rows")
    meta = S.report_meta_of_newest(versions).select("meta").scalar()
    document = S.report_document(rows, meta)
    S.write_document(spark, document, f"{folder}/document")
    return document


def _two_newest(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = S.sectors_of(S.newest_versions(versions, 2))
    return rows.where(F.col("age") == 0), rows.where(F.col("age") == 1)


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which sectors changed between the two newest readable report versions."""
    new, old = _two_newest(_versions(spark, root))
    return P.report_changes(new, old)


def report_meta(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's meta object, derived from the run date and the registry snapshot label."""
    fonte = G.snapshot_provenance(spark, root).select("fonte").scalar()
    return spark.range(1).select(*P.meta_row(as_of, fonte))


def news_blocks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """``news`` and ``feed`` JSON blocks per configured sector, from the article feed."""
    relevant = shared(N.labelled_relevant(spark, root, as_of).select(
        "sector_id", "article_id", "day", "source", "title", "tipo", "empresas", "valor"
    ))
    sectors = N._sectors(spark, root)
    news = P.news_json(C.news_block(relevant, sectors, as_of))
    feed = P.feed_json(C.latest_feed(relevant), sectors)
    return news, feed


def merge_news(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fresh news and feed for every configured sector, other blocks kept from the old report."""
    news, feed = news_blocks(spark, root, as_of)
    merged = P.merge_news(read_table(spark, root, "sector_config"), news, feed, report_read(spark, root))
    return merged.select("sector_id", "nome", "cor", "count", "trend", "feed_items", "estrutura", "fonte_setorial", "teses")


def structure_json(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.structure_json(G.structure_block(spark, root, as_of))


def require_report(report: DataFrame) -> DataFrame:
    if report.isEmpty():
        raise RuntimeError("no readable report version: the structure merge needs an existing report")
    return report


def merge_structure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Structure blocks replaced in sectors already in the report; no sector is inserted.

    Fails when no version is readable; the bucket sectors the report lacks are written to the run
    folder as the skipped list.
    """
    from sectorscope.plans.jobs import run_key
    from sectorscope.session import run_folder
    from sectorscope.sources.store import commit_table

    report = require_report(report_read(spark, root))
    structure = structure_json(spark, root, as_of)
    folder = out or run_folder(spark, "merge_structure", run_key(root, as_of))
    commit_table(spark, P.skipped_sectors(report, structure), f"{folder}/skipped_sectors")
    merged = P.merge_structure(report, structure)
    return merged.select("sector_id", "replaced", "ativas")


def skipped_structure_sectors(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bucket sectors the structure merge skips because the report lacks them."""
    return P.skipped_sectors(report_read(spark, root), structure_json(spark, root, as_of))


def sector_report_rows_frame(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sectors = read_table(spark, root, "sector_config").select("sector_id", "nome", "cor")
    mom = N.news_momentum(spark, root, as_of)
    figures = G.structure_figures(spark, root, as_of).select("sector_id", "ativas", "aberturas12m", "baixas12m", "capital_medio")
    return sectors.join(mom, "sector_id", "left").join(figures, "sector_id", "left").select(
        "sector_id", "nome", "cor", "count30", "avg90", "momentum", "trend", "ativas", "aberturas12m", "baixas12m", "capital_medio"
    )

