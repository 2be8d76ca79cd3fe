"""Ingestion queries: fetch slices, landed responses, record caps and the news archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.functions.dates import as_date
from sectorscope.operators import articles as A
from sectorscope.operators import ingest as I
from sectorscope.session import run_folder, use_utc
from sectorscope.sources.responses import article_payload_scan as scan_payload
from sectorscope.sources.responses import response_rejections
from sectorscope.sources.store import commit_table
from sectorscope.sources.tables import broadcast_bounded, read_table

DEFAULT_NOW = "2026-07-20 06:00:00"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _sectors(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_bounded(_read(spark, root, "sector_config"))


def backfill_windows(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """The 26 weekly fetch slices of the 180 days before ``now``, per configured sector."""
    return I.backfill_windows(_sectors(spark, root), now)


def article_payload_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per article element of every accepted landed API response.

    The rejected responses are counted by reason into the run folder as the scan's side table.
    """
    from sectorscope.plans.jobs import run_key

    responses = _read(spark, root, "api_responses")
    folder = out or run_folder(spark, "payload_scan", run_key(root, DEFAULT_AS_OF))
    commit_table(spark, _reject_counts(responses), f"{folder}/rejected_by_reason")
    return scan_payload(responses).drop("slice_end", "sourcecountry", "language")


def _reject_counts(responses: DataFrame) -> DataFrame:
    return response_rejections(responses).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("responses"))


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that yield no articles, counted per reason (status, not JSON, no articles)."""
    return _reject_counts(_read(spark, root, "api_responses"))


def ingest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed response: articles held, failed, and whether the 250-record cap was hit."""
    return I.ingest_coverage(_read(spark, root, "api_responses"))


def backfill_progress(spark: SparkSession, root: str) -> DataFrame:
    """Articles fetched and articles kept after deduplication, slice by slice of every landed run."""
    return I.backfill_progress(_read(spark, root, "api_responses"))


def backfill_resume_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Slices still to fetch after a stopped backfill, with attempts so far; runs start at 06:00 of ``as_of``."""
    now = f"{as_date(as_of)} 06:00:00"
    return I.backfill_resume_plan(_sectors(spark, root), _read(spark, root, "api_responses"), now)


def _clean(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.clean_articles(_read(spark, root, "news_articles"), as_of)


def window_cap(spark: SparkSession, root: str, now=DEFAULT_NOW, cap: int | None = I.RECORD_CAP) -> DataFrame:
    """Articles in their weekly fetch slice, keeping the earliest ``cap`` per sector and slice."""
    return I.window_cap(_clean(spark, root), _sectors(spark, root), now, cap)


def cap_loss(spark: SparkSession, root: str, now=DEFAULT_NOW, cap: int = I.RECORD_CAP) -> DataFrame:
    """Per sector and weekly slice, the articles a fetch cap of ``cap`` would drop."""
    return I.cap_loss(_clean(spark, root), _sectors(spark, root), now, cap)


def archive_scan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archive records of the 181 dates ending at ``as_of``."""
    return I.archive_scan(_read(spark, root, "news_archive"), as_of)


def archive_filter(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, sources: Sequence[str] | None = None,
    terms: Mapping[str, Sequence[str]] = I.ARCHIVE_TERMS,
) -> DataFrame:
    """Archive records per sector by source allow-list and theme or organisation terms."""
    return I.archive_filter(archive_scan(spark, root, as_of), terms, sources).select("record_id", "sector_id")


def gap_fill(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, sources=None, terms=I.ARCHIVE_TERMS) -> DataFrame:
    filtered = I.archive_filter(archive_scan(spark, root, as_of), terms, sources)
    return I.archive_gap_fill(_sectors(spark, root), _read(spark, root, "api_responses"), filtered)


def archive_gap_fill_job(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, sources=None, terms=I.ARCHIVE_TERMS, out: str | None = None
) -> DataFrame:
    """Fill slices the API left empty with matching archive articles, deduplicated by URL slug.

    Also writes the union of the API's clean articles and the filled rows, each marked with its
    origin, to the run folder. Returns the filled rows.
    """
    filled = gap_fill(spark, root, as_of, sources, terms)
    api = A.clean_articles(scan_payload(_read(spark, root, "api_responses")), as_of, distinct=False)
    from sectorscope.plans.jobs import run_key

    folder = out or run_folder(spark, "archive_gap_fill", run_key(root, as_of))
    commit_table(spark, I.union_with_api(api, filled), f"{folder}/articles_with_archive")
    return filled


def archive_union(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """API articles and archive fills deduplicated together, API rows first."""
    api = A.clean_articles(scan_payload(_read(spark, root, "api_responses")), as_of, distinct=False)
    return I.archive_union(api, gap_fill(spark, root, as_of), as_of)


def sector_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Configured sectors with their industry buckets (a small dimension, broadcast to the jobs)."""
    return I.sector_taxonomy(_read(spark, root, "sector_config"), _read(spark, root, "cnae_buckets"))
