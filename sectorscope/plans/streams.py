"""Streaming queries: the news figures kept current as article files land.

All but the headlines share one refresh per input folder, whatever the session and the run date; calling any of
them first processes whatever files are new, then reads the figures for the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope import DEFAULT_AS_OF
from sectorscope.operators import labels as L
from sectorscope.session import run_folder, use_utc
from sectorscope.sources.store import commit_and_read
from sectorscope.sources.tables import broadcast_bounded, read_table, table_path
from sectorscope.streaming import news as S
from sectorscope.streaming.headlines import headlines, refresh_headlines


def feed_source(root: str) -> str:
    """The landed article table as a file pattern (a folder of files works the same way)."""
    path = table_path(root, "news_articles")
    return path[:-1] + "[" + path[-1] + "]"


def refresh(spark: SparkSession, root: str, source: str | None = None, folder: str | None = None) -> tuple[str, DataFrame]:
    """Run the incremental refresh over new files; returns the run folder and the label table."""
    from sectorscope.plans.jobs import input_key

    use_utc(spark)
    folder = folder or run_folder(spark, "news_refresh", input_key(root))
    labels = commit_and_read(spark, L.best_labels(L.label_rows(read_table(spark, root, "classifier_replies"))), f"{folder}/labels")
    S.run_refresh(spark, source or feed_source(root), folder)
    return folder, labels


def stream_headline_dedup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One article per sector, title key and bucket, deduplicated as files arrive."""
    from sectorscope.plans.jobs import input_key

    use_utc(spark)
    folder = run_folder(spark, "headline_stream", input_key(root))
    refresh_headlines(spark, feed_source(root), folder)
    return headlines(spark, folder, as_of)


def stream_daily_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-sector daily counts of deduplicated articles, kept current per micro-batch."""
    folder, _ = refresh(spark, root)
    return S.daily_counts(spark, folder, as_of)


def stream_event_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-sector event-type mix of relevant deduplicated articles, kept current."""
    folder, labels = refresh(spark, root)
    return S.event_mix(spark, folder, as_of, labels.drop("label_fallback"))


def stream_latest_feed(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 8) -> DataFrame:
    """Each sector's eight newest relevant articles, kept current."""
    folder, labels = refresh(spark, root)
    feed = S.latest_feed(spark, folder, as_of, labels.drop("label_fallback"), k)
    return feed.select("sector_id", "rank", "article_id", "date_txt", "title", "tipo")


def stream_momentum(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """News momentum per configured sector from the streamed daily counts."""
    folder, _ = refresh(spark, root)
    return S.momentum(spark, folder, broadcast_bounded(read_table(spark, root, "sector_config")), as_of)


def news_stream_refresh_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled refresh: process new article files, then report daily counts of configured sectors."""
    folder, _ = refresh(spark, root)
    sectors = broadcast_bounded(read_table(spark, root, "sector_config").select("sector_id"))
    return S.daily_counts(spark, folder, as_of).join(sectors, "sector_id", "left_semi")
