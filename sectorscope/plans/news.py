"""News-axis queries over the landed article feed and the recorded classifier replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.operators import articles as A
from sectorscope.operators import counts as C
from sectorscope.operators import labels as L
from sectorscope.operators import rules as U
from sectorscope.session import use_utc
from sectorscope.sources.store import shared
from sectorscope.sources.tables import broadcast_bounded, read_table


def _articles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "news_articles")


def _sectors(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_bounded(read_table(spark, root, "sector_config"))


def deduplicated(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, columns=None) -> DataFrame:
    """Clean, keyed, first-arriving articles: keys, ``article_id`` and ``columns`` (default all)."""
    return A.dedup_articles(_articles(spark, root), as_of, columns=columns)


def labelled_relevant(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    labels = L.label_rows(read_table(spark, root, "classifier_replies"))
    return L.relevant_articles(deduplicated(spark, root, as_of, ["title", "day", "source"]), labels)


def article_clean(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The landed feed cleaned: one row per article with a title and a date."""
    return A.clean_articles(_articles(spark, root), as_of).select(*A.CLEAN_COLUMNS)


def headline_fingerprint(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each clean article's duplicate key (title key, two-day bucket) and MD5 fingerprint."""
    clean = A.clean_articles(_articles(spark, root), as_of)
    return A.with_fingerprint(clean, as_of).select("article_id", "title_key", "bucket", "fingerprint")


def headline_dedup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-arriving article per sector, title key and two-day bucket."""
    return deduplicated(spark, root, as_of, ["title", "day", "source", "url"]).select(*A.CLEAN_COLUMNS)


def daily_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated articles per sector and day (all sectors, no relevance filter)."""
    return C.daily_counts(deduplicated(spark, root, as_of, ["day"]))


def monthly_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated articles per sector and calendar month."""
    return C.monthly_counts(deduplicated(spark, root, as_of, ["day"]))


def trailing_counts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, ranges: Sequence[tuple[int, int]] = ((0, 30), (30, 120))
) -> DataFrame:
    """Deduplicated articles per configured sector over trailing day ranges before the run date."""
    return C.trailing_counts(deduplicated(spark, root, as_of, ["day"]), _sectors(spark, root), as_of, ranges)


def news_momentum(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last 30 days against the average month of the prior 90, per configured sector."""
    return C.news_momentum(deduplicated(spark, root, as_of, ["day"]), _sectors(spark, root), as_of)


def monthly_series(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six calendar months of deduplicated counts per configured sector, zero-filled."""
    return C.monthly_series(deduplicated(spark, root, as_of, ["day"]), _sectors(spark, root), as_of)


def relevant_articles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated articles labelled from the recorded replies, relevant ones only."""
    return labelled_relevant(spark, root, as_of).select(
        "article_id", "sector_id", "day", "source", "title", "tipo", "empresas", "valor"
    )


def event_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Relevant articles per sector and event type over the whole history."""
    return C.event_mix(labelled_relevant(spark, root, as_of))


def latest_feed(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 8) -> DataFrame:
    """Each sector's ``k`` newest relevant articles for the dashboard feed."""
    return C.latest_feed(labelled_relevant(spark, root, as_of), k)


def news_block(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Momentum, six-month series and event mix of relevant articles, per configured sector."""
    grain = shared(C.news_grain(labelled_relevant(spark, root, as_of)))
    return C.news_block(None, _sectors(spark, root), as_of, grain)


def label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Whether each recorded reply is a usable JSON array, and its length."""
    return L.label_parse(read_table(spark, root, "classifier_replies"))


def label_align(spark: SparkSession, root: str) -> DataFrame:
    """Each batch title paired with the reply element at its position."""
    return L.label_align(read_table(spark, root, "classifier_replies"))


def label_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Each aligned reply element turned into a label with fail-open defaults."""
    return L.label_rows(read_table(spark, root, "classifier_replies")).select(
        "batch_id", "pos", "title", "relevante", "tipo", "empresas", "valor", "label_fallback"
    )


def label_fallback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, how often replies failed and labels fell back to the default."""
    return L.label_fallback_rate(read_table(spark, root, "classifier_replies"))


def classify_batches(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, size: int = 20) -> DataFrame:
    """Deduplicated titles per sector in arrival order, in numbered batches of ``size``."""
    return L.classify_batches(deduplicated(spark, root, as_of, ["title"]), size)


def source_concentration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """How much of each sector's news comes from its largest sources; one site can drive momentum."""
    return C.source_concentration(deduplicated(spark, root, as_of, ["day", "source"]), _sectors(spark, root), as_of, k)


def story_pickup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How widely each story was picked up: its copies and the sources that carried it."""
    return A.story_pickup(A.with_fingerprint(A.clean_articles(_articles(spark, root), as_of), as_of))


def keyword_yield(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many headlines each search keyword brings in, how many are relevant, and what only it finds."""
    labels = L.label_rows(read_table(spark, root, "classifier_replies"))
    labelled = L.label_articles(deduplicated(spark, root, as_of, ["title"]), labels)
    return U.keyword_yield(labelled, read_table(spark, root, "sector_config"))
