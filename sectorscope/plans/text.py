"""Headline text queries: event rules, deal values, company and keyword mentions, classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.operators import articles as A
from sectorscope.operators import labels as L
from sectorscope.operators import rules as U
from sectorscope.operators.classify import Classifier, classify_pluggable as pluggable
from sectorscope.session import use_utc
from sectorscope.sources.tables import read_table


def _clean(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return A.clean_articles(read_table(spark, root, "news_articles"), as_of)


def classify_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Relevance and event type of every clean headline from the rule table."""
    return U.classify_events(_clean(spark, root, as_of))


def deal_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The explicit deal amount of each clean headline, or ''."""
    return _clean(spark, root, as_of).select("article_id", U.deal_value(F.col("title")).alias("valor"))


def company_mentions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registry trade names each clean headline mentions as whole words."""
    return U.company_mentions(_clean(spark, root, as_of), read_table(spark, root, "establishments"))


def sector_keyword_match(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sectors whose keywords occur in each clean headline, within the sector's source country."""
    return U.sector_keyword_match(_clean(spark, root, as_of), read_table(spark, root, "sector_config"))


def classify_pluggable(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, classifier: Classifier = U.rule_reply, size: int = 20
) -> DataFrame:
    """Labels from a caller-supplied classifier called once per batch of deduplicated titles."""
    use_utc(spark)
    dedup = A.dedup_articles(read_table(spark, root, "news_articles"), as_of)
    return pluggable(L.classify_batches(dedup, size), classifier)
