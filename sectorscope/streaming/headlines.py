"""Headline deduplication with Spark's own streaming state.

Each story is emitted when its first article arrives. Spark keeps the keys of recent stories and forgets them once
the feed has moved on by ``LATE``, so state is bounded by the stories of that time and old output is never read
again. Time is the arrival time, which every article has; article dates can be missing or wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.dates import as_of_bucket
from sectorscope.operators import articles as A
from sectorscope.streaming.news import KEYS, article_stream

#: How long after its first article a story is recognised. Articles arrive up to 40 days late, and a story spans two days.
LATE = "45 days"
#: Marks stories without a readable day; they belong to the bucket of whatever run date the result is read for.
_UNDATED = "undated"


def first_headlines(articles: DataFrame) -> DataFrame:
    """One article of each sector, title key and bucket, for a stream or a table of landed articles."""
    clean = A.clean_articles(articles, "1970-01-01", distinct=False)
    dated = F.substring("seendate", 7, 2).rlike("^[0-9]{2}$")
    stories = A.with_fingerprint(clean, "1970-01-01").withColumn("bucket", F.when(dated, F.col("bucket")).otherwise(_UNDATED))
    recent = stories.select(*KEYS, "article_id", "ingested_at").withWatermark("ingested_at", LATE)
    return recent.dropDuplicatesWithinWatermark(KEYS).select(*KEYS, "article_id")


def refresh_headlines(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Add the stories of all new files of ``source`` to the table in ``folder``, and stop.

    Files, state and output are committed together: a run that starts after a failure repeats and loses nothing.
    """
    first_headlines(article_stream(spark, source, max_files_per_trigger)).writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(availableNow=True).start(f"{folder}/headlines").awaitTermination()


def headlines(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """All stories so far: ``sector_id, title_key, bucket, article_id``, undated ones in the run date's bucket."""
    today = as_of_bucket(as_of)
    found = spark.read.parquet(f"{folder}/headlines")
    here = F.col("bucket").isin(today, _UNDATED)
    joined = found.where(here).withColumn("bucket", F.lit(today)).groupBy(*KEYS).agg(F.min("article_id").alias("article_id"))
    return found.where(~here).select(*KEYS, "article_id").union(joined)
