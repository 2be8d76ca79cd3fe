"""News momentum recomputed at past weekly run dates.

Deduplication depends on the run date only through articles whose ``seendate`` cannot be read
(they are dated on, and may be bucketed by, the run date). The readable articles are therefore
deduplicated once; the unreadable ones (a few percent) are expanded per run date and only
correct the groups they join. An article dated on the run date never falls in a trailing range,
so an unreadable article that wins its group simply removes the readable survivor's count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.dates import as_date, bucket_of_day, day_bucket, seen_timestamp
from sectorscope.functions.text import title_key
from sectorscope.operators.articles import clean_articles, first_per_group
from sectorscope.operators.counts import momentum_columns

KEYS = ["sector_id", "title_key", "bucket"]


def _ranges(day: Column, r: Column) -> tuple[Column, Column]:
    recent = (day >= F.date_sub(r, 30)) & (day < r)
    prior = (day >= F.date_sub(r, 120)) & (day < F.date_sub(r, 30))
    return recent, prior


def momentum_history(raw: DataFrame, sectors: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    a = as_date(as_of)
    runs = F.array(*[F.lit(a - dt.timedelta(days=7 * k)) for k in range(weeks)])
    clean = clean_articles(raw, a, distinct=False).withColumn("title_key", title_key(F.col("title")))
    readable = seen_timestamp(F.col("seendate")).isNotNull()

    survivors = first_per_group(
        clean.where(readable).select(*KEYS[:2], day_bucket(F.col("seendate"), a).alias("bucket"), "article_id", "day"),
        KEYS, ["article_id"],
    )

    unreadable = clean.where(~readable).select("sector_id", "title_key", "seendate", "article_id", F.explode(runs).alias("r"))
    digits = F.substring("seendate", 7, 2).rlike("^[0-9]{2}$")
    own_bucket = F.concat(
        F.substring("seendate", 1, 6), F.lpad((F.substring("seendate", 7, 2).cast("int") / 2).cast("int").cast("string"), 2, "0")
    )
    per_run = unreadable.withColumn("bucket", F.when(digits, own_bucket).otherwise(bucket_of_day(F.col("r"))))
    first_unreadable = per_run.groupBy("r", *KEYS).agg(F.min("article_id").alias("u_id"))
    displaced = survivors.join(first_unreadable, KEYS).where(F.col("u_id") < F.col("article_id"))

    daily = survivors.groupBy("sector_id", "day").agg(F.count(F.lit(1)).alias("n"))
    base = daily.select("*", F.explode(runs).alias("r"))
    lost = displaced.groupBy("r", "sector_id", "day").agg(F.count(F.lit(1)).alias("lost"))
    per_day = base.join(lost, ["r", "sector_id", "day"], "left").withColumn("n", F.col("n") - F.coalesce("lost", F.lit(0)))
    recent, prior = _ranges(F.col("day"), F.col("r"))
    sums = per_day.groupBy("r", "sector_id").agg(
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("c30"), F.sum(F.when(prior, F.col("n")).otherwise(0)).alias("p")
    )
    spine = sectors.select("sector_id", F.explode(runs).alias("r"))
    j = spine.join(sums, ["r", "sector_id"], "left")
    c30 = F.coalesce("c30", F.lit(0)).cast("long")
    prior_n = F.coalesce("p", F.lit(0)).cast("long")
    return j.select(F.col("r").alias("run_date"), "sector_id", c30.alias("count30"), *momentum_columns(c30, prior_n))
