"""Article cleaning, duplicate keys and first-arrival deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.dates import day_bucket, seen_day
from sectorscope.functions.text import title_key, unicode_trim

CLEAN_COLUMNS = ["article_id", "sector_id", "title", "day", "source", "url"]


def clean_articles(raw: DataFrame, as_of, distinct: bool = True) -> DataFrame:
    """Trim titles, drop rows without a title or ``seendate``, date each article, fill sources.

    ``raw`` needs ``title, seendate, domain, url`` and any carried columns. Rows that share an
    ``article_id`` are redelivered copies; ``distinct`` collapses them (a partial, map-side
    combined aggregation). Downstream deduplication also absorbs copies, so callers that
    deduplicate anyway pass ``distinct=False`` and save a shuffle.
    """
    trimmed = unicode_trim(F.col("title"))
    out = (
        raw.where((trimmed != "") & F.col("seendate").isNotNull() & (F.col("seendate") != ""))
        .withColumn("title", trimmed)
        .withColumn("day", seen_day(F.col("seendate"), as_of))
        .withColumn("source", F.coalesce(F.col("domain"), F.lit("")))
        .withColumn("url", F.coalesce(F.col("url"), F.lit("")))
    )
    if distinct and "article_id" in raw.columns:
        out = out.dropDuplicates(["article_id"])
    return out


def with_fingerprint(clean: DataFrame, as_of) -> DataFrame:
    """Adds ``title_key``, ``bucket`` and the MD5 ``fingerprint`` of ``title_key|bucket``."""
    return (
        clean.withColumn("title_key", title_key(F.col("title")))
        .withColumn("bucket", day_bucket(F.col("seendate"), as_of))
        .withColumn("fingerprint", F.md5(F.concat_ws("|", "title_key", "bucket")))
    )


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType, T.TimestampType)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], unique_order: bool = False) -> DataFrame:
    """Keep, per ``keys`` group, the row that is smallest in ``order``.

    This is an aggregation, so Spark combines partially on the map side: a hot group (one site,
    one sector) is reduced before the shuffle and never sorted in one task, unlike a
    ``row_number`` window over the group. When ``order`` is one column whose value identifies a
    row (``unique_order``) and the carried columns are fixed-width, ``min_by`` keeps the
    aggregation buffer fixed-width and Spark hash-aggregates; otherwise ``min(struct(...))``
    (sort-based aggregation) also breaks ties on the carried values.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    types = {f.name: f.dataType for f in df.schema.fields}
    if unique_order and len(order) == 1 and all(isinstance(types[c], _FIXED_WIDTH) for c in [*order, *rest]):
        o = order[0]
        aggs = [F.min(o).alias(o), *[F.min_by(c, o).alias(c) for c in rest]]
        return df.groupBy(*keys).agg(*aggs)
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *rest]])


def headline_dedup(
    keyed: DataFrame, order: Sequence[str] = ("article_id",), keys: Sequence[str] = ("sector_id", "title_key", "bucket")
) -> DataFrame:
    """First-arriving article per sector, title key and two-day bucket.

    Syndicated copies of one story collapse; a title in two sectors stays in both.
    """
    return first_per_group(keyed, list(keys), list(order))


def dedup_articles(
    raw: DataFrame, as_of, order: Sequence[str] = ("article_id",), columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean, key and deduplicate landed articles in one plan (one shuffle).

    ``columns`` limits what survivors carry besides their keys and order (default: everything);
    fewer columns means a narrower scan and shuffle, and for ``article_id`` order with fixed-width
    columns a hash aggregation.
    """
    keyed = with_fingerprint(clean_articles(raw, as_of, distinct=False), as_of)
    if columns is not None:
        keyed = keyed.select("sector_id", "title_key", "bucket", *order, *[c for c in columns if c not in order])
    return first_per_group(keyed, ["sector_id", "title_key", "bucket"], list(order), unique_order=tuple(order) == ("article_id",))


def story_pickup(keyed: DataFrame) -> DataFrame:
    """Each deduplicated story with the number of its copies and of the sources that carried it.

    ``keyed`` has one row per article. Copies are first counted for each source, so a story that one site repeats
    very often is reduced before the shuffle.
    """
    keys = ["sector_id", "title_key", "bucket"]
    first = F.min(F.struct("article_id", "day", "title")).alias("first")
    per_source = keyed.groupBy(*keys, F.lower("source").alias("source")).agg(F.count("*").alias("copies"), first)
    stories = per_source.groupBy(*keys).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.count_if(F.col("source") != "").alias("sources")
    )
    return stories.select("first.article_id", "sector_id", "first.day", "first.title", "copies", "sources")
