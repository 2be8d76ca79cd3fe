"""Article ingestion: weekly fetch slices, record caps, coverage, resume plans and the archive
fallback that fills slices the article API left empty."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.dates import bucket_of_day, day_bucket, seen_timestamp
from sectorscope.functions.text import title_key, unicode_trim
from sectorscope.operators.articles import first_per_group
from sectorscope.operators.ranking import rank_in_blocks
from sectorscope.sources.responses import article_payload_scan, response_article_counts

WINDOW_DAYS, SLICE_DAYS, RECORD_CAP = 180, 7, 250
DAY_SECONDS = 86_400

# Archive terms per sector: theme-code prefixes and Portuguese words looked up as substrings of
# the lower-cased themes and organisations of each archive record.
ARCHIVE_TERMS = {
    "saude": ["health_", "saúde", "clínica", "hospital"],
    "educacao": ["edu_", "ensino", "faculdade", "escola"],
    "agro": ["agri_", "agro", "fertiliz"],
    "energia": ["energy_", "solar"],
}


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(str(value))
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def slice_count(days: int = WINDOW_DAYS, step: int = SLICE_DAYS) -> int:
    return math.ceil(days / step)


def backfill_windows(sectors: DataFrame, now, days: int = WINDOW_DAYS, step: int = SLICE_DAYS) -> DataFrame:
    """Slice ``k`` of each sector is ``[start + 7k days, min(start + 7(k+1) days, now))`` with
    ``start = now - 180 days``; the last slice is clipped at ``now``."""
    now_s = int(as_timestamp(now).timestamp())
    start_s = now_s - days * DAY_SECONDS
    k = F.col("k")
    return sectors.select("sector_id", F.explode(F.sequence(F.lit(0), F.lit(slice_count(days, step) - 1))).alias("k")).select(
        "sector_id",
        k.cast("int").alias("k"),
        F.timestamp_seconds(F.lit(start_s) + k * (step * DAY_SECONDS)).alias("slice_start"),
        F.timestamp_seconds(F.least(F.lit(start_s) + (k + 1) * (step * DAY_SECONDS), F.lit(now_s))).alias("slice_end"),
    )


def slice_index(t: Column, now, days: int = WINDOW_DAYS, step: int = SLICE_DAYS) -> Column:
    """Fetch-slice number of an instant, null outside ``[now - days, now)`` (integer division,
    so assigning articles to slices is a projection, not an interval join)."""
    now_s = int(as_timestamp(now).timestamp())
    start_s = now_s - days * DAY_SECONDS
    secs = F.unix_seconds(t)
    return F.when((secs >= start_s) & (secs < now_s), F.floor((secs - F.lit(start_s)) / F.lit(step * DAY_SECONDS)).cast("int"))


def window_cap(clean: DataFrame, sectors: DataFrame, now, cap: int | None = RECORD_CAP) -> DataFrame:
    """Articles assigned to their sector's fetch slice, ranked by time then id; at most ``cap``
    per sector and slice (``None`` keeps all). Unconfigured sectors and unreadable times drop."""
    t = seen_timestamp(F.col("seendate"))
    assigned = (
        clean.join(sectors.select("sector_id"), "sector_id", "left_semi")
        .select("article_id", "sector_id", t.alias("t"))
        .withColumn("k", slice_index(F.col("t"), now))
        .where(F.col("k").isNotNull())
    )
    if cap is None:
        # Without a cap every article is ranked: number them minute by minute, so no window
        # spans a whole (possibly very busy) sector-week.
        ranked = rank_in_blocks(assigned, ["sector_id", "k"], ["t", "article_id"], F.floor(F.unix_seconds("t") / 60))
    else:
        # With a cap, Spark limits each group to ``cap`` rows per partition before the shuffle.
        w = Window.partitionBy("sector_id", "k").orderBy("t", "article_id")
        ranked = assigned.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= cap)
    return ranked.select("article_id", "sector_id", "k", "rank")


def cap_loss(clean: DataFrame, sectors: DataFrame, now, cap: int = RECORD_CAP) -> DataFrame:
    """Per configured sector and slice: articles in the slice, kept under ``cap`` and dropped."""
    t = seen_timestamp(F.col("seendate"))
    totals = (
        clean.select("sector_id", slice_index(t, now).alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("sector_id", "k")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    spine = backfill_windows(sectors, now).select("sector_id", "k")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    kept = F.least(total, F.lit(cap)).cast("long")
    return spine.join(totals, ["sector_id", "k"], "left").select(
        "sector_id", "k", total.alias("total"), kept.alias("kept"), (total - kept).alias("dropped")
    )


def ingest_coverage(responses: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    """Per landed response: articles it held, whether it failed, and whether it hit the cap."""
    counts = response_article_counts(responses)
    return counts.select(
        "response_id", "sector_id", "slice_start", "fetched", "failed", (F.col("fetched") >= cap).alias("capped")
    )


def backfill_progress(responses: DataFrame) -> DataFrame:
    """Per run, sector and slice: articles fetched, and articles kept so far after deduplication.

    All responses fetched on one UTC date form a run. A story counts in the first slice of the run that has it, so
    the running number of distinct stories is a sum over slices, and no set of stories grows from slice to slice.
    """
    slice_ = ["run_date", "sector_id", "slice_start"]
    run_date = F.to_date("fetched_at")
    fetched = response_article_counts(responses).groupBy(run_date.alias("run_date"), "sector_id", "slice_start").agg(
        F.sum("fetched").alias("fetched")
    )
    title = unicode_trim(F.col("title"))
    stories = article_payload_scan(responses).where((title != "") & (F.col("seendate") != "")).select(
        run_date.alias("run_date"), "sector_id", "slice_start", title_key(title).alias("title_key"),
        day_bucket(F.col("seendate"), run_date).alias("bucket"),
    )
    first = stories.groupBy("run_date", "sector_id", "title_key", "bucket").agg(F.min("slice_start").alias("slice_start"))
    kept = F.coalesce("kept", F.lit(0))
    so_far = F.sum(kept).over(Window.partitionBy("run_date", "sector_id").orderBy("slice_start"))
    return fetched.join(first.groupBy(*slice_).agg(F.count("*").alias("kept")), slice_, "left").select(
        *slice_, "fetched", kept.alias("kept"), so_far.alias("kept_total")
    )


def backfill_resume_plan(sectors: DataFrame, responses: DataFrame, now) -> DataFrame:
    """Slices of the run at ``now`` that no accepted response covers, with the attempts made."""
    keys = ["sector_id", "slice_start", "slice_end"]
    counts = response_article_counts(responses)
    attempts = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"))
    accepted = counts.where((F.col("status") == 200) & ~F.col("failed")).select(*keys).distinct()
    return (
        backfill_windows(sectors, now)
        .join(accepted, keys, "left_anti")
        .join(attempts, keys, "left")
        .select(*keys, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def archive_scan(archive: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Archive records dated within ``[as_of - days, as_of]``, both ends included; the date range
    is a literal filter, pushed to the Parquet scan."""
    a = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return archive.where(F.col("date").between(F.lit(a - dt.timedelta(days=days)), F.lit(a))).select(
        "record_id", "date", F.col("source_common_name").alias("source"), F.col("document_identifier").alias("url"),
        F.col("v2_themes").alias("themes"), F.col("v2_persons").alias("persons"), F.col("v2_organizations").alias("organizations"),
    )


def archive_filter(scan: DataFrame, terms: Mapping[str, Sequence[str]] = ARCHIVE_TERMS, sources: Sequence[str] | None = None) -> DataFrame:
    """One row per archive record and sector whose lower-cased themes or organisations contain one
    of the sector's terms, optionally restricted to an allow-list of sources.

    The terms are a small parameter, compiled into one projection: every record is tested against
    every sector in a single narrow pass, with no join.
    """
    themes, orgs = F.lower(F.col("themes")), F.lower(F.col("organizations"))

    def hit(term: str) -> Column:
        t = term.lower()
        return F.coalesce(themes.contains(t), F.lit(False)) | F.coalesce(orgs.contains(t), F.lit(False))

    matches = []
    for sector, words in terms.items():
        cond = F.lit(False)
        for w in words:
            cond = cond | hit(w)
        matches.append(F.when(cond, F.lit(sector)))
    out = scan
    if sources is not None:
        out = out.where(F.lower(F.col("source")).isin([s.lower() for s in sources]))
    if not matches:
        return out.select("record_id", F.lit(None).cast("string").alias("sector_id")).where(F.lit(False))
    return (
        out.select("*", F.explode(F.filter(F.array(*matches), lambda x: x.isNotNull())).alias("sector_id"))
    )


def slice_coverage(responses: DataFrame) -> DataFrame:
    """Per landed slice (sector, start, end): whether any response for it yielded an article."""
    counts = response_article_counts(responses)
    return counts.groupBy("sector_id", "slice_start", "slice_end").agg((F.max("fetched") > 0).alias("covered"))


def slice_days(slices: DataFrame) -> DataFrame:
    """Each slice expanded to the calendar days whose midnight lies inside it, so that records can
    be matched to slices by an equi-join on (sector, day)."""
    days = F.sequence(F.to_date("slice_start"), F.to_date("slice_end"))
    return (
        slices.select("sector_id", "slice_start", "slice_end", F.explode(days).alias("d"))
        .where((F.col("d").cast("timestamp") >= F.col("slice_start")) & (F.col("d").cast("timestamp") < F.col("slice_end")))
    )


def url_slug(url: Column) -> Column:
    """Last path segment of a URL, lower-cased."""
    return F.lower(F.regexp_extract(url, "([^/]*)$", 1))


def archive_gap_fill(sectors: DataFrame, responses: DataFrame, filtered: DataFrame) -> DataFrame:
    """Archive records that fill uncovered slices of configured sectors, one per sector and URL
    slug (smallest ``record_id``), titled from the slug."""
    uncovered = (
        slice_coverage(responses).where(~F.col("covered")).join(sectors.select("sector_id"), "sector_id", "left_semi")
    )
    days = slice_days(uncovered).select("sector_id", F.col("d").alias("date")).distinct()
    hits = filtered.join(days, ["sector_id", "date"]).select(
        "sector_id", "record_id", F.col("date").alias("day"), "source", "url", url_slug(F.col("url")).alias("slug")
    )
    one = first_per_group(hits, ["sector_id", "slug"], ["record_id"])
    return one.select("sector_id", "record_id", "day", "source", "url", F.regexp_replace("slug", "-", " ").alias("title"))


def union_with_api(api: DataFrame, filled: DataFrame) -> DataFrame:
    """API articles and archive fills in one table by column name, each marked with its origin."""
    a = api.select("sector_id", "title", "day", "source", "url", F.lit("api").alias("origin"), F.lit(None).cast("string").alias("record_id"))
    b = filled.select("sector_id", "title", "day", "source", "url", F.lit("archive").alias("origin"), "record_id")
    return a.unionByName(b)


def archive_union(api_scan_clean: DataFrame, filled: DataFrame, as_of) -> DataFrame:
    """API and archive rows deduplicated together by sector, title key and two-day bucket: API rows
    win over archive rows, then the earliest fetch, or the smallest record id."""
    api = api_scan_clean.select(
        "sector_id", title_key(F.col("title")).alias("title_key"), day_bucket(F.col("seendate"), as_of).alias("bucket"),
        F.lit(0).alias("origin_rank"), "fetched_at", "response_id", "pos", F.lit(None).cast("string").alias("record_id"),
        F.lit("api").alias("origin"), "source", "url",
    )
    arc = filled.select(
        "sector_id", title_key(F.col("title")).alias("title_key"), bucket_of_day(F.col("day")).alias("bucket"),
        F.lit(1).alias("origin_rank"), F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("response_id"),
        F.lit(None).cast("int").alias("pos"), "record_id", F.lit("archive").alias("origin"), "source", "url",
    )
    both = api.unionByName(arc)
    one = first_per_group(
        both, ["sector_id", "title_key", "bucket"], ["origin_rank", "fetched_at", "response_id", "pos", "record_id"]
    )
    return one.select("sector_id", "title_key", "bucket", "origin", "source", "url")


def sector_taxonomy(sectors: DataFrame, buckets: DataFrame) -> DataFrame:
    """Sectors joined to their industry buckets; sectors without buckets get one row of nulls and
    buckets of unknown sectors are dropped."""
    return sectors.select("sector_id", "nome", "position").join(
        buckets.select("sector_id", "priority", "prefix", "label", "code"), "sector_id", "left"
    )
