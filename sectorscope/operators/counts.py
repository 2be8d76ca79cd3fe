"""News aggregates: daily and monthly counts, trailing ranges, momentum, series, event mix, feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.dates import as_date, month_abbrev
from sectorscope.functions.rounding import half_even_hundredths, half_even_quotient

EVENT_TYPES = ["M&A", "Captação", "IPO", "Distress", "Regulatório", "Resultado", "Tese"]


def daily_counts(articles: DataFrame) -> DataFrame:
    return articles.groupBy("sector_id", "day").agg(F.count(F.lit(1)).alias("n"))


def monthly_counts(articles: DataFrame) -> DataFrame:
    return articles.groupBy("sector_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _in_range(day: Column, as_of: dt.date, d0: int, d1: int) -> Column:
    return (day >= F.lit(as_of - dt.timedelta(days=d1))) & (day < F.lit(as_of - dt.timedelta(days=d0)))


def trailing_counts(
    articles: DataFrame, sectors: DataFrame, as_of, ranges: Sequence[tuple[int, int]] = ((0, 30), (30, 120))
) -> DataFrame:
    """Articles per sector in each trailing range ``[as_of - d1, as_of - d0)``, all ranges in one pass."""
    a = as_date(as_of)
    sums = [
        F.sum(F.when(_in_range(F.col("day"), a, d0, d1), 1).otherwise(0)).alias(f"r{i}")
        for i, (d0, d1) in enumerate(ranges)
    ]
    per_sector = articles.groupBy("sector_id").agg(*sums)
    packed = F.array(
        *[F.struct(F.lit(d0).alias("d0"), F.lit(d1).alias("d1"), F.col(f"r{i}").alias("n")) for i, (d0, d1) in enumerate(ranges)]
    )
    zero = F.array(
        *[F.struct(F.lit(d0).alias("d0"), F.lit(d1).alias("d1"), F.lit(0).alias("n")) for d0, d1 in ranges]
    )
    return (
        sectors.select("sector_id")
        .join(per_sector, "sector_id", "left")
        .select("sector_id", F.explode(F.when(F.col("r0").isNotNull(), packed).otherwise(zero)).alias("r"))
        .select("sector_id", F.col("r.d0").cast("int").alias("d0"), F.col("r.d1").cast("int").alias("d1"), F.col("r.n").cast("long").alias("n"))
    )


def recent_and_prior(articles: DataFrame, as_of) -> DataFrame:
    """Per sector: ``count30`` in ``[as_of-30, as_of)`` and ``prior`` in ``[as_of-120, as_of-30)``."""
    a = as_date(as_of)
    return articles.groupBy("sector_id").agg(
        F.sum(F.when(_in_range(F.col("day"), a, 0, 30), 1).otherwise(0)).cast("long").alias("count30"),
        F.sum(F.when(_in_range(F.col("day"), a, 30, 120), 1).otherwise(0)).cast("long").alias("prior"),
    )


def momentum_columns(count30: Column, prior: Column) -> list[Column]:
    """``avg90`` (prior/3, half-even, at least 1), ``momentum`` (2 decimals, exact) and ``trend``."""
    avg90 = F.greatest(half_even_quotient(prior, F.lit(3)), F.lit(1)).cast("long")
    hundredths = half_even_hundredths(count30 - avg90, avg90)
    trend = F.when(hundredths > 10, "up").when(hundredths < -10, "down").otherwise("flat")
    return [avg90.alias("avg90"), (hundredths.cast("double") / 100).alias("momentum"), trend.alias("trend")]


def news_momentum(articles: DataFrame, sectors: DataFrame, as_of) -> DataFrame:
    """Momentum per configured sector; a sector without articles scores 0, 1, -1.0, down."""
    counts = recent_and_prior(articles, as_of)
    joined = sectors.select("sector_id").join(counts, "sector_id", "left")
    c30 = F.coalesce(F.col("count30"), F.lit(0)).cast("long")
    prior = F.coalesce(F.col("prior"), F.lit(0)).cast("long")
    return joined.select("sector_id", c30.alias("count30"), *momentum_columns(c30, prior))


def series_spine(sectors: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Six calendar months per sector ending with the run month, ``pos`` 0 the oldest."""
    first = as_date(as_of).replace(day=1)
    return sectors.select(
        "sector_id", F.posexplode(F.sequence(F.lit(months - 1), F.lit(0), F.lit(-1))).alias("pos", "back")
    ).select(
        "sector_id",
        F.col("pos").cast("int").alias("pos"),
        F.add_months(F.lit(first), -F.col("back")).alias("month"),
    )


def monthly_series(articles: DataFrame, sectors: DataFrame, as_of) -> DataFrame:
    counts = monthly_counts(articles)
    return (
        series_spine(sectors, as_of)
        .join(counts, ["sector_id", "month"], "left")
        .select("sector_id", "pos", "month", month_abbrev(F.col("month")).alias("mes"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def event_mix(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("sector_id", "tipo").agg(F.count(F.lit(1)).alias("n"))


def latest_feed(relevant: DataFrame, k: int = 8, arrival: Sequence[str] = ("article_id",)) -> DataFrame:
    """Each sector's ``k`` newest relevant articles, earliest arrival first within a day.

    ``arrival`` names the columns that give arrival order. Filtering on ``row_number`` lets
    Spark insert a per-partition group limit before the shuffle, so a busy sector sends at most
    ``k`` rows per task instead of being sorted whole.
    """
    w = Window.partitionBy("sector_id").orderBy(F.col("day").desc(), *[F.col(c).asc() for c in arrival])
    return (
        relevant.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "sector_id", F.col("rank").cast("int").alias("rank"), *arrival,
            F.date_format("day", "dd/MM").alias("date_txt"), "source", "title", "tipo", "empresas", "valor",
        )
    )


def news_grain(relevant: DataFrame) -> DataFrame:
    """Relevant articles counted per sector, day and event type: the one aggregate that momentum,
    series and event mix are all sums of."""
    return relevant.groupBy("sector_id", "day", "tipo").agg(F.count(F.lit(1)).alias("n"))


def news_block(relevant: DataFrame, sectors: DataFrame, as_of, grain: DataFrame | None = None) -> DataFrame:
    """The report's news block per configured sector, over relevant articles only.

    ``grain`` (from :func:`news_grain`) may be given already materialised; every part of the
    block is computed from it.
    """
    g = news_grain(relevant) if grain is None else grain
    a = as_date(as_of)
    sums = g.groupBy("sector_id").agg(
        F.sum(F.when(_in_range(F.col("day"), a, 0, 30), F.col("n")).otherwise(0)).cast("long").alias("count30"),
        F.sum(F.when(_in_range(F.col("day"), a, 30, 120), F.col("n")).otherwise(0)).cast("long").alias("prior"),
    )
    c30 = F.coalesce(F.col("count30"), F.lit(0)).cast("long")
    prior = F.coalesce(F.col("prior"), F.lit(0)).cast("long")
    mom = sectors.select("sector_id").join(sums, "sector_id", "left").select(
        "sector_id", c30.alias("count"), *momentum_columns(c30, prior)
    )
    months = g.groupBy("sector_id", F.trunc("day", "month").alias("month")).agg(F.sum("n").alias("n"))
    spine = series_spine(sectors, as_of).join(months, ["sector_id", "month"], "left").select(
        "sector_id", "pos", month_abbrev(F.col("month")).alias("mes"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    serie = spine.groupBy("sector_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "mes", "n"))),
            lambda s: F.struct(s["mes"].alias("mes"), s["n"].alias("n")),
        ).alias("serie")
    )
    mix = g.groupBy("sector_id", "tipo").agg(F.sum("n").cast("long").alias("n")).groupBy("sector_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tipo", "n")))).alias("eventos")
    )
    empty = F.create_map().cast("map<string,bigint>")
    return (
        mom.join(serie, "sector_id", "left")
        .join(mix, "sector_id", "left")
        .select(
            "sector_id", "count", "avg90", "momentum", "trend", "serie",
            F.coalesce(F.col("eventos"), empty).alias("eventos"),
        )
    )


def source_concentration(dedup: DataFrame, sectors: DataFrame, as_of, k: int = 3) -> DataFrame:
    """Share of each sector's deduplicated articles that its largest sources supply, overall and in the
    30 days before ``as_of``. Sources are compared without case; an empty one counts as an article only."""
    a = as_date(as_of)
    recent = (F.col("day") >= F.lit(a - dt.timedelta(days=30))) & (F.col("day") < F.lit(a))
    by_source = dedup.groupBy("sector_id", F.lower("source").alias("src")).agg(
        F.count("*").alias("n"), F.count_if(recent).alias("n30")
    )
    named = F.col("src") != ""
    # The smallest of (-n, source): the most articles, then the first source in code point order.
    largest = [
        F.min(F.when(named & (F.col(n) > 0), F.struct((-F.col(n)).alias("minus"), "src"))).alias(f"top_{n}") for n in ("n", "n30")
    ]
    totals = by_source.groupBy("sector_id").agg(
        F.sum("n").alias("articles"), F.count_if(named).alias("sources"), F.sum("n30").alias("count30"), *largest
    )
    place = F.row_number().over(Window.partitionBy("sector_id").orderBy(F.col("n").desc(), "src"))
    first_k = by_source.where(named).withColumn("place", place).where(F.col("place") <= k).groupBy("sector_id").agg(F.sum("n").alias("topk"))
    joined = sectors.select("sector_id").join(totals, "sector_id", "left").join(first_k, "sector_id", "left")

    def share(part, whole):
        return F.coalesce(part / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))

    zero = F.lit(0).cast("long")
    return joined.select(
        "sector_id", F.coalesce("articles", zero).alias("articles"), F.coalesce("sources", zero).alias("sources"),
        F.col("top_n.src").alias("top_source"), share(-F.col("top_n.minus"), "articles").alias("top_share"),
        share(F.col("topk"), "articles").alias("topk_share"), F.coalesce("count30", zero).alias("count30"),
        F.col("top_n30.src").alias("top_source30"), share(-F.col("top_n30.minus"), "count30").alias("top_share30"),
    )
