"""Deduplication, dating, trailing ranges, momentum rounding, series and feed on small inputs."""

import datetime as dt

from pyspark.sql import functions as F

from sectorscope.operators import articles as A
from sectorscope.operators import counts as C

from .builders import articles, sectors

AS_OF = "2026-07-20"


def dedup(spark, rows):
    return A.dedup_articles(articles(spark, rows), AS_OF)


def test_two_day_buckets_never_cross_months(spark):
    assert dedup(spark, [(1, "saude", "Grupo X", "20260302T100000Z"), (2, "saude", "Grupo X", "20260303T100000Z")]).count() == 1
    assert dedup(spark, [(1, "saude", "Grupo X", "20260301T100000Z"), (2, "saude", "Grupo X", "20260302T100000Z")]).count() == 2
    assert dedup(spark, [(1, "saude", "Grupo X", "20260331T100000Z"), (2, "saude", "Grupo X", "20260401T100000Z")]).count() == 2


def test_case_and_punctuation_ignored_accents_kept(spark):
    assert dedup(spark, [(1, "saude", "Saúde!", "20260302T100000Z"), (2, "saude", "SAÚDE", "20260302T110000Z")]).count() == 1
    assert dedup(spark, [(1, "saude", "Saúde", "20260302T100000Z"), (2, "saude", "Saude", "20260302T110000Z")]).count() == 2
    assert dedup(spark, [(1, "saude", "Saúde", "20260302T100000Z"), (2, "agro", "Saúde", "20260302T100000Z")]).count() == 2


def test_first_arrival_survives_and_dedup_is_idempotent(spark):
    rows = [
        (5, "saude", "  Grupo X compra rede\t", "20260302T100000Z"),
        (3, "saude", "GRUPO X COMPRA REDE!", "20260303T090000Z"),
        (9, "saude", "!!!", "20260302T100000Z"),
        (10, "saude", "???", "20260302T100000Z"),
        (11, "saude", "  ", "20260302T100000Z"),
        (12, "saude", None, "20260302T100000Z"),
        (13, "saude", "Sem data", ""),
    ]
    once = dedup(spark, rows)
    got = {r["article_id"]: r["title"] for r in once.collect()}
    assert got == {3: "GRUPO X COMPRA REDE!", 9: "!!!"}
    again = A.headline_dedup(A.with_fingerprint(once.drop("title_key", "bucket", "fingerprint"), AS_OF))
    assert sorted(r["article_id"] for r in again.collect()) == [3, 9]


def test_redelivered_rows_collapse(spark):
    rows = [(1, "saude", "Grupo X", "20260302T100000Z")] * 3
    assert A.clean_articles(articles(spark, rows), AS_OF).count() == 1


def test_unreadable_dates_take_the_run_date(spark):
    rows = [(1, "saude", "Grupo X", "20260231T103000Z"), (2, "saude", "Grupo Y", "2026-02-15T10:30:00Z")]
    keyed = A.with_fingerprint(A.clean_articles(articles(spark, rows), AS_OF), AS_OF)
    got = {r["article_id"]: (r["day"], r["bucket"]) for r in keyed.collect()}
    assert got[1] == (dt.date(2026, 7, 20), "20260215")
    assert got[2] == (dt.date(2026, 7, 20), "20260710")


def _aged(days):
    d = dt.date(2026, 7, 20) - dt.timedelta(days=days)
    return f"{d:%Y%m%d}T120000Z"


def test_trailing_ranges_exclude_the_run_date(spark):
    rows = [(i, "saude", f"Titulo {i}", _aged(age)) for i, age in enumerate([0, 1, 30, 31, 120, 121])]
    got = {(r["d0"], r["d1"]): r["n"] for r in C.trailing_counts(dedup(spark, rows), sectors(spark, ["saude"]), AS_OF).collect()}
    assert got == {(0, 30): 2, (30, 120): 2}


def _momentum(spark, recent, prior):
    rows = [(i, "saude", f"Recente {i}", _aged(1 + i % 29)) for i in range(recent)]
    rows += [(1000 + i, "saude", f"Anterior {i}", _aged(31 + i % 89)) for i in range(prior)]
    out = C.news_momentum(dedup(spark, rows) if rows else dedup(spark, [(0, "x", "y", _aged(1))]), sectors(spark, ["saude"]), AS_OF)
    r = out.collect()[0]
    return r["count30"], r["avg90"], r["momentum"], r["trend"]


def test_empty_sector_scores_down(spark):
    assert _momentum(spark, 0, 0) == (0, 1, -1.0, "down")


def test_trend_thresholds_are_strict(spark):
    assert _momentum(spark, 11, 30)[2:] == (0.1, "flat")
    assert _momentum(spark, 9, 30)[2:] == (-0.1, "flat")
    assert _momentum(spark, 12, 30)[2:] == (0.2, "up")


def test_momentum_rounds_exact_ties_to_even(spark):
    assert _momentum(spark, 1, 120) == (1, 40, -0.98, "down")


def test_series_uses_calendar_months(spark):
    rows = [(1, "saude", "Grupo X", "20260115T100000Z")]
    series = C.monthly_series(dedup(spark, rows), sectors(spark, ["saude"]), "2026-03-10").orderBy("pos").collect()
    assert [r["mes"] for r in series] == ["out", "nov", "dez", "jan", "fev", "mar"]
    assert [r["n"] for r in series] == [0, 0, 0, 1, 0, 0]


def test_feed_keeps_the_first_eight_arrivals_of_a_day(spark):
    rows = [(i, "saude", f"Noticia {i}", "20260715T100000Z") for i in range(9, 0, -1)]
    rel = dedup(spark, rows).withColumn("tipo", F.lit("Tese")).withColumn("empresas", F.array()).withColumn("valor", F.lit(""))
    feed = C.latest_feed(rel).orderBy("rank").collect()
    assert [r["article_id"] for r in feed] == list(range(1, 9))
    assert feed[0]["date_txt"] == "15/07"
