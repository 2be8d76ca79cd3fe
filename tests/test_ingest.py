"""Landed responses, fetch slices and the record cap on small made-up payloads."""

import datetime as dt
import json

from sectorscope.operators import ingest as I
from sectorscope.plans import ingest as plans
from sectorscope.sources.responses import article_payload_scan, response_rejections
from sectorscope.sources.schemas import SCHEMAS

from .builders import articles, sectors

T0 = dt.datetime(2026, 7, 8, 6, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, "saude", T0, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=6, minutes=i), status, body) for i, status, body in rows],
        SCHEMAS["api_responses"],
    )


ARTS = {"articles": [{"title": " A ", "seendate": "20260709T100000Z", "domain": "x.example", "url": "u"}, [1], {"title": 5, "url": None}]}


def test_rejected_responses_give_no_rows(spark):
    r = responses(spark, [
        (1, 200, json.dumps(ARTS)),
        (2, 429, '{"error": "rate limit"}'),
        (3, 200, "<html>oops</html>"),
        (4, 200, "{}"),
        (5, 200, json.dumps(ARTS)[:40]),
        (6, 200, ' \n{"articles": []}'),
        (7, 500, "Internal error"),
    ])
    rows = {(x["response_id"], x["pos"]): x for x in article_payload_scan(r).collect()}
    assert sorted(rows) == [(1, 0), (1, 2)]
    assert rows[(1, 0)]["title"] == " A " and rows[(1, 2)]["title"] is None and rows[(1, 2)]["domain"] is None
    reasons = {x["response_id"]: x["reject_reason"] for x in response_rejections(r).collect()}
    assert reasons == {2: "status", 3: "not json", 4: "no articles", 5: "not json", 7: "status"}
    cov = {x["response_id"]: (x["fetched"], x["failed"], x["capped"]) for x in I.ingest_coverage(r).collect()}
    assert cov[1] == (2, False, False) and cov[6] == (0, False, False) and cov[4] == (0, True, False)


def test_windows_cover_180_days_with_a_clipped_last_slice(spark):
    w = I.backfill_windows(sectors(spark, ["saude"]), "2026-07-20 06:00:00").orderBy("k").collect()
    assert len(w) == 26
    assert w[0]["slice_start"] == dt.datetime(2026, 1, 21, 6, 0)
    assert w[-1]["slice_end"] - w[-1]["slice_start"] == dt.timedelta(days=5)


def test_cap_keeps_the_earliest_per_slice(spark):
    rows = [(i, "saude", f"T{i}", f"202607{10 + i % 3:02d}T0{i % 10}0000Z") for i in range(1, 31)]
    rows.append((99, "varejo", "Fora", "20260710T000000Z"))
    rows.append((100, "saude", "Depois", "20260720T070000Z"))
    from sectorscope.operators.articles import clean_articles

    clean = clean_articles(articles(spark, rows), "2026-07-20")
    capped = I.window_cap(clean, sectors(spark, ["saude"]), "2026-07-20 06:00:00", cap=10).collect()
    assert len(capped) == 10 and {r["k"] for r in capped} == {24}
    assert all(r["article_id"] not in (99, 100) for r in capped)
    loss = {r["k"]: (r["total"], r["kept"], r["dropped"]) for r in I.cap_loss(clean, sectors(spark, ["saude"]), "2026-07-20 06:00:00", cap=10).collect()}
    assert loss[24] == (30, 10, 20) and loss[0] == (0, 0, 0) and len(loss) == 26


def test_archive_filter_needs_a_term_in_themes_or_organisations(spark):
    scan = spark.createDataFrame(
        [("r1", dt.date(2026, 7, 1), "A.example", "u1", "HEALTH_CARE,1;", None, None),
         ("r2", dt.date(2026, 7, 1), "b.example", "u2", None, "escola nova,3", None),
         ("r3", dt.date(2026, 7, 1), "c.example", "u3", None, None, None)],
        "record_id string, date date, source string, url string, themes string, organizations string, persons string",
    )
    got = sorted((r["record_id"], r["sector_id"]) for r in I.archive_filter(scan).collect())
    assert got == [("r1", "saude"), ("r2", "educacao")]
    only_a = sorted(r["record_id"] for r in I.archive_filter(scan, sources=["a.example"]).collect())
    assert only_a == ["r1"]


def test_uncapped_ranks_equal_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sectorscope.operators.articles import clean_articles

    rows = [(i, "saude", f"T{i}", f"202607{10 + i % 5:02d}T{i % 24:02d}{i % 3:02d}00Z") for i in range(1, 400)]
    rows += [(1000 + i, "saude", f"Mesmo {i}", "20260711T101500Z") for i in range(30)]
    clean = clean_articles(articles(spark, rows), "2026-07-20")
    got = {r["article_id"]: (r["k"], r["rank"]) for r in I.window_cap(clean, sectors(spark, ["saude"]), "2026-07-20 06:00:00", cap=None).collect()}
    t = F.to_timestamp(F.substring("seendate", 1, 15), "yyyyMMdd'T'HHmmss")
    plain = clean.withColumn("t", t).withColumn("k", I.slice_index(F.col("t"), "2026-07-20 06:00:00")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("sector_id", "k").orderBy("t", "article_id"))
    )
    assert got == {r["article_id"]: (r["k"], r["rank"]) for r in plain.collect()}


def test_archive_records_fill_only_empty_slices(spark, tmp_path, scratch):
    # Made-up responses and archive records; the first slice failed, the second has an article.
    def at(day):
        return dt.datetime(2026, 7, day, tzinfo=dt.timezone.utc)

    story = {"title": "Rede abre hospital", "seendate": "20260709T100000Z", "domain": "api.example", "url": "u"}
    landed = [
        (1, "saude", at(1), at(8), at(20), 500, "down"),
        (2, "saude", at(8), at(15), at(20), 200, json.dumps({"articles": [story]})),
        (3, "outro", at(1), at(8), at(20), 500, "down"),
    ]
    records = [
        ("a", 1, "https://x.example/n/Rede-compra-clinica", "HEALTH_CARE"),
        ("b", 7, "https://y.example/rede-compra-clinica", "HEALTH_CARE"),
        ("c", 8, "https://x.example/fora-da-lacuna", "HEALTH_CARE"),
        ("d", 7, "https://x.example/rede-abre-hospital", "HEALTH_CARE"),
        ("e", 3, "https://x.example/outro-tema", "SPORTS"),
        ("f", 3, None, "HEALTH_CARE"),
    ]
    archive = [(i, at(day).date(), "x.example", url, themes, None, None) for i, day, url, themes in records]
    for name, rows in (("api_responses", landed), ("news_archive", archive)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    sectors(spark, ["saude"]).write.parquet(str(tmp_path / "sector_config.parquet"))
    filled = plans.archive_gap_fill_job(spark, str(tmp_path), out=scratch).where("url is not null").collect()
    assert sorted((r["record_id"], r["title"]) for r in filled) == [("a", "rede compra clinica"), ("d", "rede abre hospital")]
    marked = spark.read.parquet(f"{scratch}/articles_with_archive/*").where("url is not null")
    assert sorted(r["origin"] for r in marked.collect()) == ["api", "archive", "archive"]
    union = {(r["title_key"], r["origin"]) for r in plans.archive_union(spark, str(tmp_path)).where("url is not null").collect()}
    assert ("redecompraclinica", "archive") in union and ("redeabrehospital", "api") in union
