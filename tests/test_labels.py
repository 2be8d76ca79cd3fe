"""Classifier replies: fences, alignment, fail-open defaults and truthiness."""

import json

from pyspark.sql import functions as F

from sectorscope.operators import labels as L

from .builders import articles, replies


def _labels(spark, titles, reply):
    return {r["pos"]: r for r in L.label_rows(replies(spark, [(1, "saude", titles, reply)])).collect()}


def test_fenced_reply_parses_but_plain_fence_does_not(spark):
    arr = json.dumps([{"relevante": True, "tipo": "IPO"}])
    got = {r["batch_id"]: r["ok"] for r in L.label_parse(replies(spark, [
        (1, "saude", ["a"], f"```json\n{arr}\n```"),
        (2, "saude", ["a"], f"```\n{arr}\n```"),
        (3, "saude", ["a"], "Aqui está a classificação."),
        (4, "saude", ["a"], arr[:-3]),
        (5, "saude", ["a"], json.dumps({"relevante": True})),
        (6, "saude", ["a"], ""),
    ])).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_short_replies_pad_and_long_replies_cut(spark):
    short = _labels(spark, ["a", "b"], json.dumps([{"relevante": False, "tipo": "IPO"}]))
    assert (short[0]["relevante"], short[0]["tipo"], short[0]["label_fallback"]) == (False, "IPO", False)
    assert (short[1]["relevante"], short[1]["tipo"], short[1]["label_fallback"]) == (True, "Tese", True)
    long = _labels(spark, ["a"], json.dumps([{"tipo": "M&A"}, {"tipo": "IPO"}]))
    assert list(long) == [0] and long[0]["tipo"] == "M&A"


def test_unusable_reply_falls_back_for_every_title(spark):
    got = _labels(spark, ["a", "b"], "not json")
    assert all(r["relevante"] and r["tipo"] == "Tese" and r["label_fallback"] and r["empresas"] == [] and r["valor"] == "" for r in got.values())


def test_relevance_truthiness_and_type_checks(spark):
    elems = [
        {"tipo": "Resultado"},
        {"relevante": None},
        {"relevante": "false"},
        {"relevante": 0},
        {"relevante": []},
        {"relevante": {}},
        {"relevante": "", "tipo": "m&a", "empresas": ["A", 3, None, "B"], "valor": 7},
        5,
    ]
    got = _labels(spark, [str(i) for i in range(len(elems))], json.dumps(elems))
    assert [got[i]["relevante"] for i in range(8)] == [True, False, True, False, False, False, False, True]
    assert got[0]["tipo"] == "Resultado" and got[6]["tipo"] == "Tese"
    assert got[6]["empresas"] == ["A", "B"] and got[6]["valor"] == ""
    assert got[7]["label_fallback"] and not got[6]["label_fallback"]


def test_latest_reply_labels_the_article(spark):
    import datetime as dt

    reps = replies(spark, [
        (1, "saude", ["Grupo X"], json.dumps([{"relevante": True, "tipo": "IPO"}]), dt.datetime(2026, 7, 1)),
        (2, "saude", ["Grupo X"], json.dumps([{"relevante": False, "tipo": "M&A"}]), dt.datetime(2026, 7, 2)),
        (3, "agro", ["Grupo X"], json.dumps([{"relevante": True, "tipo": "Distress"}]), dt.datetime(2026, 7, 3)),
    ])
    arts = articles(spark, [(1, "saude", "Grupo X", "20260710T100000Z"), (2, "educacao", "Grupo X", "20260710T100000Z")])
    from sectorscope.operators.articles import clean_articles

    got = {r["sector_id"]: (r["relevante"], r["tipo"]) for r in L.label_articles(clean_articles(arts, "2026-07-20"), L.label_rows(reps)).collect()}
    assert got == {"saude": (False, "M&A"), "educacao": (True, "Tese")}


def test_batches_number_titles_in_arrival_order(spark):
    rows = [(i, "saude", f"T{i}", "20260710T100000Z") for i in range(45, 0, -1)]
    from sectorscope.operators.articles import dedup_articles

    got = {r["batch_no"]: r for r in L.classify_batches(dedup_articles(articles(spark, rows), "2026-07-20"), 20).collect()}
    assert sorted(got) == [0, 1, 2] and [got[b]["n"] for b in range(3)] == [20, 20, 5]
    assert got[0]["titles"][:2] == ["T1", "T2"] and got[2]["prompt"].split("\n")[0] == "1. T41"


def test_sequence_numbering_spans_ranges_and_wide_gaps(spark):
    ids = spark.range(0, 1000).repartition(7)
    df = ids.select(F.when(F.col("id") % 10 == 0, "t").otherwise("s").alias("g"), (F.col("id") * F.col("id") * 10**12 - 5).alias("o"))
    for group, n in (("s", 900), ("t", 100)):
        got = L.sequence_within(df, "g", "o").where(F.col("g") == group).orderBy("o").select("seq").collect()
        assert [r["seq"] for r in got] == list(range(1, n + 1))
