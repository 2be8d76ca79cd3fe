"""Approximate, learnt and graph queries against exact or brute-force answers."""

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from sectorscope.operators import articles as A
from sectorscope.operators import labels as L
from sectorscope.operators.analytics import connected_components, near_duplicate_headlines, near_duplicate_pairs
from sectorscope.plans import news, registry, text
from sectorscope.sources.tables import read_table

from .builders import articles


def test_company_reach_within_five_percent(spark, small):
    est = {r["sector_id"]: r["companies_est"] for r in registry.approx_company_reach(spark, small).collect()}
    exact = {
        r["sector_id"]: r["n"]
        for r in registry.industry_filter(spark, small).where(F.col("situacao_cadastral") == "2")
        .groupBy("sector_id").agg(F.count_distinct("cnpj_basico").alias("n")).collect()
    }
    assert est.keys() >= exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def test_capital_quantiles_rank_within_one_percent(spark, small):
    q = {r["sector_id"]: r for r in registry.capital_quantiles(spark, small).collect()}
    capital = {
        r["cnpj_basico"]: r["capital"]
        for r in registry.establishment_company_join(spark, small).select("cnpj_basico", "capital").distinct().collect()
    }
    values = {}
    for r in registry.industry_filter(spark, small).where(F.col("situacao_cadastral") == "2").collect():
        if capital.get(r["cnpj_basico"]) is not None:
            values.setdefault(r["sector_id"], []).append(float(capital[r["cnpj_basico"]]))
    for s, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[s]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(v < q[s][col] for v in vals)
            hi = sum(v <= q[s][col] for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("x", "c")]
    nodes = sorted({n for e in edges for n in e} | {"lone"})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expect = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "name string")
    got = {r["name"]: r["component"] for r in connected_components(spark, e, v).collect()}
    assert got == expect


def test_near_duplicates_are_verified_pairs(spark):
    rows = [
        (1, "saude", "Grupo Altum compra rede regional de clínicas", "20260706T100000Z"),
        (2, "saude", "Grupo Altum compra rede regional de clínicas - Jornal", "20260707T100000Z"),
        (3, "saude", "Grupo Beta divulga lucro no trimestre", "20260706T100000Z"),
        (4, "agro", "Grupo Altum compra rede regional de clínicas - Jornal", "20260707T100000Z"),
    ]
    pairs = near_duplicate_pairs(A.dedup_articles(articles(spark, rows), "2026-07-20")).collect()
    assert [(p["article_id"], p["near_article_id"]) for p in pairs] == [(1, 2)]
    assert abs(pairs[0]["jaccard"] - 7 / 8) < 1e-9


def test_every_near_duplicate_headline_is_linked(spark, odd):
    # Made-up headlines: swapped, dropped and added words, other word orders, copies on later days.
    base = "grupo altum anuncia compra da rede regional de clínicas populares no interior"
    words = base.split()
    titles = [base, base, " ".join(reversed(words)), "", "altum", "compra", "compra altum", "altum compra"]
    titles += [" ".join(words[:i] + words[i + 1:]) for i in range(len(words))]
    titles += [" ".join(words[:i] + ["nova"] + words[i + 1:]) for i in range(len(words))]
    titles += [f"{base} {'hoje ' * i}mesmo {i}" for i in range(4)]
    made = articles(spark, [(i, "saude", t, f"202607{6 + i % 5:02d}T100000Z") for i, t in enumerate(titles)])
    for rows in (made, read_table(spark, odd, "news_articles")):
        dedup = A.dedup_articles(rows, "2026-07-20").cache()
        groups, expect = {}, {}
        for r in dedup.collect():
            tokens = frozenset(re.sub(r"[\W_]+", " ", r["title"].lower()).split())
            week = r["day"] - dt.timedelta(days=r["day"].weekday())
            if tokens:
                groups.setdefault((r["sector_id"], week), []).append((r["article_id"], r["title_key"], tokens))
        for group in groups.values():
            for i, k, s in group:
                for j, other, t in group:
                    if i < j and k != other and len(s & t) >= 0.8 * len(s | t):
                        expect[i, j] = len(s & t) / len(s | t)
        got = {(p["article_id"], p["near_article_id"]): p["jaccard"] for p in near_duplicate_pairs(dedup).collect()}
        assert expect and got.keys() <= expect.keys() and all(abs(expect[p] - j) < 1e-9 for p, j in got.items())
        assert {i for p in got for i in p} == {i for p in expect for i in p}


def test_near_duplicate_groups_and_links_equal_those_of_all_pairs(spark, odd):
    # Made-up headlines of 4 to 26 words with up to four words changed, in two weeks; some are too long for cores.
    draw, rows = random.Random(3), []
    for i in range(260):
        own = [f"palavra{i % 7}x{j}" for j in range((4, 6, 9, 10, 15, 19, 23)[i % 7] + draw.randrange(2))]
        for at in draw.sample(range(len(own)), draw.randrange(min(5, len(own)))):
            own[at] = f"outra{draw.randrange(6)}" if draw.random() < 0.7 else ""
        draw.shuffle(own)
        rows.append((i, "saude", " ".join(own), f"202607{6 + draw.randrange(9):02d}T100000Z"))
    for made in (articles(spark, rows), read_table(spark, odd, "news_articles")):
        dedup = A.dedup_articles(made, "2026-07-20").cache()
        weeks, expect = {}, {}
        for r in dedup.collect():
            tokens = frozenset(re.sub(r"[\W_]+", " ", r["title"].lower()).split())
            if tokens:
                weeks.setdefault((r["sector_id"], r["day"] - dt.timedelta(days=r["day"].weekday())), []).append((r["article_id"], r["title_key"], tokens))
        for group in weeks.values():
            near = {i: [(j, other) for j, other, t in group if 10 * len(s & t) >= 8 * len(s | t)] for i, _, s in group}
            names = {i: i for i in near}
            while any(names[j] < names[i] for i in near for j, _ in near[i]):
                names = {i: min(names[j] for j, _ in near[i]) for i in near}
            expect |= {i: (names[i], sum(other != k for _, other in near[i])) for i, k, _ in group}
        got = [(r["article_id"], (r["group_id"], r["links"])) for r in near_duplicate_headlines(dedup).collect()]
        assert len(got) == len(expect) and dict(got) == expect and any(n for _, n in expect.values())


def test_headlines_on_one_pattern_are_grouped_without_their_pairs(spark):
    # 30,000 made-up companies in one sentence: 450 million pairs are similar.
    pattern = "Grupo {} anuncia fusão com rival do setor de clínicas populares"
    rows = spark.range(30_000).select(
        F.col("id").alias("article_id"), F.lit("saude").alias("sector_id"), F.format_string(pattern.replace("{}", "nome%d"), "id").alias("title"),
        F.format_string("k%d", "id").alias("title_key"), F.lit("2026-07-06").cast("date").alias("day"))
    got = near_duplicate_headlines(rows).groupBy("group_id", "links").count().collect()
    assert [tuple(r) for r in got] == [(0, 29_999, 30_000)]


def test_company_mentions_match_brute_force(spark, odd):
    got = {(r["article_id"], r["name"]) for r in text.company_mentions(spark, odd).collect()}
    norm = lambda s: " ".join(re.sub(r"[\W_]+", " ", s.lower()).split())
    names = {norm(r["nome_fantasia"]) for r in read_table(spark, odd, "establishments").select("nome_fantasia").distinct().collect() if r["nome_fantasia"]}
    names.discard("")
    expect = set()
    for r in news.article_clean(spark, odd).select("article_id", "title").collect():
        t = f" {norm(r['title'])} "
        expect |= {(r["article_id"], n) for n in names if f" {n} " in t}
    assert got == expect


def test_pluggable_classifier_failure_falls_back(spark, odd):
    def flaky(titles):
        if any("a" in t.lower() for t in titles[:1]):
            raise RuntimeError("service unavailable")
        return json.dumps([{"relevante": False, "tipo": "IPO"} for _ in titles])

    out = text.classify_pluggable(spark, odd, classifier=flaky)
    rows = out.collect()
    assert rows and all(r["label_fallback"] == (r["tipo"] == "Tese") for r in rows)
    assert all(r["relevante"] for r in rows if r["label_fallback"])


def test_rule_classifier_agrees_with_recorded_labels(spark, small):
    from sectorscope.operators import rules as U

    labels = L.label_rows(read_table(spark, small, "classifier_replies")).where(~F.col("label_fallback"))
    scored = labels.select(
        "relevante", "tipo", U.is_relevant(F.col("title")).alias("p_rel"), U.event_type(F.col("title")).alias("p_tipo")
    ).agg(
        F.avg((F.col("p_rel") == F.col("relevante")).cast("double")).alias("rel"),
        F.avg(F.when(F.col("relevante"), (F.col("p_tipo") == F.col("tipo")).cast("double"))).alias("tipo"),
    ).first()
    assert scored["rel"] >= 0.85 and scored["tipo"] >= 0.8
