"""Queries checked against plain Python over the rows of simpler queries and of the tables themselves."""

import datetime as dt
import re
from collections import Counter, defaultdict

from sectorscope.functions.dates import as_of_bucket
from sectorscope.operators.ingest import backfill_progress
from sectorscope.operators.registry import SIZE_CLASSES, encoding_check, secondary_reach
from sectorscope.operators.rules import keyword_yield, name_matches, name_table
from sectorscope.plans import ingest, jobs, news, registry
from sectorscope.sources.schemas import SCHEMAS
from sectorscope.sources.tables import read_table



def norm(text):
    return " ".join(re.sub(r"[\W_]", " ", (text or "").lower()).split())


def rows(df):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=repr)


def test_progress_counts_each_story_in_its_first_slice(spark, odd):
    articles = defaultdict(list)
    for a in ingest.article_payload_scan(spark, odd).collect():
        articles[a.response_id].append(a)
    runs = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, odd, "api_responses").collect():
        runs[r.fetched_at.date(), r.sector_id][r.slice_start] += articles[r.response_id]
    expected = []
    for (day, sector), slices in runs.items():
        seen = set()
        for start in sorted(slices):
            before = len(seen)
            for a in slices[start]:
                title = (a.title or "").strip()
                if title and a.seendate:
                    d = a.seendate[6:8]
                    bucket = f"{a.seendate[:6]}{int(d) // 2:02d}" if re.fullmatch("[0-9]{2}", d) else as_of_bucket(day)
                    seen.add((re.sub(r"[^\w]", "", title.lower())[:60], bucket))
            expected.append((day, sector, start, len(slices[start]), len(seen) - before, len(seen)))
    assert rows(ingest.backfill_progress(spark, odd)) == sorted(expected, key=repr)


def test_failed_and_repeated_responses(spark):
    def response(i, week, status, *titles):
        body = '{"articles": [' + ", ".join(f'{{"title": "{t}", "seendate": "20260701T000000Z"}}' for t in titles) + "]}"
        start = dt.datetime(2026, 6, 1) + dt.timedelta(weeks=week)
        return i, "saude", start, start + dt.timedelta(weeks=1), dt.datetime(2026, 7, 20, 6), status, body

    landed = [response(1, 0, 200, "a", "b"), response(2, 0, 200, "a", "b"), response(3, 1, 500, "c"), response(4, 2, 200, "b", "d", " ")]
    got = backfill_progress(spark.createDataFrame(landed, SCHEMAS["api_responses"])).orderBy("slice_start").collect()
    assert [tuple(r)[3:] for r in got] == [(4, 2, 2), (0, 0, 2), (3, 1, 3)]


def test_watchlist_joins_names_companies_and_news(spark, odd, scratch):
    relevant = news.relevant_articles(spark, odd).collect()
    companies = read_table(spark, odd, "companies").collect()
    newest = max(c.data for c in companies)
    registered = {c.cnpj_basico: c for c in companies if c.data == newest}
    est = read_table(spark, odd, "establishments").collect()
    newest = max(e.data for e in est)
    buckets = read_table(spark, odd, "cnae_buckets").collect()
    named, branches = defaultdict(set), defaultdict(set)
    for e in est:
        if e.data == newest and e.situacao_cadastral == "2" and e.cnae_fiscal_principal:
            code = e.cnae_fiscal_principal[:7].rjust(7, "0")
            for sector in {b.sector_id for b in buckets if code.startswith(b.prefix)}:
                named[sector, e.cnpj_basico].add(norm(e.nome_fantasia))
                branches[sector, e.cnpj_basico].add(e.cnpj_ordem)
    expected = []
    for (sector, company), names in named.items():
        hits = [(a, {norm(n) for n in a.empresas} & names - {""}) for a in relevant if a.sector_id == sector]
        hits = [(a, found) for a, found in hits if found]
        if hits:
            c = registered.get(company)
            size = c and SIZE_CLASSES.get((c.porte or "").strip().lower(), "DEMAIS")
            expected.append((
                sector, company, c and c.razao_social, size, tuple(sorted(set().union(*(f for _, f in hits)))), len({a.article_id for a, _ in hits}),
                max(a.day for a, _ in hits), tuple(sorted({a.tipo for a, _ in hits})), len(branches[sector, company]),
            ))
    assert expected and rows(jobs.company_watchlist_job(spark, odd, out=scratch)) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{scratch}/watchlist/*").count() == len(expected)


def test_keyword_counts(spark, odd):
    relevant = {a.article_id for a in news.relevant_articles(spark, odd).collect()}
    kept = news.headline_dedup(spark, odd).collect()
    expected = []
    for s in read_table(spark, odd, "sector_config").collect():
        keywords = {norm(k) for k in s.keywords} - {""}
        found = [(a.article_id in relevant, {k for k in keywords if f" {k} " in f" {norm(a.title)} "}) for a in kept if a.sector_id == s.sector_id]
        for k in keywords:
            mine = [(r, f) for r, f in found if k in f]
            n, good = len(mine), sum(r for r, _ in mine)
            expected.append((s.sector_id, k, n, good, sum(len(f) == 1 for _, f in mine), good / n if n else 0.0))
    assert rows(news.keyword_yield(spark, odd)) == sorted(expected, key=repr)


def test_keywords_with_odd_spelling(spark):
    labelled = spark.createDataFrame([("s", "Solar: plano-de SAÚDE", True), ("s", "solares", True), ("s", "solar", False)], "sector_id string, title string, relevante boolean")
    config = spark.createDataFrame([("s", "S", "#0", ['"plano de saúde"', "Solar", "solar ", "--", None], "BR", 1)], SCHEMAS["sector_config"])
    assert rows(keyword_yield(labelled, config)) == [("s", "plano de saúde", 1, 1, 0, 1.0), ("s", "solar", 2, 1, 1, 0.5)]


def test_story_copies_add_up(spark, odd):
    keys = {r.article_id: (r.title_key, r.bucket) for r in news.headline_fingerprint(spark, odd).collect()}
    stories = defaultdict(list)
    for a in news.article_clean(spark, odd).collect():
        stories[a.sector_id, *keys[a.article_id]].append(a)
    expected = []
    for copies in stories.values():
        first = min(copies, key=lambda a: a.article_id)
        expected.append((first.article_id, first.sector_id, first.day, first.title, len(copies), len({a.source.lower() for a in copies} - {""})))
    assert rows(news.story_pickup(spark, odd)) == sorted(expected, key=repr)


def test_secondary_codes_count_once_for_a_sector(spark, odd):
    buckets = small_buckets(spark, [("a", "011"), ("a", "0112"), ("b", "863"), ("c", "999")])
    est = spark.createDataFrame(
        [("0112000", "8630503, 8630504"), ("8630503", "111301,8630503"), ("8630503", "8630503,111301"), (None, " 0111301 ,,"), (None, None), ("0112000", "0112000")] * 2,
        "cnae7 string, cnae_fiscal_secundaria string",
    )
    assert rows(secondary_reach(est, buckets)) == [("a", 4, 6, 0.6), ("b", 4, 2, 2 / 6), ("c", 0, 0, 0.0)]
    totals = {r.sector_id: r.ativas for r in registry.sector_totals(spark, odd).collect()}
    assert {r.sector_id: r.main for r in registry.secondary_activity_reach(spark, odd).collect()} == totals


def small_buckets(spark, prefixes):
    return spark.createDataFrame([(s, i, p, p, p) for i, (s, p) in enumerate(prefixes)], "sector_id string, priority int, prefix string, label string, code string")


def test_survival_by_opening_year(spark, odd):
    est = read_table(spark, odd, "establishments").collect()
    newest = max(e.data for e in est)
    buckets = read_table(spark, odd, "cnae_buckets").collect()
    counts = defaultdict(Counter)
    for e in est:
        if e.data == newest and e.cnae_fiscal_principal and e.data_inicio_atividade:
            code = e.cnae_fiscal_principal[:7].rjust(7, "0")
            for sector in {b.sector_id for b in buckets if code.startswith(b.prefix)}:
                counts[sector, e.data_inicio_atividade.year].update(["all", e.situacao_cadastral])
    expected = [(*k, c["all"], c["2"], c["8"], c["2"] / c["all"]) for k, c in counts.items()]
    assert rows(registry.opening_survival(spark, odd)) == sorted(expected, key=repr)


def test_a_new_spelling_shows_in_its_snapshot_only(spark):
    def tables(sizes):
        companies = [(dt.date(2026, m, 1), size, capital) for m, spelt in sizes.items() for size, capital in spelt]
        est = [(dt.date(2026, 5, 1), s, c) for s, c in [("2", "0111301"), ("02", "8630-5/03"), ("2 ", "11130"), ("02", "12345678"), (None, "1\n"), (" ", "١")]]
        return spark.createDataFrame(companies, "data date, porte string, capital_social string"), spark.createDataFrame(
            est, "data date, situacao_cadastral string, cnae_fiscal_principal string"
        )

    usual = [("01", "10.5"), (" demais", "1.500,00"), ("00", "n/d"), (None, ""), ("\t", "-3"), ("Micro Empresa", "n/d")]
    before = rows(encoding_check(*tables({5: usual, 6: usual})))
    may = dt.date(2026, 5, 1)
    assert [r[1:] for r in before if r[0] == may] == [
        ("capital_social", 6, 1, 3, "n/d"), ("cnae_fiscal_principal", 6, 0, 4, "1\n"), ("porte", 6, 2, 1, "00"), ("situacao_cadastral", 6, 2, 3, "02"),
    ]
    after = rows(encoding_check(*tables({5: usual, 6: [*usual, ("MICRO", "R$ 5")]})))
    assert [r for r in after if r[0] == may] == [r for r in before if r[0] == may] and after != before


def test_names_of_several_words_are_found_whole(spark):
    names = ["Casa Verde", "casa", "verde mar azul", "Azul!", "", None, "são"]
    titles = ["Casa verde mar azul", "casas verdes", "sao", "São-Casa", "", "Casa Verde", "Casa Verde"]
    got = name_matches(
        spark.createDataFrame(list(enumerate(titles)), "id long, title string"), "id", "title",
        name_table(spark.createDataFrame([(n,) for n in names], "n string"), "n"),
    )
    expected = {(i, norm(n)) for i, t in enumerate(titles) for n in names if norm(n) and f" {norm(n)} " in f" {norm(t)} "}
    assert got.count() == len(expected) and set(map(tuple, got.collect())) == expected
