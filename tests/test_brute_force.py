"""Queries without reference SQL against plain-Python brute force over the small tables."""

import json
import os

import pytest
from sectorscope.plans import ingest, news, report
from sectorscope.sources.tables import read_table

from .conftest import data_dir

TYPES = ["M&A", "Captação", "IPO", "Distress", "Regulatório", "Resultado", "Tese"]
FOLDERS = ["sf0.01", "odd"]


def parse_reply(reply):
    body = (reply or "").strip()
    if body.startswith("```json"):
        body = body[len("```json"):]
    if body.endswith("```"):
        body = body[:-3]
    try:
        value = json.loads(body.strip())
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def truthy(v):
    return bool(v) if not isinstance(v, (int, float)) or isinstance(v, bool) else v != 0


def coerce(elem):
    if not isinstance(elem, dict):
        return (True, "Tese", [], "", True)
    rel = True if "relevante" not in elem else truthy(elem["relevante"])
    tipo = elem.get("tipo") if isinstance(elem.get("tipo"), str) and elem.get("tipo") in TYPES else "Tese"
    emp = [x for x in elem["empresas"] if isinstance(x, str)] if isinstance(elem.get("empresas"), list) else []
    valor = elem["valor"] if isinstance(elem.get("valor"), str) else ""
    return (rel, tipo, emp, valor, False)


def python_labels(spark, root):
    out = {}
    for r in read_table(spark, root, "classifier_replies").collect():
        arr = parse_reply(r["reply"])
        for pos, title in enumerate(r["titles"]):
            elem = arr[pos] if arr is not None and pos < len(arr) else None
            out[(r["batch_id"], pos)] = (r["sector_id"], title, r["replied_at"], coerce(elem), arr is None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_coerce_and_fallback_rate(spark, folder):
    root = data_dir(folder)
    expect = python_labels(spark, root)
    got = {(r["batch_id"], r["pos"]): (r["title"], (r["relevante"], r["tipo"], list(r["empresas"]), r["valor"], r["label_fallback"]))
           for r in news.label_coerce(spark, root).collect()}
    assert got == {k: (v[1], v[3]) for k, v in expect.items()}
    rate = {r["sector_id"]: r for r in news.label_fallback_rate(spark, root).collect()}
    replies = read_table(spark, root, "classifier_replies").collect()
    for s, r in rate.items():
        rows = [x for x in replies if x["sector_id"] == s]
        assert r["batches"] == len(rows)
        assert r["failed"] == sum(parse_reply(x["reply"]) is None for x in rows)
        titles = [v for v in expect.values() if v[0] == s]
        assert r["titles"] == len(titles) and r["fallback"] == sum(v[3][4] for v in titles)


@pytest.mark.parametrize("folder", FOLDERS)
def test_relevant_articles_event_mix_and_feed(spark, folder):
    root = data_dir(folder)
    best = {}
    for (batch, pos), (sector, title, at, lab, _) in python_labels(spark, root).items():
        key, rank = (sector, title), (at, batch, -pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, lab)
    dedup = news.headline_dedup(spark, root).collect()
    relevant = {}
    for a in dedup:
        lab = best.get((a["sector_id"], a["title"]), (None, (True, "Tese", [], "", False)))[1]
        if lab[0]:
            relevant[a["article_id"]] = (a["sector_id"], a["day"], a["source"], a["title"], lab[1], lab[2], lab[3])
    got = {r["article_id"]: (r["sector_id"], r["day"], r["source"], r["title"], r["tipo"], list(r["empresas"]), r["valor"])
           for r in news.relevant_articles(spark, root).collect()}
    assert got == relevant
    mix = {}
    for v in relevant.values():
        mix[(v[0], v[4])] = mix.get((v[0], v[4]), 0) + 1
    assert {(r["sector_id"], r["tipo"]): r["n"] for r in news.event_mix(spark, root).collect()} == mix
    feed = {}
    for aid, v in sorted(relevant.items(), key=lambda kv: (kv[1][0], -kv[1][1].toordinal(), kv[0])):
        feed.setdefault(v[0], []).append(aid)
    expect = {(s, i + 1): aid for s, ids in feed.items() for i, aid in enumerate(ids[:8])}
    assert {(r["sector_id"], r["rank"]): r["article_id"] for r in news.latest_feed(spark, root).collect()} == expect


def payload(status, body):
    text = (body or "").strip()
    if status != 200 or not text.startswith("{"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc["articles"] if isinstance(doc, dict) and isinstance(doc.get("articles"), list) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_scan_coverage_and_resume_plan(spark, folder):
    root = data_dir(folder)
    responses = read_table(spark, root, "api_responses").collect()
    expect, coverage = {}, {}
    for r in responses:
        arts = payload(r["status"], r["body"])
        n = 0
        for pos, e in enumerate(arts or []):
            if isinstance(e, dict):
                n += 1
                expect[(r["response_id"], pos)] = tuple(e.get(k) if isinstance(e.get(k), str) else None for k in ("title", "seendate", "domain", "url"))
        coverage[r["response_id"]] = (n, arts is None, n >= 250)
    got = {(r["response_id"], r["pos"]): (r["title"], r["seendate"], r["domain"], r["url"]) for r in ingest.article_payload_scan(spark, root).collect()}
    assert got == expect
    assert {r["response_id"]: (r["fetched"], r["failed"], r["capped"]) for r in ingest.ingest_coverage(spark, root).collect()} == coverage
    accepted = {(r["sector_id"], r["slice_start"], r["slice_end"]) for r in responses if payload(r["status"], r["body"]) is not None}
    attempts = {}
    for r in responses:
        k = (r["sector_id"], r["slice_start"], r["slice_end"])
        attempts[k] = attempts.get(k, 0) + 1
    windows = ingest.backfill_windows(spark, root).collect()
    plan = {(w["sector_id"], w["slice_start"]): attempts.get((w["sector_id"], w["slice_start"], w["slice_end"]), 0)
            for w in windows if (w["sector_id"], w["slice_start"], w["slice_end"]) not in accepted}
    assert {(r["sector_id"], r["slice_start"]): r["attempts"] for r in ingest.backfill_resume_plan(spark, root).collect()} == plan


def python_report(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("setores"), list):
        return None
    out = {}
    for e in doc["setores"]:
        if isinstance(e, dict) and isinstance(e.get("id"), str):
            out[e["id"]] = e
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_read_and_changes(spark, folder):
    root = data_dir(folder)
    readable = sorted(
        ((r["version_id"], python_report(r["body"])) for r in read_table(spark, root, "report_versions").collect()),
        key=lambda x: x[0],
    )
    readable = [x for x in readable if x[1] is not None]
    vid, newest = readable[-1]
    got = {r["sector_id"]: r for r in report.report_read(spark, root).collect()}
    assert set(got) == set(newest) and all(r["version_id"] == vid for r in got.values())
    for sid, e in newest.items():
        for col, key in (("news", "news"), ("feed", "feed"), ("estrutura", "estrutura"), ("fonte_setorial", "fonteSetorial"), ("teses", "teses")):
            assert (None if key not in e else e[key]) == (None if got[sid][col] is None else json.loads(got[sid][col]))
    old = readable[-2][1] if len(readable) > 1 else {}
    fields = ["nome", "cor", "news", "feed", "estrutura", "fonteSetorial", "teses"]

    def status(s):
        if s not in old:
            return "added"
        if s not in newest:
            return "removed"
        same = all((k in newest[s]) == (k in old[s]) and newest[s].get(k) == old[s].get(k) for k in fields)
        return "same" if same else "changed"

    expect = {s: status(s) for s in set(newest) | set(old)}
    assert {r["sector_id"]: r["status"] for r in report.report_changes(spark, root).collect()} == expect


def check_digits(cnpj12):
    def dv(digits, weights):
        r = sum(int(d) * w for d, w in zip(digits, weights)) % 11
        return 0 if r < 2 else 11 - r

    d1 = dv(cnpj12, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    d2 = dv(cnpj12 + str(d1), [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return f"{d1}{d2}"


def _half_even_hundredths(num, den):
    from fractions import Fraction

    return round(Fraction(100 * num, den))
