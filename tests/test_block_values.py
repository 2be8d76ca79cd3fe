"""Values of the report's blocks and merges, put together in plain Python from the rows of simpler queries."""

import datetime as dt
import json
from collections import Counter
from fractions import Fraction

from sectorscope.functions.dates import MONTHS_PT
from sectorscope.plans import news, registry, report
from sectorscope.sources.tables import read_table

from .test_brute_force import parse_reply

DAY = dt.date(2026, 7, 20)


def momentum(days):
    recent = sum(0 < (DAY - d).days <= 30 for d in days)
    prior = sum(30 < (DAY - d).days <= 120 for d in days)
    average = max(round(Fraction(prior, 3)), 1)
    change = round(Fraction(100 * (recent - average), average))
    return recent, average, change / 100, "up" if change > 10 else "down" if change < -10 else "flat"


def test_news_block_and_merge(spark, odd):
    relevant = news.relevant_articles(spark, odd).collect()
    blocks = {r.sector_id: r for r in news.news_block(spark, odd).collect()}
    merged = {r.sector_id: r for r in report.merge_news(spark, odd).collect()}
    old = {r.sector_id: r for r in report.report_read(spark, odd).collect()}
    config = read_table(spark, odd, "sector_config").collect()
    assert len(blocks) == len(merged) == len(config) and any(c.sector_id not in old or old[c.sector_id].teses for c in config)
    months = [(2026, m) for m in range(2, 8)]
    for c in config:
        mine = [a for a in relevant if a.sector_id == c.sector_id]
        per_month = Counter((a.day.year, a.day.month) for a in mine)
        block = blocks[c.sector_id]
        assert tuple(block)[1:5] == momentum([a.day for a in mine])
        assert [tuple(s) for s in block.serie] == [(MONTHS_PT[m - 1], per_month[y, m]) for y, m in months]
        assert block.eventos == dict(Counter(a.tipo for a in mine))
        row, was = merged[c.sector_id], old.get(c.sector_id)
        assert (row.nome, row.cor, row["count"], row.trend, row.feed_items) == (c.nome, c.cor, block["count"], block.trend, min(len(mine), 8))
        for name, empty in (("estrutura", {}), ("fonte_setorial", {}), ("teses", [])):
            assert json.loads(row[name]) == (json.loads(was[name]) if was and was[name] else empty)


def test_structure_block_and_merge(spark, odd):
    def by_sector(df):
        return {r.sector_id: r for r in df.collect()}

    totals, capital, shares = (by_sector(q(spark, odd)) for q in (registry.sector_totals, registry.mean_capital, registry.size_distribution))
    flows = sorted(registry.industry_flows(spark, odd).collect(), key=lambda r: r.rank)
    fonte = registry.snapshot_provenance(spark, odd).first().fonte
    blocks = by_sector(registry.structure_block(spark, odd))
    assert set(blocks) == set(totals)
    for name, b in blocks.items():
        t, s = totals[name], shares[name]
        assert tuple(b)[1:6] == (fonte, t.ativas, t.aberturas12m, t.baixas12m, capital[name].capital_medio)
        assert b.porte == {"ME": s.share_me, "EPP": s.share_epp, "DEMAIS": s.share_demais}
        assert [tuple(r) for r in b.cnae] == [(f.code, f.label, f.ativas, f.aberturas, f.baixas) for f in flows if f.sector_id == name]
    old = {r.sector_id: json.loads(r.estrutura or "{}") for r in report.report_read(spark, odd).collect()}
    merged = by_sector(report.merge_structure(spark, odd))
    assert {n: tuple(r)[1:] for n, r in merged.items()} == {
        n: (n in totals, totals[n].ativas if n in totals else block.get("ativas")) for n, block in old.items()
    }
    skipped = {r.sector_id for r in report.skipped_structure_sectors(spark, odd).collect()}
    assert skipped == set(totals) - set(old)


def test_reply_elements_meet_their_titles(spark, odd):
    expected = {}
    for b in read_table(spark, odd, "classifier_replies").collect():
        elements = parse_reply(b.reply) or []
        for i, title in enumerate(b.titles):
            expected[b.batch_id, i] = (title, elements[i] if i < len(elements) else None, i >= len(elements))
    got = news.label_align(spark, odd).collect()
    assert len(got) == len(expected)
    assert {(r.batch_id, r.pos): (r.title, r.element and json.loads(r.element), r.padded) for r in got} == expected
