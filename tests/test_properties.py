"""Properties of deduplication and momentum over generated headlines (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sectorscope.operators import articles as A
from sectorscope.operators import counts as C

from .builders import articles, sectors

WORDS = ["Grupo", "grupo", "SAÚDE", "saúde", "Saude", "compra", "rede", "!", " ", "\t", "Clínica", "x"]
DAYS = [dt.date(2026, 2, 28) + dt.timedelta(days=d) for d in range(0, 150, 7)] + [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]

row = st.tuples(
    st.sampled_from(["saude", "agro"]),
    st.lists(st.sampled_from(WORDS), min_size=1, max_size=4).map(" ".join),
    st.sampled_from(DAYS),
    st.integers(0, 23),
)


def _frame(spark, rows):
    return articles(spark, [(i + 1, s, t, f"{d:%Y%m%d}T{h:02d}0000Z") for i, (s, t, d, h) in enumerate(rows)])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_dedup_is_idempotent_and_ignores_partitioning(spark, rows):
    raw = _frame(spark, rows)
    once = A.dedup_articles(raw, "2026-07-20")
    ids = sorted(r["article_id"] for r in once.collect())
    shuffled = A.dedup_articles(raw.repartition(5).sortWithinPartitions("title"), "2026-07-20")
    assert sorted(r["article_id"] for r in shuffled.collect()) == ids
    kept = raw.where(raw.article_id.isin(ids))
    assert sorted(r["article_id"] for r in A.dedup_articles(kept, "2026-07-20").collect()) == ids


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=30))
def test_momentum_matches_a_direct_count(spark, rows):
    raw = _frame(spark, rows) if rows else _frame(spark, [("outro", "x", DAYS[0], 0)])
    dedup = A.dedup_articles(raw, "2026-07-20")
    got = {r["sector_id"]: (r["count30"], r["avg90"]) for r in C.news_momentum(dedup, sectors(spark, ["saude", "agro"]), "2026-07-20").collect()}
    days = [(r["sector_id"], r["day"]) for r in dedup.collect()]
    a = dt.date(2026, 7, 20)
    for s in ("saude", "agro"):
        c30 = sum(1 for x, d in days if x == s and a - dt.timedelta(days=30) <= d < a)
        prior = sum(1 for x, d in days if x == s and a - dt.timedelta(days=120) <= d < a - dt.timedelta(days=30))
        assert got[s] == (c30, max(round(prior / 3), 1))
