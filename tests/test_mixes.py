"""Where a sector's news and companies come from."""

from sectorscope.operators.counts import source_concentration
from sectorscope.operators.registry import state_mix
from sectorscope.plans import registry
from tests.builders import sectors


def test_largest_sources_per_sector(spark):
    rows = [("saude", "A.com", "2026-07-01")] * 2 + [("saude", "a.com", "2026-01-01"), ("saude", "", "2026-07-02")]
    rows += [("saude", s, "2026-07-03") for s in ("b", "c", "d", "d")] + [("agro", "", "2026-07-20")]
    dedup = spark.createDataFrame(rows, "sector_id string, source string, day string").selectExpr("sector_id", "source", "date(day) day")
    got = {r.sector_id: tuple(r)[1:] for r in source_concentration(dedup, sectors(spark), "2026-07-20", k=2).collect()}
    assert got == {
        "saude": (8, 4, "a.com", 3 / 8, 5 / 8, 7, "a.com", 2 / 7),
        "agro": (1, 0, None, 0.0, 0.0, 0, None, 0.0),
        "educacao": (0, 0, None, 0.0, 0.0, 0, None, 0.0),
    }


def test_state_shares_add_up_to_the_sector(spark, odd):
    got = registry.registry_state_mix(spark, odd).collect()
    totals = {r.sector_id: r.ativas for r in registry.sector_totals(spark, odd).collect() if r.ativas}
    for sector, total in totals.items():
        own = sorted((r for r in got if r.sector_id == sector), key=lambda r: r["rank"])
        assert sum(r.ativas for r in own) == total and abs(sum(r.share for r in own) - 1) < 1e-9
        assert own == sorted(own, key=lambda r: (-r.ativas, r.uf)) and [r["rank"] for r in own] == list(range(1, len(own) + 1))
    one = spark.createDataFrame([("s", "SP", "2"), ("s", "SP", "2"), ("s", "RJ", "02")], "sector_id string, uf string, situacao_cadastral string")
    assert [tuple(r) for r in state_mix(one).collect()] == [("s", "SP", 2, 1.0, 1)]
