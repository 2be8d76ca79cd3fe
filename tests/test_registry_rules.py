"""Registry rules on small made-up snapshots: buckets, flows, size mix and mean capital."""

import datetime as dt

from sectorscope.operators import registry as R
from sectorscope.sources import registry as S
from sectorscope.sources.schemas import SCHEMAS

SNAP = dt.date(2026, 6, 1)


def est(spark, rows):
    """Rows of (cnpj_basico, ordem, cnae, status[, start, status_date])."""
    out = []
    for r in rows:
        basico, ordem, cnae, sit = r[:4]
        start = r[4] if len(r) > 4 else dt.date(2020, 1, 1)
        sdate = r[5] if len(r) > 5 else dt.date(2020, 1, 1)
        out.append((SNAP, basico, ordem, "00", "X", sit, sdate, start, cnae, None, "SP", "1"))
    return S.latest_establishments(spark.createDataFrame(out, SCHEMAS["establishments"]))


def comp(spark, rows):
    return S.latest_companies(
        spark.createDataFrame([(SNAP, b, "X", "2062", cap, porte) for b, cap, porte in rows], SCHEMAS["companies"])
    )


def buckets(spark, rows=None):
    rows = rows or [("saude", 1, "8630", "Clinicas", "86.30"), ("saude", 2, "863", "Amplo", "86.3x"), ("educacao", 1, "851", "Basico", "85.1x")]
    return spark.createDataFrame(rows, SCHEMAS["cnae_buckets"])


def test_prefix_buckets_pick_lowest_priority_and_drop_unmatched(spark):
    e = est(spark, [("1", "0001", "8630503", "2"), ("2", "0001", "8639999", "2"), ("3", "0001", "8591100", "2"),
                    ("4", "0001", "111301", "2"), ("5", "0001", None, "2"), ("6", "0001", "8513900", "2"), ("6", "0001", "8513900", "2")])
    got = sorted((r["cnpj_basico"], r["sector_id"], r["code"]) for r in R.match_buckets(e, buckets(spark)).collect())
    assert got == [("1", "saude", "86.30"), ("2", "saude", "86.3x"), ("6", "educacao", "85.1x"), ("6", "educacao", "85.1x")]


def test_lowest_priority_wins_even_for_a_shorter_prefix(spark):
    b = buckets(spark, [("saude", 2, "8630", "Clinicas", "86.30"), ("saude", 1, "863", "Amplo", "86.3x")])
    got = [r["code"] for r in R.match_buckets(est(spark, [("1", "0001", "8630503", "2")]), b).collect()]
    assert got == ["86.3x"]


def test_flows_count_exact_status_and_cutoff(spark):
    e = est(spark, [
        ("1", "0001", "8630503", "2", dt.date(2025, 7, 20)),
        ("2", "0001", "8630503", "02", dt.date(2025, 7, 19)),
        ("3", "0001", "8630503", "8", dt.date(2025, 7, 20), dt.date(2026, 1, 1)),
        ("4", "0001", "8630503", "8", dt.date(2019, 1, 1), dt.date(2025, 7, 19)),
        ("5", "0001", "8630503", "8", None, None),
    ])
    r = R.industry_flows(R.match_buckets(e, buckets(spark)), "2026-07-20").collect()[0]
    assert (r["ativas"], r["aberturas"], r["baixas"], r["rank"]) == (1, 2, 1, 1)


def test_mean_capital_weights_group_means_by_all_branches(spark):
    e = est(spark, [("1", "0001", "8630503", "2"), ("2", "0001", "8630503", "2"), ("3", "0001", "8630503", "2")])
    c = comp(spark, [("1", "100", "1"), ("2", None, "1"), ("3", " 400.00 ", "3")])
    sums = R.size_capital_sums(R.registry_grain(R.match_buckets(e, buckets(spark)), "2026-07-20"), c)
    got = {r["sector_id"]: r["capital_medio"] for r in R.mean_capital(sums, buckets(spark)).collect()}
    assert got == {"saude": 200, "educacao": 0}


def test_capital_text_spellings(spark):
    e = est(spark, [(str(i), "0001", "8630503", "2") for i in range(6)])
    c = comp(spark, [("0", "1500,00", "1"), ("1", "1.500.000,00", "1"), ("2", "n/d", "1"), ("3", "", "1"), ("4", "-12.5", "1"), ("5", " 300 ", "1")])
    got = {r["cnpj_basico"]: r["capital"] for r in R.establishment_company_join(e, c).collect()}
    assert {k: (None if v is None else float(v)) for k, v in got.items()} == {"0": None, "1": None, "2": None, "3": None, "4": -12.5, "5": 300.0}


def test_shares_round_separately_and_empty_sector_is_zero(spark):
    e = est(spark, [("1", "0001", "8630503", "2"), ("2", "0001", "8630503", "2"), ("3", "0001", "8630503", "2")])
    c = comp(spark, [("1", "1", "01"), ("2", "1", "EMPRESA DE PEQUENO PORTE "), ("3", "1", None)])
    sums = R.size_capital_sums(R.registry_grain(R.match_buckets(e, buckets(spark)), "2026-07-20"), c)
    got = {r["sector_id"]: (r["total"], r["share_me"], r["share_epp"], r["share_demais"]) for r in R.size_distribution(sums, buckets(spark)).collect()}
    assert got == {"saude": (3, 0.33, 0.33, 0.33), "educacao": (0, 0.0, 0.0, 0.0)}


def test_status_transitions_treat_codes_as_text(spark):
    rows = [
        (dt.date(2026, 5, 1), "1", "0001", "2"), (dt.date(2026, 6, 1), "1", "0001", "02"),
        (dt.date(2026, 5, 1), "2", "0001", None), (dt.date(2026, 6, 1), "3", "0001", "8"),
    ]
    df = spark.createDataFrame(
        [(d, b, o, "00", None, s, None, None, None, None, "SP", None) for d, b, o, s in rows], SCHEMAS["establishments"]
    )
    got = {(r["old_status"], r["new_status"]): r["n"] for r in R.status_transitions(df, dt.date(2026, 5, 1), dt.date(2026, 6, 1)).collect()}
    assert got == {("2", "02"): 1, ("null", "absent"): 1, ("absent", "8"): 1}
