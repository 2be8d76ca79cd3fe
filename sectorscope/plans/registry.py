"""Registry-axis queries over the establishment and company snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.operators import registry as R
from sectorscope.session import use_utc
from sectorscope.sources import registry as S
from sectorscope.sources.store import shared
from sectorscope.sources.tables import read_table


def _est(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "establishments")


def _buckets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cnae_buckets")


def newest_establishments(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    return S.latest_establishments(_est(spark, root), snapshot)


def newest_companies(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_companies(read_table(spark, root, "companies"))


def matched(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    return R.match_buckets(newest_establishments(spark, root, snapshot), _buckets(spark, root))


def grain(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, snapshot=None) -> DataFrame:
    return R.registry_grain(matched(spark, root, snapshot), as_of)


def latest_establishments(spark: SparkSession, root: str) -> DataFrame:
    """The newest establishment snapshot with the industry code restored to seven characters."""
    return newest_establishments(spark, root)


def latest_companies(spark: SparkSession, root: str) -> DataFrame:
    """The newest company snapshot, by the company table's own newest date."""
    return newest_companies(spark, root)


def industry_filter(spark: SparkSession, root: str) -> DataFrame:
    """Newest establishments whose code starts with a prefix of a sector's buckets, per sector."""
    return matched(spark, root).select("sector_id", "cnpj_basico", "cnpj_ordem", "cnae7", "situacao_cadastral")


def industry_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each matching establishment with the first (lowest-priority) bucket its code starts with."""
    return matched(spark, root).select(
        "sector_id", "cnpj_basico", "cnpj_ordem", "cnae7", "priority", "prefix", "label", "code"
    )


def industry_flows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active, opened and closed establishments per sector bucket, ranked by active count."""
    return R.industry_flows(matched(spark, root), as_of).select(
        "sector_id", "code", "label", "ativas", "aberturas", "baixas", "rank"
    )


def sector_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bucket flows summed per sector, with net openings."""
    return R.sector_totals(R.industry_flows(matched(spark, root), as_of), _buckets(spark, root))


def size_class(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw size code of the company table mapped to ME, EPP or DEMAIS."""
    porte = read_table(spark, root, "companies").select("porte").distinct()
    return porte.select("porte", R.size_class(F.col("porte")).alias("size_class"))


def establishment_company_join(spark: SparkSession, root: str) -> DataFrame:
    """Newest establishments joined to newest companies on the company root."""
    return R.establishment_company_join(newest_establishments(spark, root), newest_companies(spark, root))


def _sums(spark: SparkSession, root: str) -> DataFrame:
    return R.size_capital_sums(grain(spark, root), newest_companies(spark, root))


def size_capital_groups(spark: SparkSession, root: str) -> DataFrame:
    """Active sector establishments with a company row, per raw size code, with mean capital."""
    return R.size_capital_groups(_sums(spark, root))


def size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Shares of micro, small and other companies among a sector's active matched establishments."""
    return R.size_distribution(_sums(spark, root), _buckets(spark, root))


def mean_capital(spark: SparkSession, root: str) -> DataFrame:
    """Count-weighted mean company capital per sector."""
    return R.mean_capital(_sums(spark, root), _buckets(spark, root))


def snapshot_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Which registry snapshot the figures come from, as a short Portuguese label."""
    return R.snapshot_provenance(_est(spark, root))


def structure_parts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> dict:
    """Flows, totals, mean capital, shares and the source label of every bucket sector.

    The newest snapshot date is read once; all parts derive from one registry grain, so the
    establishments are scanned and shuffled once however many parts a query uses.
    """
    snap = S.newest_snapshot(_est(spark, root))
    buckets = _buckets(spark, root)
    g = shared(grain(spark, root, as_of, snap))
    flows = R.flows_from_grain(g)
    sums = shared(R.size_capital_sums(g, newest_companies(spark, root)))
    return {
        "grain": g,
        "flows": flows,
        "totals": R.sector_totals(flows, buckets),
        "capital": R.mean_capital(sums, buckets),
        "shares": R.size_distribution(sums, buckets),
        "fonte": R.provenance_label(snap),
    }


def structure_block(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registry figures, size shares and ranked buckets per sector, as the report's block."""
    p = structure_parts(spark, root, as_of)
    return R.structure_block(p["flows"], p["totals"], p["capital"], p["shares"], p["fonte"])


def structure_figures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flat per-sector structure figures (totals, mean capital, shares and source label)."""
    p = structure_parts(spark, root, as_of)
    return (
        p["totals"].join(p["capital"], "sector_id", "left")
        .join(p["shares"], "sector_id", "left")
        .select(
            "sector_id", F.lit(p["fonte"]).alias("fonte"), "ativas", "aberturas12m", "baixas12m", "capital_medio",
            "share_me", "share_epp", "share_demais",
        )
    )


def orphan_establishments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active sector establishments whose company is missing from the newest company snapshot."""
    g = shared(grain(spark, root, as_of))
    totals = R.sector_totals(R.flows_from_grain(g), _buckets(spark, root))
    return R.orphan_establishments(g, newest_companies(spark, root), totals)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of registration-status moves between the two newest establishment snapshots."""
    est = _est(spark, root)
    dates = [r["data"] for r in est.select("data").distinct().orderBy(F.col("data").desc()).limit(2).collect()]
    new = dates[0] if dates else None
    old = dates[1] if len(dates) > 1 else None
    return R.status_transitions(est, old, new)


def approx_company_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct companies behind each sector's active establishments."""
    return R.company_reach(matched(spark, root), _buckets(spark, root))


def capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of capital over each sector's active branches."""
    return R.capital_quantiles(grain(spark, root), newest_companies(spark, root), _buckets(spark, root))


def registry_state_mix(spark: SparkSession, root: str) -> DataFrame:
    """Where each sector's active establishments are, by state."""
    est = _est(spark, root)
    newest = S.at_snapshot(est, S.newest_snapshot(est))
    active = newest.select("uf", "situacao_cadastral", S.cnae7(F.col("cnae_fiscal_principal")).alias("cnae7"))
    return R.state_mix(R.match_buckets(active, _buckets(spark, root)))


def secondary_activity_reach(spark: SparkSession, root: str) -> DataFrame:
    """Active establishments that work in a sector only by a secondary industry code."""
    est = _est(spark, root)
    active = S.at_snapshot(est, S.newest_snapshot(est)).where(F.col("situacao_cadastral") == R.ACTIVE)
    codes = active.select(S.cnae7(F.col("cnae_fiscal_principal")).alias("cnae7"), "cnae_fiscal_secundaria")
    return R.secondary_reach(codes, _buckets(spark, root))


def opening_survival(spark: SparkSession, root: str) -> DataFrame:
    """How many establishments of each sector and opening year are still active."""
    return R.opening_survival(matched(spark, root))


def registry_encoding_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each registry snapshot is spelt in a form that the structure figures can read."""
    return R.encoding_check(read_table(spark, root, "companies"), _est(spark, root))
