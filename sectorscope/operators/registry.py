"""Registry operators: industry buckets, establishment flows, size mix and mean capital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.dates import MONTHS_PT, as_date, month_abbrev
from sectorscope.functions.rounding import half_even_ratio
from sectorscope.functions.text import unicode_trim
from sectorscope.sources.registry import cnae7 as to_cnae7, parse_capital
from sectorscope.sources.tables import broadcast_bounded

ACTIVE, CLOSED = "2", "8"

# Size codes as written in the registry (with or without the leading zero, or spelled out),
# lower-cased and trimmed, mapped to the three classes shown on the dashboard.
SIZE_CLASSES = {
    "1": "ME", "01": "ME", "micro empresa": "ME",
    "3": "EPP", "03": "EPP", "empresa de pequeno porte": "EPP",
    "5": "DEMAIS", "05": "DEMAIS", "demais": "DEMAIS",
}


def prefix_lookup(buckets: DataFrame) -> DataFrame:
    """For every bucket prefix P of a sector: the bucket that wins for a code whose longest
    matching prefix is P (lowest priority among the sector's prefixes that start P), and the
    sector's longer prefixes that extend P (if one of them also matches, it is the longer match).

    Built on the small bucket table only.
    """
    b = buckets.select("sector_id", "priority", "prefix", "label", "code").dropDuplicates()
    p = b.select("sector_id", F.col("prefix").alias("p")).distinct()
    cand = p.join(b, "sector_id").where(F.col("p").startswith(F.col("prefix")))
    winner = cand.groupBy("sector_id", "p").agg(
        F.min(F.struct("priority", "prefix", "label", "code")).alias("w")
    )
    longer = (
        p.alias("x")
        .join(p.alias("y"), "sector_id")
        .where(F.col("y.p").startswith(F.col("x.p")) & (F.col("y.p") != F.col("x.p")))
        .groupBy("sector_id", F.col("x.p").alias("p"))
        .agg(F.collect_set(F.col("y.p")).alias("longer"))
    )
    return (
        winner.join(longer, ["sector_id", "p"], "left")
        .select(
            "sector_id", "p", "w.priority", "w.prefix", "w.label", "w.code",
            F.coalesce("longer", F.array().cast("array<string>")).alias("longer"),
        )
    )


def match_buckets(est: DataFrame, buckets: DataFrame) -> DataFrame:
    """One row per establishment row and sector whose bucket prefixes its ``cnae7`` starts with,
    carrying the winning bucket.

    Each code is expanded into its (at most seven) prefixes and equi-joined to the broadcast
    prefix table, so no row is compared with every bucket; repeated rows stay repeated.
    """
    lookup = broadcast_bounded(prefix_lookup(buckets))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.least(F.length("cnae7"), F.lit(7))), lambda n: F.substring("cnae7", 1, n)
    )
    exploded = est.where(F.length("cnae7") > 0).withColumn("_p", F.explode(prefixes))
    joined = exploded.join(lookup, exploded["_p"] == lookup["p"])
    longest = ~F.exists("longer", lambda q: F.col("cnae7").startswith(q))
    return joined.where(longest).drop("_p", "p", "longer")


def registry_grain(matched: DataFrame, as_of) -> DataFrame:
    """Matched establishment rows counted per sector, bucket and company root: active, opened and
    closed (12 months before ``as_of``) branches.

    Every registry figure (bucket flows, sector totals, branches per company for the size and
    capital join) is a sum over this one aggregate, so a query that needs several of them scans
    and shuffles the establishments once and Spark reuses that exchange for each branch.
    """
    return matched.groupBy("sector_id", "code", "label", "cnpj_basico").agg(*flow_counts(as_of))


def flow_counts(as_of) -> list[Column]:
    """Active, opened and closed establishments, the latter two in the 12 months before ``as_of``."""
    cutoff = F.add_months(F.lit(as_date(as_of)), -12)
    sit = F.col("situacao_cadastral")
    return [
        F.count_if(sit == ACTIVE).alias("ativas"),
        F.count_if(F.col("data_inicio_atividade") >= cutoff).alias("aberturas"),
        F.count_if((sit == CLOSED) & (F.col("data_situacao_cadastral") >= cutoff)).alias("baixas"),
    ]


def flows_from_grain(grain: DataFrame) -> DataFrame:
    """Flows per sector bucket, summed from the company grain."""
    return ranked_flows(grain.groupBy("sector_id", "code", "label").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("ativas", "aberturas", "baixas")]
    ))


def ranked_flows(flows: DataFrame) -> DataFrame:
    w = Window.partitionBy("sector_id").orderBy(F.col("ativas").desc(), F.col("code").asc())
    return flows.withColumn("rank", F.row_number().over(w).cast("int"))


def industry_flows(matched: DataFrame, as_of) -> DataFrame:
    """Per sector bucket: active, opened and closed establishments in the 12 months before as_of.

    Counted straight from the matches: only one row per bucket and task is shuffled.
    """
    return ranked_flows(matched.groupBy("sector_id", "code", "label").agg(*flow_counts(as_of)))


def sector_totals(flows: DataFrame, buckets: DataFrame) -> DataFrame:
    sums = flows.groupBy("sector_id").agg(
        F.sum("ativas").alias("ativas"), F.sum("aberturas").alias("aberturas12m"), F.sum("baixas").alias("baixas12m")
    )
    out = buckets.select("sector_id").distinct().join(sums, "sector_id", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("ativas", "aberturas12m", "baixas12m")]
    return out.select("sector_id", *cols).withColumn("net12m", F.col("aberturas12m") - F.col("baixas12m"))


def size_class(porte) -> F.Column:
    key = F.lower(unicode_trim(porte if not isinstance(porte, str) else F.col(porte)))
    mapping = F.create_map(*[F.lit(x) for kv in SIZE_CLASSES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), F.lit("DEMAIS"))


def company_terms(companies: DataFrame) -> DataFrame:
    """Newest-snapshot companies with parsed capital and the raw size code lower-cased."""
    return companies.select(
        "cnpj_basico", parse_capital(F.col("capital_social")).alias("capital"), F.lower("porte").alias("porte")
    )


def establishment_company_join(est: DataFrame, companies: DataFrame) -> DataFrame:
    """Row-level inner join of newest establishments to newest companies (many to one)."""
    return est.join(company_terms(companies), "cnpj_basico").select(
        "cnpj_basico", "cnpj_ordem", "cnae7", "situacao_cadastral", "capital", "porte"
    )


def active_branches(grain: DataFrame) -> DataFrame:
    """Active establishment rows per sector and company root (from :func:`registry_grain`).

    Collapsing branches before the company join means a company with thousands of branches is
    one join row, so the join key is no longer skewed and far fewer rows are shuffled.
    """
    return (
        grain.where(F.col("ativas") > 0)
        .groupBy("sector_id", "cnpj_basico")
        .agg(F.sum("ativas").alias("branches"))
    )


def size_capital_sums(grain: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and raw size code: branch count ``n``, capital sum and count of non-null capital."""
    joined = active_branches(grain).join(company_terms(companies), "cnpj_basico")
    b = F.col("branches")
    return joined.groupBy("sector_id", "porte").agg(
        F.sum(b).cast("long").alias("n"),
        F.sum(F.col("capital") * b).alias("cap_sum"),
        F.sum(F.when(F.col("capital").isNotNull(), b)).cast("long").alias("cap_n"),
    )


def size_capital_groups(sums: DataFrame) -> DataFrame:
    return sums.select(
        "sector_id", "porte", "n", (F.col("cap_sum") / F.col("cap_n")).cast("double").alias("cap_mean")
    )


def mean_capital(sums: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count-weighted mean of the per-size-code means, rounded half to even; 0 when empty."""
    mean = (F.col("cap_sum") / F.col("cap_n")).cast("decimal(38,6)")
    per = sums.where(F.col("cap_n") > 0).groupBy("sector_id").agg(
        (F.sum(mean * F.col("n")) / F.sum("n")).alias("m")
    )
    return (
        buckets.select("sector_id").distinct()
        .join(per, "sector_id", "left")
        .select("sector_id", F.coalesce(F.bround("m", 0).cast("long"), F.lit(0).cast("long")).alias("capital_medio"))
    )


def size_distribution(sums: DataFrame, buckets: DataFrame) -> DataFrame:
    cls = size_class(F.col("porte"))
    per = sums.groupBy("sector_id").agg(
        *[F.sum(F.when(cls == c, F.col("n")).otherwise(0)).alias(c.lower()) for c in ("ME", "EPP", "DEMAIS")]
    )
    out = buckets.select("sector_id").distinct().join(per, "sector_id", "left").select(
        "sector_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("me", "epp", "demais")]
    )
    total = F.col("me") + F.col("epp") + F.col("demais")
    den = F.when(total > 0, total).otherwise(F.lit(1))
    return out.select(
        "sector_id", total.alias("total"),
        *[half_even_ratio(F.col(c), den).alias(f"share_{c}") for c in ("me", "epp", "demais")],
    )


def provenance_label(snapshot) -> str:
    """Source label of a snapshot date (a scalar already known to the job)."""
    return "RFB/CNPJ · " + (f"{MONTHS_PT[snapshot.month - 1]}/{snapshot.year}" if snapshot else "n.d.")


def snapshot_provenance(est: DataFrame) -> DataFrame:
    snap = est.agg(F.max("data").alias("snapshot"))
    label = F.concat(month_abbrev(F.col("snapshot")), F.lit("/"), F.date_format("snapshot", "yyyy"))
    return snap.select(
        "snapshot", F.concat(F.lit("RFB/CNPJ · "), F.coalesce(label, F.lit("n.d."))).alias("fonte")
    )


def structure_block(
    flows: DataFrame, totals: DataFrame, capital: DataFrame, shares: DataFrame, fonte: str
) -> DataFrame:
    """The report's structure block per bucket sector, labelled with the snapshot source."""
    cnae = flows.groupBy("sector_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "code", "label", "ativas", "aberturas", "baixas"))),
            lambda r: F.struct(
                r["code"].alias("code"), r["label"].alias("label"), r["ativas"].alias("ativas"),
                r["aberturas"].alias("aberturas"), r["baixas"].alias("baixas"),
            ),
        ).alias("cnae")
    )
    porte = F.map_from_arrays(
        F.array(F.lit("DEMAIS"), F.lit("EPP"), F.lit("ME")),
        F.array(F.col("share_demais"), F.col("share_epp"), F.col("share_me")),
    )
    empty = F.array().cast("array<struct<code:string,label:string,ativas:bigint,aberturas:bigint,baixas:bigint>>")
    return (
        totals.join(capital, "sector_id", "left")
        .join(shares, "sector_id", "left")
        .join(cnae, "sector_id", "left")
        .select(
            "sector_id", F.lit(fonte).alias("fonte"), "ativas", "aberturas12m", "baixas12m", "capital_medio",
            porte.alias("porte"), F.coalesce("cnae", empty).alias("cnae"),
        )
    )


def orphan_establishments(grain: DataFrame, companies: DataFrame, totals: DataFrame) -> DataFrame:
    keys = companies.select("cnpj_basico")
    matched_n = active_branches(grain).join(keys, "cnpj_basico", "left_semi").groupBy("sector_id").agg(
        F.sum("branches").cast("long").alias("matched")
    )
    return (
        totals.select("sector_id", "ativas")
        .join(matched_n, "sector_id", "left")
        .select("sector_id", "ativas", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))
        .withColumn("orphans", F.col("ativas") - F.col("matched"))
    )


def status_transitions(est: DataFrame, old, new) -> DataFrame:
    """How statuses moved between two snapshots, in one pass and one shuffle of both snapshots."""
    sit = F.coalesce(F.col("situacao_cadastral"), F.lit("null"))
    per_key = (
        est.where(F.col("data").isin(old, new))
        .groupBy("cnpj_basico", "cnpj_ordem")
        .agg(
            F.min(F.when(F.col("data") == F.lit(old), sit)).alias("o"),
            F.min(F.when(F.col("data") == F.lit(new), sit)).alias("n"),
        )
    )
    return per_key.groupBy(
        F.coalesce("o", F.lit("absent")).alias("old_status"), F.coalesce("n", F.lit("absent")).alias("new_status")
    ).agg(F.count(F.lit(1)).alias("n"))


def company_reach(matched: DataFrame, buckets: DataFrame, rsd: float = 0.01) -> DataFrame:
    # Reads the row-level matches on purpose: an exact per-company grain would already be the
    # exact distinct count this estimate exists to avoid.
    """Approximate distinct companies behind active establishments (HyperLogLog++, mergeable)."""
    est = (
        matched.where(F.col("situacao_cadastral") == ACTIVE)
        .groupBy("sector_id")
        .agg(F.approx_count_distinct("cnpj_basico", rsd).alias("c"))
    )
    return buckets.select("sector_id").distinct().join(est, "sector_id", "left").select(
        "sector_id", F.coalesce("c", F.lit(0)).cast("double").alias("companies_est")
    )


def capital_quantiles(grain: DataFrame, companies: DataFrame, buckets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of capital over active branches (one value per branch).

    Branches are joined as per-company counts and expanded back after the join, so the sketch
    sees every branch while the join itself stays unskewed.
    """
    joined = active_branches(grain).join(company_terms(companies), "cnpj_basico").where(
        F.col("capital").isNotNull()
    )
    values = joined.select("sector_id", F.explode(F.array_repeat(F.col("capital").cast("double"), F.col("branches").cast("int"))).alias("v"))
    q = values.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q")
    )
    return buckets.select("sector_id").distinct().join(q, "sector_id", "left").select(
        "sector_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
    )


def state_mix(matched: DataFrame) -> DataFrame:
    """Active establishments per sector and state, with the state's share and rank in the sector."""
    counts = matched.where(F.col("situacao_cadastral") == ACTIVE).groupBy("sector_id", "uf").agg(F.count("*").alias("ativas"))
    sector = Window.partitionBy("sector_id")
    rank = F.row_number().over(sector.orderBy(F.col("ativas").desc(), "uf")).cast("int")
    return counts.select("sector_id", "uf", "ativas", (F.col("ativas") / F.sum("ativas").over(sector)).alias("share"), rank.alias("rank"))


def sectors_of_code(cnae7: Column, prefixes: Column) -> Column:
    """The sectors with a bucket prefix that the industry code starts with; ``prefixes`` maps each to its sectors."""
    starts = F.transform(F.sequence(F.lit(1), F.lit(7)), lambda n: F.substring(cnae7, 1, n))
    return F.flatten(F.filter(F.transform(starts, lambda p: F.try_element_at(prefixes, p)), lambda s: s.isNotNull()))


def secondary_reach(active: DataFrame, buckets: DataFrame) -> DataFrame:
    """Active establishments in each sector by their main industry code, and by a secondary one only.

    ``active`` has ``cnae7`` and ``cnae_fiscal_secundaria``, a comma list. Each row looks all its codes up in the small
    table of prefixes and counts once for a sector, so rows need no identity and only sums are shuffled.
    """
    by_prefix = buckets.groupBy("prefix").agg(F.collect_set("sector_id").alias("sectors"))
    prefixes = by_prefix.agg(F.map_from_entries(F.collect_list(F.struct("prefix", "sectors")))).scalar()
    codes = F.filter(F.transform(F.split("cnae_fiscal_secundaria", ","), unicode_trim), lambda c: c != "")
    none = F.array().cast("array<string>")
    placed = active.select("cnae7", codes.alias("codes"), prefixes.alias("prefixes")).select(
        F.array_distinct(F.coalesce(sectors_of_code(F.col("cnae7"), F.col("prefixes")), none)).alias("main"),
        F.coalesce(F.flatten(F.transform("codes", lambda c: sectors_of_code(to_cnae7(c), F.col("prefixes")))), none).alias("other"),
    )
    reached = placed.select(F.explode(F.concat(
        F.transform("main", lambda s: F.struct(s.alias("sector_id"), F.lit(1).alias("main"))),
        F.transform(F.array_except("other", "main"), lambda s: F.struct(s.alias("sector_id"), F.lit(0).alias("main"))),
    )).alias("r")).select("r.*")
    counts = reached.groupBy("sector_id").agg(F.sum("main").alias("main"), F.sum(1 - F.col("main")).alias("secondary_only"))
    both = F.col("main") + F.col("secondary_only")
    return buckets.select("sector_id").distinct().join(counts, "sector_id", "left").select(
        "sector_id", F.coalesce("main", F.lit(0)).alias("main"), F.coalesce("secondary_only", F.lit(0)).alias("secondary_only")
    ).withColumn("share", F.when(both > 0, F.col("secondary_only") / both).otherwise(0.0))


def opening_survival(matched: DataFrame) -> DataFrame:
    """Establishments per sector and opening year, and how many of them are active and closed today."""
    status = F.col("situacao_cadastral")
    return matched.where(F.col("data_inicio_atividade").isNotNull()).groupBy(
        "sector_id", F.year("data_inicio_atividade").alias("year")
    ).agg(
        F.count("*").alias("opened"), F.count_if(status == ACTIVE).alias("active"), F.count_if(status == CLOSED).alias("closed")
    ).withColumn("survival", F.col("active") / F.col("opened"))


def encoding_check(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """How each snapshot spells the fields that the structure figures depend on.

    Per snapshot and field: rows, missing values, values that can't be read and the most frequent of those. Readable
    values are not told apart, so the first aggregation keeps one row for each bad spelling.
    """
    size, capital, status, code = (F.col(c) for c in ("porte", "capital_social", "situacao_cadastral", "cnae_fiscal_principal"))

    def profile(rows: DataFrame, readable: dict[str, Column]) -> DataFrame:
        def value(name: str) -> Column:
            missing = F.coalesce(unicode_trim(F.col(name)) == "", F.lit(True))
            bad = ~missing & ~F.coalesce(readable[name], F.lit(False))
            return F.struct(F.lit(name).alias("field"), missing.alias("missing"), F.when(bad, F.col(name)).alias("bad"))

        values = rows.select("data", F.explode(F.array(*map(value, readable))).alias("v")).select("data", "v.*")
        spelt = values.groupBy("data", "field", "missing", "bad").agg(F.count("*").alias("n"))
        top = F.min(F.when(F.col("bad").isNotNull(), F.struct((-F.col("n")).alias("often"), "bad")))
        return spelt.groupBy("data", "field").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(F.col("bad").isNotNull(), F.col("n")).otherwise(0)).alias("unreadable"), top["bad"].alias("top_unreadable"),
        )

    return profile(companies, {
        "porte": F.lower(unicode_trim(size)).isin(*SIZE_CLASSES), "capital_social": parse_capital(capital).isNotNull(),
    }).union(profile(establishments, {
        "situacao_cadastral": status.isin("1", "2", "3", "4", "8"), "cnae_fiscal_principal": code.rlike("\\A[0-9]{1,7}\\z"),
    }))
