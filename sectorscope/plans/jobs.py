"""The scheduled batch jobs: weekly news backfill, monthly registry refresh, report publishing.

Each job writes its tables into a run folder below the shared checkpoint root (see
:mod:`sectorscope.session`); the run folder is keyed by the run date and input folder, so a job
run again after new input has landed writes new versions of all its outputs.

The news and the registry job share one report, see :mod:`sectorscope.plans.shared_report`: after both have
run, in either order or at once, it holds both fresh halves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope import DEFAULT_AS_OF
from sectorscope.functions.dates import as_date
from sectorscope.functions.jsonvalue import canonical_json
from sectorscope.operators import articles as A
from sectorscope.operators import counts as C
from sectorscope.operators import labels as L
from sectorscope.operators import registry as R
from sectorscope.operators import report as P
from sectorscope.operators.leads import watchlist
from sectorscope.plans import news as N
from sectorscope.plans import registry as G
from sectorscope.plans.report import require_report
from sectorscope.plans.shared_report import (
    NEWS, STRUCTURE, current_report, keep_half, publish_report, read_document, write_report,
)
from sectorscope.session import run_folder, ship_library, use_utc
from sectorscope.sources import registry as RG
from sectorscope.sources import reports as RS
from sectorscope.sources.responses import article_payload_scan, response_rejections
from sectorscope.sources.store import commit_and_read, commit_table
from sectorscope.sources.tables import broadcast_bounded, read_table

API_ARRIVAL = ("fetched_at", "response_id", "pos")


def input_key(root: str) -> str:
    """A short name for an input folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def run_key(root: str, as_of) -> str:
    return f"{as_date(as_of).isoformat()}-{input_key(root)}"


def api_articles(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Articles of the landed API responses, cleaned, keyed and deduplicated; the earliest fetch
    (``fetched_at``, ``response_id``, position) of a story survives, so refetched slices do not
    change the result."""
    scan = article_payload_scan(read_table(spark, root, "api_responses"))
    keyed = A.with_fingerprint(A.clean_articles(scan, as_of, distinct=False), as_of)
    return A.headline_dedup(keyed, order=API_ARRIVAL)


def report_folder(spark: SparkSession, root: str, out: str | None) -> str:
    """Where the jobs of one input folder keep the report they share: in ``out``, if given."""
    return out or run_folder(spark, "report", input_key(root))


def news_backfill_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Weekly news job: landed responses to labelled articles, per-sector news figures and report.

    Writes, in the run folder: rejected responses with their reason (``quarantine``), the
    deduplicated labelled articles, monthly series, event mix and feed. Renews the news half of the
    report and its document. Returns momentum per configured sector over relevant articles.
    """
    use_utc(spark)
    folder = out or run_folder(spark, "news_backfill", run_key(root, as_of))
    commit_table(spark, response_rejections(read_table(spark, root, "api_responses")), f"{folder}/quarantine")

    labels = L.label_rows(read_table(spark, root, "classifier_replies"))
    labelled = L.label_articles(api_articles(spark, root, as_of), labels).select(
        "sector_id", "title_key", "bucket", *API_ARRIVAL, "title", "day", "source", "url",
        "relevante", "tipo", "empresas", "valor",
    )
    articles = commit_and_read(spark, labelled, f"{folder}/articles")
    relevant = articles.where(F.col("relevante"))
    config = read_table(spark, root, "sector_config")
    sectors = broadcast_bounded(config)

    commit_table(spark, C.monthly_series(relevant, sectors, as_of), f"{folder}/monthly_series")
    commit_table(spark, C.event_mix(relevant), f"{folder}/event_mix")
    feed = commit_and_read(spark, C.latest_feed(relevant, arrival=API_ARRIVAL), f"{folder}/feed")

    news = P.news_json(C.news_block(relevant, sectors, as_of)).join(P.feed_json(feed, sectors), "sector_id")
    shared = report_folder(spark, root, out)
    keep_half(spark, root, NEWS, config.select("sector_id", "nome", "cor").join(news, "sector_id"), shared)
    publish_report(spark, root, as_of, shared)
    return C.news_momentum(relevant, sectors, as_of)


def structure_refresh_job(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None, first: bool = False
) -> DataFrame:
    """Monthly registry job: newest snapshots to per-sector structure figures, merged into the report.

    Fails when no readable report exists, unless it is the ``first`` of the jobs to fill a new one. Writes the
    per-bucket flows, the structure blocks and the sectors that the report lacks, which get their figures once
    the news job adds them. Renews the registry half of the report and its document. Returns the flat structure
    figures of every bucket sector.
    """
    use_utc(spark)
    folder = out or run_folder(spark, "structure_refresh", run_key(root, as_of))
    shared = report_folder(spark, root, out)
    report = current_report(spark, root, shared)
    if not first:
        require_report(report)

    parts = G.structure_parts(spark, root, as_of)
    flows = commit_and_read(spark, parts["flows"], f"{folder}/bucket_flows")
    block = commit_and_read(
        spark,
        R.structure_block(flows, parts["totals"], parts["capital"], parts["shares"], parts["fonte"]),
        f"{folder}/structure_block",
    )
    structure = P.structure_json(block)
    commit_table(spark, P.skipped_sectors(report, structure), f"{folder}/skipped_sectors")
    keep_half(spark, root, STRUCTURE, structure, shared)
    publish_report(spark, root, as_of, shared)
    porte = F.col("porte")
    return block.select(
        "sector_id", "fonte", "ativas", "aberturas12m", "baixas12m", "capital_medio",
        porte["ME"].alias("share_me"), porte["EPP"].alias("share_epp"), porte["DEMAIS"].alias("share_demais"),
    )


def report_refresh_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Both jobs over one shared report, which may not exist yet; one row per configured sector from its document.

    The registry figures of a sector without industry buckets are those of the last landed report, and so are the
    editorial blocks of all. Running it again on the same input changes nothing.
    """
    news_backfill_job(spark, root, as_of, out)
    structure_refresh_job(spark, root, as_of, out, first=True)
    return report_figures(spark, root, report_folder(spark, root, out))


def report_figures(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The figures of every configured sector in the newest report document below ``folder``."""
    def field(block: str, name: str, kind: str, column: str | None = None):
        return F.try_variant_get(F.try_parse_json(block), f"$.{name}", kind).alias(column or name)

    figures = read_document(spark, folder).select(
        "sector_id",
        field("news", "count", "long", "count30"), field("news", "avg90", "long"), field("news", "momentum", "double"),
        field("news", "trend", "string"), field("estrutura", "fonte", "string"),
        *(field("estrutura", name, "long") for name in ("ativas", "aberturas12m", "baixas12m")),
        field("estrutura", "capitalMedio", "long", "capital_medio"),
        F.coalesce("fonte_setorial", F.lit("{}")).alias("fonte_setorial"), F.coalesce("teses", F.lit("[]")).alias("teses"),
    )
    return read_table(spark, root, "sector_config").select("sector_id").join(figures, "sector_id", "left")


def company_watchlist_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Registry companies that each sector's relevant news names, with their events, size and branches.

    Writes the ``watchlist`` table in the run folder and returns it.
    """
    use_utc(spark)
    folder = out or run_folder(spark, "company_watchlist", run_key(root, as_of))
    est = read_table(spark, root, "establishments")
    active = RG.at_snapshot(est, RG.newest_snapshot(est)).where(F.col("situacao_cadastral") == R.ACTIVE).select(
        "cnpj_basico", "cnpj_ordem", "nome_fantasia", RG.cnae7(F.col("cnae_fiscal_principal")).alias("cnae7")
    )
    branches = R.match_buckets(active, read_table(spark, root, "cnae_buckets"))
    companies = read_table(spark, root, "companies")
    newest = RG.at_snapshot(companies, RG.newest_snapshot(companies))
    return commit_and_read(spark, watchlist(N.labelled_relevant(spark, root, as_of), branches, newest), f"{folder}/watchlist")


def report_publish_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the newest readable report version only when some sector changed.

    When published, the document is written atomically (scratch file, then rename) with a record
    of the version and its publication time; when nothing changed nothing is written.
    """
    use_utc(spark)
    versions = read_table(spark, root, "report_versions")
    rows = RS.sectors_of(RS.newest_versions(versions, 2))
    decision = P.publish_decision(P.report_changes(rows.where(F.col("age") == 0), rows.where(F.col("age") == 1)))
    if decision.where(F.col("published")).isEmpty():
        return decision
    folder = out or run_folder(spark, "report_publish", run_key(root, DEFAULT_AS_OF))
    newest = RS.newest_versions(versions, 1)
    record = commit_and_read(
        spark, newest.select("version_id", "written_at", F.current_timestamp().alias("published_at")), f"{folder}/published_version"
    )
    vid = record.first()["version_id"]
    name = f"report-{vid}.json"
    meta = newest.select(F.to_json(F.try_variant_get("doc", "$.meta", "variant"))).scalar()
    RS.write_document(spark, RS.report_document(RS.sectors_of(newest.drop("age")), meta), f"{folder}/document", name)
    return decision


def sector_report_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The report as a flat table: news momentum and structure figures per configured sector.

    Writes the flat rows and the nested report document (news and feed blocks from the article
    feed, structure blocks from the registry). The news and registry halves are independent
    plans joined on ``sector_id``, so the order they are computed in cannot change the result.
    """
    from sectorscope.plans.report import sector_report_rows_frame

    use_utc(spark)
    folder = out or run_folder(spark, "sector_report", run_key(root, as_of))
    rows = commit_and_read(spark, sector_report_rows_frame(spark, root, as_of), f"{folder}/rows")
    no_old = spark.createDataFrame([], "sector_id string, estrutura string, fonte_setorial string, teses string")
    nested = fresh_report(spark, root, as_of, no_old)
    write_report(spark, commit_and_read(spark, nested, f"{folder}/nested_rows"), as_of, folder)
    return rows


def fresh_report(spark: SparkSession, root: str, as_of, old: DataFrame) -> DataFrame:
    """Report rows of every configured sector with both halves fresh and the other blocks from ``old``."""
    from sectorscope.plans.report import news_blocks, structure_json

    news, feed = news_blocks(spark, root, as_of)
    merged = P.merge_news(read_table(spark, root, "sector_config"), news, feed, old)
    structure = structure_json(spark, root, as_of).select("sector_id", "estrutura_new")
    fresh = merged.join(structure, "sector_id", "left").withColumn("estrutura", F.coalesce("estrutura_new", "estrutura"))
    return fresh.select(*P.REPORT_ROW)


def sector_report_document(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Each configured sector's part of the report as the dashboard reads it, in canonical JSON.

    News, feed and structure are fresh; a sector without industry buckets keeps its old structure block, and
    all keep their other blocks. The whole report is also written as one document.
    """
    from sectorscope.plans.report import report_meta

    use_utc(spark)
    ship_library(spark)
    folder = out or run_folder(spark, "sector_document", run_key(root, as_of))
    old = RS.report_read(read_table(spark, root, "report_versions"))
    rows = commit_and_read(spark, fresh_report(spark, root, as_of, old), f"{folder}/sector_rows")
    RS.write_document(spark, RS.report_document(rows, P.meta_json(report_meta(spark, root, as_of))), f"{folder}/document")
    return rows.select("sector_id", canonical_json(RS.sector_json(), doubles=True).alias("document"))
