"""Report versions, document round trip, merge order and the publish decision."""

import datetime as dt
import json

import pytest
from sectorscope.plans import jobs, news, registry, report
from sectorscope.sources.schemas import SCHEMAS

# Made-up report documents.
DOC = {
    "meta": {"geradoEm": "01/07/2026"},
    "setores": [
        {"id": "saude", "nome": "Saúde", "cor": "#1", "news": {"count": 1, "momentum": 1.0}, "feed": [], "estrutura": {"ativas": 5}, "teses": [1]},
        {"id": "agro", "nome": "Agro", "cor": "#2", "news": None},
        {"id": "saude", "nome": "Saúde 2", "cor": "#1"},
        {"nome": "sem id"},
        "texto",
    ],
}


def versions(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2026, 7, 1 + i), b) for i, b in enumerate(bodies)], SCHEMAS["report_versions"]
    )


def test_structure_job_fails_without_a_readable_report(spark, scratch, tmp_path):
    import shutil

    from .conftest import data_dir

    folder = tmp_path / "data"
    folder.mkdir()
    src = data_dir("sf0.001")
    for name in ["sector_config", "cnae_buckets", "establishments", "companies"]:
        shutil.copy(f"{src}/{name}.parquet", folder / f"{name}.parquet")
    versions(spark, ["{broken"]).write.parquet(str(folder / "report_versions.parquet"))
    with pytest.raises(RuntimeError, match="no readable report"):
        jobs.structure_refresh_job(spark, str(folder), out=scratch)


def test_sector_documents_hold_fresh_and_kept_blocks(spark, small, scratch):
    def plain(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return [plain(x) for x in v] if isinstance(v, (list, tuple)) else v

    got = {r["sector_id"]: r["document"] for r in jobs.sector_report_document(spark, small, out=scratch).collect()}
    blocks = {r["sector_id"]: r.asDict(True) for r in news.news_block(spark, small).collect()}
    structure = {r["sector_id"]: r.asDict(True) for r in registry.structure_block(spark, small).collect()}
    old = {r["sector_id"]: r for r in report.report_read(spark, small).collect()}
    feed = {}
    for r in sorted(news.latest_feed(spark, small).collect(), key=lambda r: r["rank"]):
        feed.setdefault(r["sector_id"], []).append([r[c] for c in ("date_txt", "source", "title", "tipo", "empresas", "valor")])
    config = spark.read.parquet(f"{small}/sector_config.parquet").collect()
    assert len(got) == len(config)
    for c in config:
        name = c["sector_id"]
        n = {k: blocks[name][k] for k in ("count", "avg90", "momentum", "trend", "eventos")}
        n["serie"] = [[s["mes"], s["n"]] for s in blocks[name]["serie"]]
        kept = {k: json.loads(old[name][k]) if name in old and old[name][k] else empty for k, empty in (("estrutura", {}), ("fonte_setorial", {}), ("teses", []))}
        s = structure.get(name)
        if s:
            kept["estrutura"] = {k: s[k] for k in ("fonte", "ativas", "aberturas12m", "baixas12m", "porte")} | {
                "capitalMedio": s["capital_medio"], "cnae": [[r[k] for k in ("code", "label", "ativas", "aberturas", "baixas")] for r in s["cnae"]]}
        expect = {"id": name, "nome": c["nome"], "cor": c["cor"], "news": n, "feed": feed.get(name, []),
                  "estrutura": kept["estrutura"], "fonteSetorial": kept["fonte_setorial"], "teses": kept["teses"]}
        assert got[name] == json.dumps(plain(expect), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
