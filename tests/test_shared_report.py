"""The report that the news job and the registry job fill together."""

import json

from pyspark.sql import functions as F

from sectorscope.plans import jobs
from sectorscope.sources.tables import read_table

from .test_second_runs import landing


def compact(rows):
    """Rows by sector, with the editorial blocks as values."""
    return {r.sector_id: (*r[1:-2], json.loads(r.fonte_setorial), json.loads(r.teses)) for r in rows.collect()}


def expected(spark, root, out):
    """The same figures from the two jobs' own results and the landed report, joined in plain Python."""
    news = {r.sector_id: tuple(r)[1:] for r in jobs.news_backfill_job(spark, root, out=out).collect()}
    structure = {r.sector_id: (r.fonte, r.ativas, r.aberturas12m, r.baixas12m, r.capital_medio) for r in jobs.structure_refresh_job(spark, root, out=out, first=True).collect()}
    bodies = []
    for r in read_table(spark, root, "report_versions").orderBy("version_id").collect():
        try:
            bodies.append(json.loads(r.body))
        except ValueError:
            continue
    old = {s["id"]: s for s in bodies[-1]["setores"]} if bodies else {}
    rows = {}
    for name, figures in news.items():
        was = old.get(name, {})
        kept = tuple((was.get("estrutura") or {}).get(k) for k in ("fonte", "ativas", "aberturas12m", "baixas12m", "capitalMedio"))
        rows[name] = (*figures, *structure.get(name, kept), was.get("fonteSetorial", {}), was.get("teses", []))
    return rows


def test_any_order_fills_sectors_that_the_old_report_lacks(spark, small, tmp_path, scratch):
    versions = read_table(spark, small, "report_versions")
    for last in (2, 0):
        folder = tmp_path / str(last)
        folder.mkdir()
        root = str(folder)
        landing(spark, small, root, report_versions=versions.where(F.col("version_id") <= last))
        same = expected(spark, root, f"{scratch}/{last}/expected")
        assert any(row[4] for row in same.values())
        out = f"{scratch}/{last}/structure_first"
        jobs.structure_refresh_job(spark, root, out=out, first=True)
        jobs.news_backfill_job(spark, root, out=out)
        assert compact(jobs.report_figures(spark, root, out)) == same
        # The same folder again: nothing changes on the same input.
        assert compact(jobs.report_refresh_job(spark, root, out=out)) == same


def test_jobs_that_overlap_lose_nothing(spark, small, scratch, monkeypatch):
    from sectorscope.plans import shared_report

    write, jobs_run = shared_report.write_report, []

    def with_the_other_job_meanwhile(spark, rows, as_of, folder):
        """The registry job runs after this report was put together and before it is written."""
        found = spark.createDataFrame(rows.collect(), rows.schema)
        if not jobs_run:
            jobs_run.append("structure")
            jobs.structure_refresh_job(spark, small, out=scratch)
        return write(spark, found, as_of, folder)

    monkeypatch.setattr(shared_report, "write_report", with_the_other_job_meanwhile)
    jobs.news_backfill_job(spark, small, out=scratch)
    assert compact(jobs.report_figures(spark, small, scratch)) == expected(spark, small, f"{scratch}/expected")
