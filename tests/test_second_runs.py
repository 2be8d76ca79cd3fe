"""Running a job again: new input shows, and later sessions find what earlier ones left."""

import json
import os
from datetime import date

from pyspark.sql import functions as F

from sectorscope.operators.classify import classify_pluggable
from sectorscope.operators.registry import size_class
from sectorscope.plans import jobs, report
from sectorscope.plans.shared_report import current_report
from sectorscope.session import output_root
from sectorscope.sources.tables import read_table


def landing(spark, source, folder, **changed):
    """The tables of ``source`` with some of them replaced."""
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(folder, name)) if name[:-8] not in changed else None
    for name, rows in changed.items():
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_new_responses_change_the_news_job(spark, small, tmp_path, scratch):
    responses = read_table(spark, small, "api_responses")
    landing(spark, small, str(tmp_path), api_responses=responses.where("response_id % 2 = 0"))
    half = jobs.news_backfill_job(spark, str(tmp_path), out=scratch).collect()
    responses.write.mode("overwrite").parquet(str(tmp_path / "api_responses.parquet"))
    whole = jobs.news_backfill_job(spark, str(tmp_path), out=scratch).collect()
    assert sorted(whole) == sorted(jobs.news_backfill_job(spark, small, out=f"{scratch}/other").collect()) != sorted(half)


def test_outputs_stay_in_one_folder_across_sessions(spark):
    context = spark.sparkContext
    before = output_root(spark)
    # Spark gives the checkpoint folder of every session a new random name.
    context.setCheckpointDir(context._jsc.sc().getCheckpointDir().get().rpartition("/")[0])
    assert output_root(spark) == before


def test_size_codes_lose_any_white_space(spark):
    codes = spark.createDataFrame([("\t01",), ("\u00a003 ",), ("1",)], "porte string")
    assert [r[0] for r in codes.select(size_class("porte")).collect()] == ["ME", "EPP", "ME"]


def test_each_batch_is_classified_once(spark, scratch):
    def noting(titles):
        with open(f"{scratch}/calls", "a") as calls:
            calls.write(f"{os.getpid()} {titles[0]}\n")
        return "[]"

    batches = spark.range(40).selectExpr("'s' sector_id", "id batch_no", "array(cast(id as string)) titles").coalesce(1)
    labels = classify_pluggable(batches, noting, tasks=8)
    assert labels.count() == len(labels.collect()) == 40
    calls = open(f"{scratch}/calls").read().split("\n")[:-1]
    assert len(calls) == 40 and len({c.split()[0] for c in calls}) > 1


def test_a_landed_version_replaces_the_merged_report(spark, small, tmp_path, scratch):
    versions = read_table(spark, small, "report_versions")
    for last in (2, 8):
        folder = tmp_path / str(last)
        folder.mkdir()
        landing(spark, small, str(folder), report_versions=versions.where(F.col("version_id") <= last))
        before = current_report(spark, str(folder), scratch)
        assert sorted(before.collect()) == sorted(report.report_read(spark, str(folder)).collect())
        jobs.structure_refresh_job(spark, str(folder), out=scratch)
