"""The incremental refresh equals the batch figures, across restarts and replays."""

import os

from pyspark.sql import functions as F

from sectorscope.operators import articles as A
from sectorscope.sources.tables import read_table
from sectorscope.streaming.headlines import headlines, refresh_headlines


DAY = "2026-07-20"


def _split(spark, root, folder, parts):
    """Write the article table as ``parts`` files in arrival order (a landing folder)."""
    arts = read_table(spark, root, "news_articles")
    bounds = arts.agg(F.min("article_id"), F.max("article_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = arts.where((F.col("article_id") >= lo + i * step) & (F.col("article_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def test_headline_state_recognises_late_copies_after_a_restart(spark, odd, scratch, tmp_path):
    landing = str(tmp_path / "landing")
    _split(spark, odd, landing, 4)
    files = sorted(os.listdir(landing))
    articles = read_table(spark, odd, "news_articles")
    # The feed ends with copies of the stories of the last 40 days, made for this test. None of them may appear again.
    last = articles.agg(F.max("ingested_at")).first()[0]
    late = articles.where(F.col("ingested_at") > F.lit(last) - F.expr("interval 40 days")).withColumns(
        {"article_id": F.col("article_id") + 10_000_000, "ingested_at": F.lit(last)}
    )
    refresh_headlines(spark, os.path.join(landing, "{" + ",".join(files[:2]) + "}", "*.parquet"), scratch, 1)
    late.coalesce(1).write.parquet(os.path.join(landing, "part99"))
    for _ in range(2):
        refresh_headlines(spark, os.path.join(landing, "*", "*.parquet"), scratch, 1)
    for day in (DAY, "2026-07-27"):
        everything = A.with_fingerprint(A.clean_articles(articles.union(late), day), day)
        groups = {tuple(r)[:3]: r[3] for r in everything.groupBy("sector_id", "title_key", "bucket").agg(F.collect_set("article_id")).collect()}
        got = headlines(spark, scratch, day).collect()
        assert len(got) == len(groups) and all(r.article_id in groups[tuple(r)[:3]] for r in got)
    assert spark.read.parquet(f"{scratch}/headlines").where("article_id >= 10000000").isEmpty()
