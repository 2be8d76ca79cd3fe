"""Physical plans: filters reach the scan, no nested-loop joins, no Python outside the classifier."""

from sectorscope.plans import news, registry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(registry.latest_establishments(spark, small))
    assert "PushedFilters: [IsNotNull(data), EqualTo(data," in plan


def test_bucket_matching_is_an_equi_join(spark, small):
    plan = _plan(registry.industry_bucket(spark, small))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_news_and_registry_plans_stay_in_the_jvm(spark, small):
    for df in (news.news_momentum(spark, small), news.latest_feed(spark, small), registry.structure_block(spark, small)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedup_combines_before_the_shuffle(spark, small):
    plan = _plan(news.headline_dedup(spark, small))
    assert "partial_min" in plan
