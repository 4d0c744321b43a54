"""Plan checks: no row-at-a-time Python, bounded unpartitioned windows, pruned scans."""

import re

import pytest

from shoplens.plans import behaviour, browse, ordering, search, trending

JOBS = {
    "funnel": behaviour.funnel, "kpi_summary": behaviour.kpi_summary,
    "product_kpis": behaviour.product_kpis, "keyword_kpis": behaviour.keyword_kpis,
    "daily_funnel": behaviour.daily_funnel, "ingest": behaviour.ingest_behavior_events,
    "window_scores": trending.window_scores, "top_products": trending.top_products,
    "leaderboards": trending.leaderboards, "trending": trending.trending_by_category,
    "product_page": browse.product_page, "category_page": browse.category_page,
    "keyword_page": browse.keyword_page, "review_page": browse.review_page,
    "attach_review_images": browse.attach_review_images,
    "search_page": search.search_page, "score_matches": search.score_matches,
    "open_payments": ordering.open_payments,
    "check_confirmations": ordering.check_confirmations,
}
BOUNDED = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit", "HashAggregate(keys=[]")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _indent(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def unbounded_global_windows(plan: str) -> list[str]:
    """Windows without a partition whose input is not cut to a few rows first."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        partitioned = re.search(r"\], \[[^\]]*\], \[", line) is not None
        if partitioned:
            continue
        depth = _indent(line)
        subtree = []
        for below in lines[i + 1:]:
            if _indent(below) <= depth:
                break
            subtree.append(below)
        if not any(b in s for s in subtree for b in BOUNDED):
            bad.append(line.strip()[:120])
    return bad


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_stay_in_the_jvm_and_bound_global_windows(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "BatchEvalPython" not in plan
    assert unbounded_global_windows(plan) == []


def test_period_filter_reaches_the_day_partitions(spark, odd, tmp_path):
    from shoplens.operators import analytics
    table = str(tmp_path / "events")
    behaviour.store_behavior_events(spark, odd, table)
    plan = _plan(analytics.kpi_summary(behaviour.read_stored(spark, table)))
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(occurred_at), GreaterThanOrEqual(occurred_at" in plan


def test_page_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(browse.title_contains_products(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,title:string>" in scan


def test_the_window_check_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unbounded_global_windows(_plan(df)) != []
    bounded = spark.range(100).orderBy("id").limit(5) \
        .withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unbounded_global_windows(_plan(bounded)) == []
