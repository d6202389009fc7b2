"""Shape of the physical plans: pruned scans, broadcasts, no Python rows, no cartesian products."""

from __future__ import annotations

import pytest

from tests.compare import same_rows
from tests.conftest import data_folder
from tillwise.plans import jobs

FOLDER = "sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["category_performance", "segment_analysis", "store_ranking", "rfm_metrics", "cohort_counts", "master_dataset", "monthly_trend"],
)
def test_no_python_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_folder(FOLDER)))
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.category_performance(spark, data_folder(FOLDER)))
    assert "source_file" not in plan and "ingested_at" not in plan
    assert "BroadcastHashJoin" in plan


def test_customers_are_not_broadcast(spark):
    df = jobs.segment_analysis(spark, data_folder(FOLDER))
    df.collect()
    plan = _plan(df)
    assert "customer_segment" in plan
    assert "BroadcastExchange" not in plan.split("customer_segment")[0][-200:]


@pytest.mark.parametrize("name", ["category_performance", "rfm_scores", "cross_sell_pairs", "describe_sales"])
def test_results_do_not_depend_on_partitioning(spark, name):
    job = getattr(jobs, name)
    folder = data_folder(FOLDER)
    before = job(spark, folder).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = job(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ok, msg = same_rows(before, after)
    assert ok, msg
