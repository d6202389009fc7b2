"""Jobs whose output no SQL states exactly: approximate quantiles and the suites."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import data_folder
from tillwise.operators.cleaning import cleaned_facts
from tillwise.operators.features import margin_pct_expr
from tillwise.plans import jobs
from tillwise.sources.star import read_star

FOLDER = "odd"


def _rank_ok(values: np.ndarray, q: float, p: float, tol: float) -> bool:
    """``q`` is a value of ``values`` at a rank within ``tol * n`` of ``p * (n - 1)``."""
    values = np.sort(values)
    n = len(values)
    lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
    target = p * (n - 1)
    return hi >= lo and (lo - tol * n) <= target <= (hi + tol * n)


def test_approximate_summary_quartiles_are_close_in_rank(spark):
    folder = data_folder(FOLDER)
    approx = {r.column_name: r for r in jobs.describe_sales_approx(spark, folder).collect()}
    exact = {r.column_name: r for r in jobs.describe_sales(spark, folder).collect()}
    facts = cleaned_facts(read_star(spark, folder).transactions).withColumn("profit_margin_pct", margin_pct_expr())
    for col, row in approx.items():
        values = np.array([float(r[0]) for r in facts.select(col).dropna().collect()])
        assert row["count"] == exact[col]["count"] and row["min"] == exact[col]["min"] and row["max"] == exact[col]["max"]
        assert row["mean"] == pytest.approx(exact[col]["mean"], rel=1e-9)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, row[name], p, 0.001), (col, name)


def test_approximate_outliers_agree_with_their_fences(spark):
    folder = data_folder(FOLDER)
    rows = jobs.iqr_outliers_approx(spark, folder)
    first = rows.first()
    facts = cleaned_facts(read_star(spark, folder).transactions)
    v = F.col("total_amount").cast("double")
    expected = facts.filter((v < first.lower_fence) | (v > first.upper_fence)).count()
    assert rows.count() == expected == first.outlier_count


@pytest.mark.parametrize("suite, picks", [
    ("report_suite", ["category_performance", "store_ranking", "cross_sell_pairs", "segment_analysis"]),
    ("chart_refresh", ["monthly_series", "ltv_histogram", "discount_impact", "region_category_matrix"]),
])
def test_suites_store_the_same_results_as_the_jobs(spark, suite, picks):
    folder = data_folder("sf0.001")
    summary = getattr(jobs, suite)(spark, folder)
    counts = {r.table_name: r.record_count for r in summary.collect()}
    root = jobs.REPORTED[suite]["folder"]
    sub = "reports" if suite == "report_suite" else "charts"
    for name in picks:
        stored = spark.read.parquet(f"{root}/{sub}/{name}").toPandas()
        direct = getattr(jobs, name)(spark, folder).toPandas()
        assert counts[name] == len(direct)
        ok, msg = same_rows(stored, direct)
        assert ok, (name, msg)
