"""Report and chart suites: many small results from one loaded source.

``report_suite`` runs every warehouse report over the loaded warehouse tables
(whose fact table already holds one row per transaction id) and stores each
result as a table. ``chart_refresh`` does the same for the dashboard panels
over the curated tables. The suites' returned frame lists each stored table
with its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillwise.operators import charts, reports, summaries
from tillwise.operators.cooccurrence import cross_sell_pairs
from tillwise.sources.star import Star

# Date the store-age report measures ages at when no date is given.
REPORT_AS_OF = dt.date(2025, 1, 1)


def warehouse_reports(wh: Star, as_of: dt.date = REPORT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The preview and the seventeen warehouse reports over a loaded warehouse."""
    f, p, s, c = wh.transactions, wh.products, wh.stores, wh.customers
    return {
        "sales_preview": lambda: reports.sales_preview(f),
        "table_counts": lambda: reports.table_counts(p, s, c, f),
        "total_revenue_profit": lambda: reports.total_revenue_profit(f),
        "top_products": lambda: reports.top_products(f, p),
        "regional_performance": lambda: reports.regional_performance(f, s),
        "segment_analysis": lambda: reports.segment_analysis(f, c),
        "monthly_trend": lambda: reports.monthly_trend(f),
        "top_customers": lambda: reports.top_customers(f, c),
        "payment_distribution": lambda: reports.payment_distribution(f),
        "category_performance": lambda: reports.category_performance(f, p),
        "store_ranking": lambda: reports.store_ranking(f, s),
        "product_profitability": lambda: reports.product_profitability(f, p),
        "daily_pattern": lambda: reports.daily_pattern(f),
        "segment_lifetime_value": lambda: reports.segment_lifetime_value(f, c),
        "category_turnover": lambda: reports.category_turnover(f, p),
        "yearly_performance": lambda: reports.yearly_performance(f),
        "store_age_performance": lambda: reports.store_age_performance(f, s, as_of),
        "cross_sell_pairs": lambda: cross_sell_pairs(f, p),
    }


def chart_panels(curated: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Every chart aggregate over the curated tables."""
    f = curated["transactions_cleaned"]
    p = curated["products_cleaned"]
    s = curated["stores_cleaned"]
    c = curated["customers_cleaned"]
    return {
        "monthly_series": lambda: charts.monthly_series(f),
        "quarterly_series": lambda: charts.quarterly_series(f),
        "weekday_revenue": lambda: charts.weekday_revenue(f),
        "season_revenue": lambda: charts.season_revenue(f),
        "category_summary": lambda: summaries.category_summary(f, p),
        "category_margin": lambda: charts.category_margin(f, p),
        "top_product_names": lambda: charts.top_product_names(f, p),
        "price_vs_profit": lambda: charts.price_vs_profit(f, p),
        "region_summary": lambda: summaries.region_summary(f, s),
        "top_stores": lambda: charts.top_stores(f, s),
        "region_share": lambda: charts.region_share(f, s),
        "region_category_matrix": lambda: charts.region_category_matrix(f, p, s),
        "segment_summary": lambda: summaries.segment_summary(f, c),
        "segment_share": lambda: charts.segment_share(f, c),
        "size_distribution": lambda: charts.size_distribution(f),
        "ltv_histogram": lambda: charts.ltv_histogram(f, c),
        "discount_distribution": lambda: charts.discount_distribution(f),
        "discount_impact": lambda: charts.discount_impact(f),
        "payment_revenue": lambda: charts.payment_revenue(f),
        "margin_histogram": lambda: charts.margin_histogram(f),
    }


def store_results(spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out_dir: str) -> DataFrame:
    """Write each result to a new table ``out_dir/<name>``; returns table_name, record_count.

    Row counts are observed while each table is written, so no table is read back.
    """
    counts = []
    for name, build in results.items():
        obs = Observation(f"stored_{name}")
        build().observe(obs, F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        counts.append((name, int(obs.get.get("rows", 0))))
    return spark.createDataFrame(counts, "table_name string, record_count bigint")
