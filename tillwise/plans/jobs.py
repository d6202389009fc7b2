"""One job per report or table, each taking a session and the folder of raw tables.

A job reads products, stores, customers and pos_transactions from ``folder``
with their declared schemas, derives the rows it needs (warehouse fact rows
or cleaned fact rows) and returns the result as a lazy DataFrame. Jobs that
store tables write below :func:`tillwise.sources.workspace.run_folder` and
return a summary of what they wrote.

Figures a job reports besides its rows (rows removed, mismatches, rows
inserted) are kept in :data:`REPORTED` under the job's name once the rows
have been computed.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import arrivals, charts, customers, enrich, features, forecast, growth, quality, reports, summaries
from tillwise.operators import cleaning
from tillwise.operators.basket_rules import basket_rules as _basket_rules
from tillwise.operators.clusters import customer_clusters as _customer_clusters
from tillwise.operators.cleaning import cleaned_facts, fill_discounts, first_arrival, parse_dates, warehouse_facts
from tillwise.operators.cooccurrence import cross_sell_pairs as _cross_sell_pairs
from tillwise.operators.labels import LABEL_COLUMNS, label_spellings, with_labels
from tillwise.operators.profit_bridge import profit_bridge as _profit_bridge
from tillwise.operators.recommendations import product_recommendations as _product_recommendations
from tillwise.operators.repeat_purchases import repeat_purchase_odds as _repeat_purchase_odds
from tillwise.operators.returns import match_returns as _match_returns
from tillwise.plans.curate import curate_tables as _curate_tables, read_curated
from tillwise.plans.suites import REPORT_AS_OF, chart_panels, store_results, warehouse_reports
from tillwise.plans.validated_load import load_validated
from tillwise.sources.csv_export import export_star_csv as _export_star_csv
from tillwise.sources.schemas import FACT_COLUMNS
from tillwise.sources.star import Star, read_star
from tillwise.sources.warehouse import (
    ARRIVAL_COLUMN,
    append_if_absent as _append_if_absent,
    conform_to_warehouse,
    load_warehouse as _load_warehouse,
    read_stored,
    read_warehouse,
)
from tillwise.sources.workspace import checkpointed, run_folder

log = logging.getLogger(__name__)

# Figures reported by jobs next to their rows, by job name.
REPORTED: dict[str, Any] = {}

# Cut-off of the incremental merge job: rows that arrived earlier are stored first.
MERGE_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# First day of the store traffic forecast; what was sold earlier is its history.
FORECAST_AS_OF = dt.date(2024, 12, 1)

# Day from which on customers are expected to return; what was sold earlier is known.
RETURN_AS_OF = dt.date(2024, 10, 1)

# Customers repeat only as verbatim copies, and sale lines sharing an arrival
# number are verbatim re-deliveries, so these columns identify whole rows.
ROW_IDENTITY = {"customers": ["customer_id"], "pos_transactions": ["ingest_seq"]}


def _star(spark: SparkSession, folder: str) -> Star:
    return read_star(spark, folder)


def _facts(spark: SparkSession, folder: str) -> tuple[Star, DataFrame]:
    star = _star(spark, folder)
    return star, warehouse_facts(star.transactions)


def _clean(spark: SparkSession, folder: str) -> tuple[Star, DataFrame]:
    star = _star(spark, folder)
    return star, cleaned_facts(star.transactions)


# ---------------------------------------------------------------------------
# Loads, sinks and suites


def load_warehouse(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Insert-if-absent load of the four tables; control totals.

    With ``warehouse_dir`` the load continues what that folder holds, by default it starts a fresh warehouse.
    """
    wh_dir = warehouse_dir or run_folder(spark, "warehouse")
    totals, inserted = _load_warehouse(spark, _star(spark, folder), wh_dir)
    REPORTED["load_warehouse"] = {"warehouse": wh_dir, "inserted": dict(inserted)}
    log.info("warehouse loaded into %s: %s", wh_dir, inserted)
    return totals


def curate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five curated tables; one row per table with its row count."""
    out_dir = run_folder(spark, "curated")
    REPORTED["curate_tables"] = {"folder": out_dir}
    return _curate_tables(spark, _star(spark, folder), out_dir)


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, run the preview and the seventeen reports, store each result."""
    root = run_folder(spark, "report_suite")
    REPORTED["report_suite"] = {"folder": root}
    _load_warehouse(spark, _star(spark, folder), f"{root}/warehouse")
    wh = read_warehouse(spark, f"{root}/warehouse")
    return store_results(spark, warehouse_reports(wh, REPORT_AS_OF), f"{root}/reports")


def chart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the tables, then rebuild and store every chart aggregate from them."""
    root = run_folder(spark, "chart_refresh")
    REPORTED["chart_refresh"] = {"folder": root}
    _curate_tables(spark, _star(spark, folder), f"{root}/curated")
    return store_results(spark, chart_panels(read_curated(spark, f"{root}/curated")), f"{root}/charts")


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four tables as headered CSV folders; rows written per table."""
    out_dir = run_folder(spark, "csv")
    REPORTED["export_star_csv"] = {"folder": out_dir}
    return _export_star_csv(spark, _star(spark, folder), out_dir)


def append_if_absent(spark: SparkSession, folder: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Store the lines that arrived before ``cutoff``, then merge the later ones by insert-if-absent.

    Returns the merged fact table. The merge is run twice; the second run
    inserts nothing, which is recorded in :data:`REPORTED`.
    """
    star = _star(spark, folder)
    target = f"{run_folder(spark, 'merge')}/fact_sales"
    tx = conform_to_warehouse(star.transactions, "pos_transactions", (ARRIVAL_COLUMN, "ingested_at"))
    cut = F.lit(cutoff).cast("timestamp")
    stored = _append_if_absent(spark, target, tx.filter(F.col("ingested_at") < cut), "transaction_id", ARRIVAL_COLUMN, FACT_COLUMNS)
    batch = tx.filter(F.col("ingested_at") >= cut)
    inserted = _append_if_absent(spark, target, batch, "transaction_id", ARRIVAL_COLUMN, FACT_COLUMNS)
    rerun = _append_if_absent(spark, target, batch, "transaction_id", ARRIVAL_COLUMN, FACT_COLUMNS)
    REPORTED["append_if_absent"] = {"stored": stored, "inserted": inserted, "inserted_on_rerun": rerun}
    return read_stored(spark, "pos_transactions", target)


def validated_fact_load(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the sale lines that pass every row rule and quarantine the others; one row per transaction id."""
    target = warehouse_dir or run_folder(spark, "validated-load")
    REPORTED["validated_fact_load"] = {"folder": target}
    return load_validated(spark, _star(spark, folder), target)


def restate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store every sale line as last corrected; revenue and profit per month as loaded and as restated."""
    target = f"{run_folder(spark, 'restated')}/restated_sales"
    REPORTED["restate_sales"] = {"folder": target}
    restated = arrivals.restated_lines(_star(spark, folder).transactions)
    restated.write.parquet(target)
    return arrivals.monthly_restatement(spark.read.schema(restated.schema).parquet(target))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from sale to arrival per source file and sale month."""
    return arrivals.arrival_lag(_star(spark, folder).transactions)


# ---------------------------------------------------------------------------
# Quality


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, repeats, dropped duplicates, negatives, profit mismatches and outliers."""
    return quality.quality_report(_star(spark, folder).tables(), ROW_IDENTITY)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column, null and repeat counts per column of each raw table."""
    return quality.profile_tables(_star(spark, folder).tables(), ROW_IDENTITY)


def critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the six columns every sale line needs."""
    return quality.critical_nulls(_star(spark, folder).transactions)


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """First-arrived row per transaction id; the removed-row count lands in :data:`REPORTED`."""
    kept, report = quality.dedupe_first(_star(spark, folder).transactions)
    REPORTED["dedupe_first"] = report
    return kept


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sale lines: first arrival, discounts filled, sale dates parsed.

    The removed-row count lands in :data:`REPORTED`.
    """
    kept, report = quality.dedupe_first(_star(spark, folder).transactions)
    REPORTED["clean_transactions"] = report
    cleaned = parse_dates(fill_discounts(kept), ["transaction_date"])
    return cleaned.select(*FACT_COLUMNS, *cleaning.EXPORT_CALENDAR_COLUMNS)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows strictly outside the exact IQR fences, with the fences and the outlier count."""
    return quality.iqr_outliers(_clean(spark, folder)[1])


def iqr_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`iqr_outliers` with approximate quartiles (rank error at most n / accuracy)."""
    return quality.iqr_outliers_approx(_clean(spark, folder)[1])


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``column_name``, ``negative_count``: values below zero per column (zero and NULL are not)."""
    return quality.negative_counts(_clean(spark, folder)[1])


def profit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed profit per sale line and whether the stored profit is off by more than a cent.

    The mismatch count lands in :data:`REPORTED` once the rows are computed.
    """
    rows, obs = features.profit_reconciliation(_clean(spark, folder)[1])
    REPORTED["profit_reconciliation"] = obs
    return rows


# ---------------------------------------------------------------------------
# Row features


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Re-price sale lines from unit price, quantity, discount percent and product cost."""
    star, facts = _clean(spark, folder)
    return features.price_lines(facts, star.products)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id with year, month, month_name, quarter, day_of_week (Monday 0),"""
    return features.calendar_features(_clean(spark, folder)[1])


def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id, month of the sale date and its season (NULL month is Fall)."""
    return features.season_labels(_clean(spark, folder)[1])


def sale_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id, profit_margin_pct, revenue_per_unit (both 2 places) and 0/1 discount_given."""
    return features.sale_metrics(_clean(spark, folder)[1])


def transaction_size_band(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id, total_amount and its size band."""
    return features.transaction_size_band(_clean(spark, folder)[1])


def product_margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    """product_id, list-price margin percent and its band (from the rounded value)."""
    return features.product_margin_bands(_star(spark, folder).products)


def discount_range_bins(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id, discount_pct and its discount chart bin label and number."""
    return features.discount_range_bins(_clean(spark, folder)[1])


# ---------------------------------------------------------------------------
# Entity roll-ups


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer (once per id) with lifetime value, purchase count, tenure and average order value."""
    star, facts = _clean(spark, folder)
    return enrich.customer_features(facts, star.customers)


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each product row with units, revenue, profit, sale count, profit per sale and margin band."""
    star, facts = _clean(spark, folder)
    return enrich.product_features(facts, star.products)


def store_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each store row with revenue, profit, transactions, distinct customers and two ratios."""
    star, facts = _clean(spark, folder)
    return enrich.store_features(facts, star.stores)


def master_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned sale line with its product, store and customer attributes."""
    star = _star(spark, folder)
    facts = cleaning.clean_transactions(star.transactions).select(*FACT_COLUMNS, *cleaning.EXPORT_CALENDAR_COLUMNS)
    return enrich.master_dataset(facts, star.products, star.stores, star.customers)


# ---------------------------------------------------------------------------
# Warehouse reports


def sales_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` fact rows with the smallest transaction ids, all fact columns."""
    return reports.sales_preview(_facts(spark, folder)[1])


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys per warehouse table as text, in the order Products, Stores, Customers, Transactions."""
    star = _star(spark, folder)
    return reports.table_counts(star.products, star.stores, star.customers, star.transactions)


def total_revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total revenue, total profit, unweighted mean of row margins (2 places)."""
    return reports.total_revenue_profit(_facts(spark, folder)[1])


def formatted_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals as report text: '$1,234,567.90' currency and '31.07%' margin."""
    return reports.formatted_summary(_facts(spark, folder)[1])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``n`` (product_name, category) groups by revenue, with units sold."""
    star, facts = _facts(spark, folder)
    return reports.top_products(facts, star.products)


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: stores that sold, transactions, revenue, profit, mean row margin."""
    star, facts = _facts(spark, folder)
    return reports.regional_performance(facts, star.stores)


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: customers (buyers or not), transactions, revenue, mean sale, revenue share."""
    star, facts = _facts(spark, folder)
    return reports.segment_analysis(facts, star.customers)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per 'yyyy-MM' month: transactions, units, revenue, profit, mean row margin."""
    return reports.monthly_trend(_facts(spark, folder)[1])


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``n`` (customer_name, customer_segment, email) groups by spend."""
    star, facts = _facts(spark, folder)
    return reports.top_customers(facts, star.customers)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: transactions, revenue, mean sale, shares of transactions and revenue."""
    return reports.payment_distribution(_facts(spark, folder)[1])


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: products sold, transactions, units, revenue, profit, mean margin, revenue share."""
    star, facts = _facts(spark, folder)
    return reports.category_performance(facts, star.products)


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every (store_name, city, region, state) group with its revenue rank (ties share, next skips)."""
    star, facts = _facts(spark, folder)
    return reports.store_ranking(facts, star.stores)


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``n`` (product_name, category) groups by profit, with ``profit_rank`` among all groups."""
    star, facts = _facts(spark, folder)
    return reports.product_profitability(facts, star.products)


def daily_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday (name padded to 9, Sunday = 0): transactions, units, revenue, mean sale."""
    return reports.daily_pattern(_facts(spark, folder)[1])


def segment_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: buyers and the means of per-buyer spend, purchases, mean sale and active days."""
    star, facts = _facts(spark, folder)
    return reports.segment_lifetime_value(facts, star.customers)


def category_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: distinct products sold, units, revenue, and both per product."""
    star, facts = _facts(spark, folder)
    return reports.category_turnover(facts, star.products)


def yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year: transactions, units, revenue, profit, mean row margin."""
    return reports.yearly_performance(_facts(spark, folder)[1])


def store_age_performance(spark: SparkSession, folder: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Stores by name and opening date with their age at ``as_of`` (pinned so reruns agree)."""
    star, facts = _facts(spark, folder)
    return reports.store_age_performance(facts, star.stores, as_of)


def cross_sell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Top product-name pairs bought by one customer on one day, with combined revenue."""
    star, facts = _facts(spark, folder)
    return _cross_sell_pairs(facts, star.products)


# ---------------------------------------------------------------------------
# Summaries


def describe_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of four sale-line columns."""
    return summaries.describe_sales(_clean(spark, folder)[1])


def describe_sales_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`describe_sales` with approximate quartiles (rank error at most n / accuracy)."""
    return summaries.describe_sales_approx(_clean(spark, folder)[1])


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: revenue, profit, mean and median sale, and profit over revenue in percent."""
    return summaries.revenue_summary(_clean(spark, folder)[1])


def yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sale year; undated rows left out."""
    return summaries.yearly_revenue(_clean(spark, folder)[1])


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` month names (all years pooled) with the highest mean sale amount."""
    return summaries.top_months(_clean(spark, folder)[1])


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and transactions per product category, largest revenue first."""
    star, facts = _clean(spark, folder)
    return summaries.category_summary(facts, star.products)


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and transactions per store region, by region name."""
    star, facts = _clean(spark, folder)
    return summaries.region_summary(facts, star.stores)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer segment: distinct buyers, revenue, mean sale, profit, transactions."""
    star, facts = _clean(spark, folder)
    return summaries.segment_summary(facts, star.customers)


# ---------------------------------------------------------------------------
# Customer analytics


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: recency (days to the day after the latest sale), frequency (rows), monetary (sum)."""
    return customers.rfm_metrics(_clean(spark, folder)[1])


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM metrics plus quartile scores and the three-digit code (digits r, f, m)."""
    return customers.rfm_scores(_clean(spark, folder)[1])


def rfm_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` most common RFM codes with their customer counts."""
    return customers.rfm_distribution(customers.rfm_scores(_clean(spark, folder)[1]))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per (first-purchase month cohort, order month) with months elapsed."""
    return customers.cohort_counts(_clean(spark, folder)[1])


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort by period table of buyer counts (``period_0`` ...); empty cells are NULL."""
    return customers.cohort_matrix(customers.cohort_counts(_clean(spark, folder)[1]))


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids per customer-day basket in arrival order."""
    tx = _star(spark, folder).transactions
    lines = parse_dates(first_arrival(tx), ["transaction_date"])
    return customers.baskets(lines, ARRIVAL_COLUMN)


def basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: number of customer-day baskets, mean lines per basket, baskets with several lines."""
    return customers.basket_stats(_clean(spark, folder)[1])


# ---------------------------------------------------------------------------
# Chart aggregates


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and transactions per month start; undated rows left out."""
    return charts.monthly_series(_clean(spark, folder)[1])


def quarterly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per (year, quarter), labelled like '2022-Q1'."""
    return charts.quarterly_series(_clean(spark, folder)[1])


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions for Monday..Sunday; a day without rows has NULLs."""
    return charts.weekday_revenue(_clean(spark, folder)[1])


def season_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per season (Spring, Summer, Fall, Winter); undated rows count as Fall."""
    return charts.season_revenue(_clean(spark, folder)[1])


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Profit over revenue per category (2 places) with a traffic-light status and the target."""
    star, facts = _clean(spark, folder)
    return charts.category_margin(facts, star.products)


def top_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` product names with the highest revenue, listed smallest first for a bar chart."""
    star, facts = _clean(spark, folder)
    return charts.top_product_names(facts, star.products)


def price_vs_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Per product name: mean unit price over its sale lines, total profit and units."""
    star, facts = _clean(spark, folder)
    return charts.price_vs_profit(facts, star.products)


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit of the ``n`` store names with the highest revenue."""
    star, facts = _clean(spark, folder)
    return charts.top_stores(facts, star.stores)


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per region and their percentage (1 place) of rows with a known region."""
    star, facts = _clean(spark, folder)
    return charts.region_share(facts, star.stores)


def region_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every (region, category) pair seen in the sales, 0 where a pair has none."""
    star, facts = _clean(spark, folder)
    return charts.region_category_matrix(facts, star.products, star.stores)


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per segment and their percentage (1 place)."""
    star, facts = _clean(spark, folder)
    return charts.segment_share(facts, star.customers)


def size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per size band, Small to Very Large; an empty band has NULL."""
    return charts.size_distribution(_clean(spark, folder)[1])


def ltv_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of customer lifetime value with the median on every row."""
    star, facts = _clean(spark, folder)
    return charts.ltv_histogram(facts, star.customers)


def discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per discount bin in bin order; an empty bin has 0."""
    return charts.discount_distribution(_clean(spark, folder)[1])


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount bin: mean margin percent, revenue and transactions, plus the overall mean margin."""
    return charts.discount_impact(_clean(spark, folder)[1])


def payment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per payment method, smallest revenue first."""
    return charts.payment_revenue(_clean(spark, folder)[1])


def margin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of row margin percent with the mean margin on every row."""
    return charts.margin_histogram(_clean(spark, folder)[1])


# ---------------------------------------------------------------------------
# Planning


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Products that make buyers likely to take another one the same day."""
    return _basket_rules(_facts(spark, folder)[1])


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue growth per month of the stores that sold in both months."""
    return growth.like_for_like_growth(_facts(spark, folder)[1])


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines, units and refunds per product and store."""
    star, facts = _facts(spark, folder)
    return growth.returns_by_product(facts, star.products, star.stores)


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The purchases that returned units came from; returns without a purchase stand out."""
    return _match_returns(parse_dates(first_arrival(_star(spark, folder).transactions), ["transaction_date"]))


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly profit change per category by units, prices, costs and product range."""
    star, facts = _facts(spark, folder)
    return _profit_bridge(facts, star.products)


def store_traffic_forecast(spark: SparkSession, folder: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Expected sale lines per store and day for the four weeks from ``as_of`` on."""
    return forecast.store_traffic_forecast(_facts(spark, folder)[1], as_of)


# ---------------------------------------------------------------------------
# Customers and labels


def customer_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Buyers in ``k`` groups of similar recency, frequency and spend."""
    return _customer_clusters(customers.rfm_metrics(_facts(spark, folder)[1]), k)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per customer that buyers of the same products bought and they did not."""
    star, facts = _facts(spark, folder)
    return _product_recommendations(facts, star.products)


def repeat_purchase_odds(spark: SparkSession, folder: str, as_of: dt.date = RETURN_AS_OF) -> DataFrame:
    """Chance of another purchase within 90 days from ``as_of`` on, per customer."""
    return _repeat_purchase_odds(_facts(spark, folder)[1], as_of)


def conform_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four tables, one row per key, with one label per group of spellings; returns the spellings."""
    star = _star(spark, folder)
    tables = {table: star.table(table) for table in LABEL_COLUMNS}
    tables["pos_transactions"] = first_arrival(star.transactions)
    tables["customers"] = star.customers.dropDuplicates(["customer_id"])
    spellings = checkpointed(label_spellings(tables))
    out_dir = run_folder(spark, "labels")
    for table, rows in tables.items():
        with_labels(rows, table, spellings).write.parquet(f"{out_dir}/{table}")
    REPORTED["conform_labels"] = {"folder": out_dir}
    return spellings
