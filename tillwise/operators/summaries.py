"""Exploratory summaries of cleaned sale lines.

These follow the analysis notebook's conventions: a NULL group key is left
out, and ratios are plain doubles unless a report rounds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import as_double_ratio, exact_mean, sql_round_ratio as R
from tillwise.operators.cleaning import CLEAN_FACTS_SQL, CUSTOMERS_ONCE_SQL, customers_once
from tillwise.operators.features import margin_pct_expr
from tillwise.operators.quantiles import distinct_counts, in_buckets, quantiles_of_counts
from tillwise.sources.schemas import TOTAL
from tillwise.sources.workspace import checkpointed


# Columns summarised by describe_sales, in output order.
DESCRIBED_COLUMNS = ["quantity", "total_amount", "profit", "profit_margin_pct"]
QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q25", "q50", "q75"]


def _described_values(facts: DataFrame) -> DataFrame:
    wide = facts.select(
        F.col("quantity").cast("decimal(22,2)").alias("quantity"),
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
        F.col("profit").cast("decimal(22,2)").alias("profit"),
        margin_pct_expr().cast("decimal(22,2)").alias("profit_margin_pct"),
    )
    return wide.unpivot([], DESCRIBED_COLUMNS, "column_name", "value").filter(F.col("value").isNotNull())


def _moments(counted: DataFrame) -> DataFrame:
    """Count, mean, sample std, min and max per column from distinct values and multiplicities.

    The mean is exact (decimal sums); the standard deviation is the two-pass
    form over the small distinct-value table, sum(n (v - mean)^2) / (N - 1).
    """
    v, n = F.col("value"), F.col("_n")
    first = counted.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("count"),
        as_double_ratio(F.sum(v * n), F.sum(n)).alias("mean"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    spread = counted.join(F.broadcast(first.select("column_name", "mean", "count")), "column_name").groupBy("column_name").agg(
        F.sum(n * (v.cast("double") - F.col("mean")) ** 2).alias("_ss"), F.max("count").alias("_c")
    )
    std = spread.select("column_name", F.sqrt(F.when(F.col("_c") > 1, F.col("_ss") / (F.col("_c") - 1))).alias("std"))
    return first.join(std, "column_name")


def _ordered(df: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(c) for c in DESCRIBED_COLUMNS]), F.col("column_name"))
    cols = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return df.orderBy(order).select(*cols)


def describe_sales(facts: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of four sale-line columns."""
    counted = distinct_counts(_described_values(facts), "value", ["column_name"])
    quartiles = quantiles_of_counts(counted, "value", QUARTILES, QUARTILE_NAMES, ["column_name"])
    return _ordered(_moments(counted).join(quartiles, "column_name", "left"))


def _sql_describe(quantile_fn: str) -> str:
    parts = []
    for c in DESCRIBED_COLUMNS:
        src = R("profit * 100", "total_amount", num_scale=2, den_scale=2) if c == "profit_margin_pct" else c
        parts.append(f"SELECT '{c}' AS column_name, CAST({src} AS DOUBLE) AS v, {len(parts)} AS o FROM fact")
    union = "\n  UNION ALL ".join(parts)
    return f"""
WITH {CLEAN_FACTS_SQL}, vals AS (
  {union})
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       {quantile_fn}(v, 0.25) AS q25, {quantile_fn}(v, 0.5) AS q50, {quantile_fn}(v, 0.75) AS q75, max(v) AS max
FROM vals WHERE v IS NOT NULL GROUP BY column_name, o ORDER BY o
"""


DESCRIBE_SALES_SQL = _sql_describe("quantile_cont")


def describe_sales_approx(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`describe_sales` with approximate quartiles (rank error at most n / accuracy).

    Opt-in for inputs too large for exact quartiles: a single aggregation over
    the fact rows. Count, min, max and mean stay exact. Each quartile is a value
    of the column.
    """
    v = F.col("value")
    described = _described_values(facts).groupBy("column_name").agg(
        F.count(v).alias("count"),
        as_double_ratio(F.sum(v), F.count(v)).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        F.percentile_approx(v, QUARTILES, accuracy).alias("_q"),
    )
    return _ordered(described.withColumns({n: F.col("_q")[i].cast("double") for i, n in enumerate(QUARTILE_NAMES)}))


def revenue_summary(facts: DataFrame) -> DataFrame:
    """One row: revenue, profit, mean and median sale, and profit over revenue in percent.

    One pass: rows are grouped by amount (NULL amounts as a group) with their
    count and profit; totals and the median both come from that small table.
    """
    by_amount = checkpointed(
        facts.groupBy("total_amount").agg(F.count(F.lit(1)).alias("_n"), F.sum("profit").alias("_profit"))
    )
    amounts = by_amount.filter(F.col("total_amount").isNotNull())
    totals = by_amount.agg(
        F.sum(F.col("total_amount") * F.col("_n")).cast(TOTAL).alias("total_revenue"),
        F.sum("_profit").cast(TOTAL).alias("total_profit"),
        as_double_ratio(F.sum(F.col("total_amount") * F.col("_n")), F.sum(F.when(F.col("total_amount").isNotNull(), F.col("_n")))).alias(
            "avg_transaction"
        ),
    )
    median = quantiles_of_counts(in_buckets(amounts.select("total_amount", "_n"), "total_amount"), "total_amount", [0.5], ["median_transaction"])
    out = totals.crossJoin(F.broadcast(median))
    return out.select(
        "total_revenue",
        "total_profit",
        "avg_transaction",
        "median_transaction",
        as_double_ratio(F.col("total_profit") * 100, F.col("total_revenue")).alias("profit_margin"),
    )


REVENUE_SUMMARY_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       avg(CAST(total_amount AS DOUBLE)) AS avg_transaction,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median_transaction,
       CASE WHEN sum(total_amount) = 0 THEN NULL
            ELSE CAST(sum(profit) AS DOUBLE) * 100 / CAST(sum(total_amount) AS DOUBLE) END AS profit_margin
FROM fact
"""


def yearly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per sale year; undated rows left out."""
    dated = facts.filter(F.col("transaction_date").isNotNull())
    return (
        dated.groupBy(F.year("transaction_date").alias("year"))
        .agg(F.sum("total_amount").cast(TOTAL).alias("revenue"))
        .orderBy("year")
    )


YEARLY_REVENUE_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def top_months(facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` month names (all years pooled) with the highest mean sale amount."""
    dated = facts.filter(F.col("transaction_date").isNotNull())
    g = dated.groupBy(F.date_format("transaction_date", "MMMM").alias("month_name")).agg(
        as_double_ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_amount")
    )
    return g.orderBy(F.col("avg_amount").desc_nulls_last(), F.col("month_name").asc()).limit(n)


TOP_MONTHS_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT monthname(transaction_date) AS month_name, avg(CAST(total_amount AS DOUBLE)) AS avg_amount
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
ORDER BY avg_amount DESC NULLS LAST, month_name LIMIT 3
"""


def _per_key(facts: DataFrame, key: str) -> DataFrame:
    return facts.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("total_amount").cast(TOTAL).alias("_amount"),
        F.count("total_amount").alias("_amount_n"),
        F.sum("profit").cast(TOTAL).alias("_profit"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _summary_by(per_key: DataFrame, group: str) -> DataFrame:
    return per_key.filter(F.col(group).isNotNull()).groupBy(group).agg(
        F.sum("_amount").cast(TOTAL).alias("revenue"),
        F.sum("_profit").cast(TOTAL).alias("profit"),
        F.sum("_rows").cast("long").alias("transactions"),
    )


def category_summary(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and transactions per product category, largest revenue first."""
    cats = broadcast_if_small(products.select("product_id", "category"))
    g = _summary_by(_per_key(facts, "product_id").join(cats, "product_id"), "category")
    return g.orderBy(F.col("revenue").desc_nulls_last(), F.col("category"))


CATEGORY_SUMMARY_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT p.category, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       count(*) AS transactions
FROM fact f LEFT JOIN products p ON f.product_id = p.product_id
WHERE p.category IS NOT NULL GROUP BY p.category ORDER BY revenue DESC
"""


def region_summary(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, profit and transactions per store region, by region name."""
    regions = broadcast_if_small(stores.select("store_id", "region"))
    g = _summary_by(_per_key(facts, "store_id").join(regions, "store_id"), "region")
    return g.orderBy("region")


REGION_SUMMARY_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT s.region, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       count(*) AS transactions
FROM fact f LEFT JOIN stores s ON f.store_id = s.store_id
WHERE s.region IS NOT NULL GROUP BY s.region ORDER BY s.region
"""


def segment_buyers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: distinct buyers, revenue, exact mean sale, profit and transactions (NULL segment left out)."""
    segments = customers_once(customers).select("customer_id", "customer_segment")
    joined = _per_key(facts, "customer_id").join(segments, "customer_id")
    return joined.filter(F.col("customer_segment").isNotNull()).groupBy("customer_segment").agg(
        F.count("customer_id").alias("buyers"),
        F.sum("_amount").cast(TOTAL).alias("revenue"),
        exact_mean(F.sum("_amount"), F.sum("_amount_n")).alias("avg_amount"),
        F.sum("_profit").cast(TOTAL).alias("profit"),
        F.sum("_rows").cast("long").alias("transactions"),
    )


def segment_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment: distinct buyers, revenue, mean sale, profit, transactions."""
    return segment_buyers(facts, customers).orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_segment"))


SEGMENT_SUMMARY_SQL = f"""
WITH {CLEAN_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}
SELECT c.customer_segment, count(DISTINCT f.customer_id) AS buyers,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       {R('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_amount,
       CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit, count(*) AS transactions
FROM fact f LEFT JOIN cust c ON f.customer_id = c.customer_id
WHERE c.customer_segment IS NOT NULL GROUP BY c.customer_segment ORDER BY revenue DESC
"""
