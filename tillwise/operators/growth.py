"""Comparisons that openings, closures and returns would distort in plain revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import share_pct, sql_round_ratio
from tillwise.operators.cleaning import WAREHOUSE_FACTS_SQL
from tillwise.sources.schemas import TOTAL


def like_for_like_growth(facts: DataFrame) -> DataFrame:
    """Revenue per month against the same month a year earlier, over stores that sold in both.

    Columns: ``month, stores, revenue, prior_revenue, growth_pct``. Stores are
    compared by having sale lines, whatever their amounts; months without a
    comparable store have no row. Sale lines are summed per store and month
    before they are matched.
    """
    sold = facts.where("store_id IS NOT NULL AND transaction_date IS NOT NULL")
    revenue = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL)
    monthly = sold.groupBy("store_id", month_start(F.col("transaction_date")).alias("month")).agg(revenue.alias("revenue"))
    prior = monthly.select("store_id", F.add_months("month", 12).alias("month"), F.col("revenue").alias("prior_revenue"))
    months = monthly.join(prior, ["store_id", "month"]).groupBy("month")
    sums = months.agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("prior_revenue").cast(TOTAL).alias("prior_revenue"),
    )
    return sums.withColumn("growth_pct", share_pct(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")))


LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, m AS (
  SELECT store_id, date_trunc('month', transaction_date) AS month, coalesce(sum(total_amount), 0) AS revenue
  FROM fact WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT m.month, count(*) AS stores, sum(m.revenue) AS revenue, sum(p.revenue) AS prior_revenue
  FROM m JOIN m p ON p.store_id = m.store_id AND p.month = m.month - INTERVAL 1 YEAR GROUP BY 1)
SELECT CAST(month AS DATE) AS month, stores, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(prior_revenue AS DECIMAL(22,2)) AS prior_revenue,
       {sql_round_ratio('100 * (revenue - prior_revenue)', 'prior_revenue', 2, 2, 2)} AS growth_pct
FROM s
"""


def returns_by_product(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return lines, units and refunds per product and store; null and unknown ids have rows of their own.

    A return line has a negative quantity. Units and refunds are positive;
    ``refunded_amount`` is null where no amount is known.
    """
    returned = facts.where("quantity < 0").groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum("quantity")).cast("long").alias("units_returned"),
        (-F.sum("total_amount")).cast(TOTAL).alias("refunded_amount"),
    )
    named = returned.join(broadcast_if_small(products.select("product_id", "product_name")), "product_id", "left")
    named = named.join(broadcast_if_small(stores.select("store_id", "store_name")), "store_id", "left")
    return named.select("product_id", "store_id", "product_name", "store_name", "return_lines", "units_returned", "refunded_amount")


RETURNS_BY_PRODUCT_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT f.product_id, f.store_id, any_value(p.product_name) AS product_name, any_value(s.store_name) AS store_name,
       count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS units_returned,
       CAST(-sum(total_amount) AS DECIMAL(22,2)) AS refunded_amount
FROM fact f LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN stores s ON s.store_id = f.store_id
WHERE quantity < 0 GROUP BY f.product_id, f.store_id
"""
