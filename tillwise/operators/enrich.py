"""Entity roll-ups and the denormalised master table.

Each entity table keeps one row per entity and gains sales measures from its
cleaned fact rows; entities without sales keep NULL measures (left joins).
The roll-ups aggregate fact rows per key first, so every join here is one row
per key on both sides. The master table is the exception: every fact row
meets its customer profile, and :func:`tillwise.functions.joins.skew_safe_join`
keeps the walk-in account's rows off a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.bands import margin_category
from tillwise.functions.joins import broadcast_if_small, skew_safe_join
from tillwise.functions.numeric import as_double_ratio
from tillwise.operators.cleaning import CLEAN_FACTS_SQL, CUSTOMERS_ONCE_SQL, customers_once, stores_parsed
from tillwise.operators.features import PRODUCT_MARGIN_SQL, product_margin_expr
from tillwise.sources.schemas import TOTAL
from tillwise.sources.workspace import checkpointed



def customer_rollup(facts: DataFrame) -> DataFrame:
    """Per customer_id with fact rows: lifetime_value, transaction_count, customer_tenure_days."""
    return facts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("total_amount").cast(TOTAL).alias("lifetime_value"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.datediff(F.max("transaction_date"), F.min("transaction_date")).alias("customer_tenure_days"),
    )


def customer_features(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer (once per id) with lifetime value, purchase count, tenure and average order value."""
    base = customers_once(customers).select("customer_id", "customer_name", "email", "join_date", "customer_segment")
    out = base.join(customer_rollup(facts), "customer_id", "left")
    return out.withColumn("avg_order_value", as_double_ratio(F.col("lifetime_value"), F.col("transaction_count")))


CUSTOMER_FEATURES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}, pc AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS lifetime_value, count(*) AS transaction_count,
         CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_tenure_days
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.email, c.join_date, c.customer_segment, pc.lifetime_value,
       pc.transaction_count, pc.customer_tenure_days,
       CAST(pc.lifetime_value AS DOUBLE) / pc.transaction_count AS avg_order_value
FROM cust c LEFT JOIN pc ON c.customer_id = pc.customer_id
"""


def product_features(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each product row with units, revenue, profit, sale count, profit per sale and margin band."""
    per_product = facts.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum("total_amount").cast(TOTAL).alias("total_revenue"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        F.count(F.lit(1)).alias("num_sales"),
    )
    out = products.join(per_product, "product_id", "left")
    return out.withColumns(
        {
            "avg_profit_per_sale": as_double_ratio(F.col("total_profit"), F.col("num_sales")),
            "margin_pct": product_margin_expr(),
        }
    ).withColumn("margin_category", margin_category(F.col("margin_pct")))


PRODUCT_FEATURES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, pp AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
         count(*) AS num_sales
  FROM fact GROUP BY product_id),
m AS (
  SELECT p.*, pp.total_units_sold, pp.total_revenue, pp.total_profit, pp.num_sales,
         CAST(pp.total_profit AS DOUBLE) / pp.num_sales AS avg_profit_per_sale, {PRODUCT_MARGIN_SQL} AS margin_pct
  FROM products p LEFT JOIN pp ON p.product_id = pp.product_id)
SELECT *, CASE WHEN margin_pct < 30 THEN 'Low Margin' WHEN margin_pct < 50 THEN 'Medium Margin'
               ELSE 'High Margin' END AS margin_category
FROM m
"""


def store_features(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store row with revenue, profit, transactions, distinct customers and two ratios."""
    per_pair = facts.filter(F.col("store_id").isNotNull()).groupBy("store_id", "customer_id").agg(
        F.sum("total_amount").cast(TOTAL).alias("_amount"),
        F.sum("profit").cast(TOTAL).alias("_profit"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_store = per_pair.groupBy("store_id").agg(
        F.sum("_amount").cast(TOTAL).alias("total_revenue"),
        F.sum("_profit").cast(TOTAL).alias("total_profit"),
        F.sum("_rows").cast("long").alias("num_transactions"),
        F.count("customer_id").alias("unique_customers"),
    )
    out = stores_parsed(stores).join(per_store, "store_id", "left")
    return out.withColumns(
        {
            "revenue_per_transaction": as_double_ratio(F.col("total_revenue"), F.col("num_transactions")),
            "revenue_per_customer": as_double_ratio(F.col("total_revenue"), F.col("unique_customers")),
        }
    )


STORE_FEATURES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, ps AS (
  SELECT store_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, count(*) AS num_transactions,
         count(DISTINCT customer_id) AS unique_customers
  FROM fact WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT s.store_id, s.store_name, s.region, s.city, s.state, CAST(s.opened_date AS DATE) AS opened_date,
       ps.total_revenue, ps.total_profit, ps.num_transactions, ps.unique_customers,
       CAST(ps.total_revenue AS DOUBLE) / ps.num_transactions AS revenue_per_transaction,
       CASE WHEN ps.unique_customers = 0 THEN NULL
            ELSE CAST(ps.total_revenue AS DOUBLE) / ps.unique_customers END AS revenue_per_customer
FROM stores s LEFT JOIN ps ON s.store_id = ps.store_id
"""

MASTER_ATTRIBUTES = [
    "product_name",
    "category",
    "margin_category",
    "store_name",
    "region",
    "city",
    "customer_segment",
    "lifetime_value",
]


def master_dataset(facts: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Every fact row (all its columns) with product, store and customer attributes.

    Left joins throughout, so the row count equals the fact row count; an
    unknown or NULL key leaves its attributes NULL. ``lifetime_value`` is the
    customer's total over all fact rows.
    """
    product_attrs = broadcast_if_small(
        products.select(
            "product_id", "product_name", "category", margin_category(product_margin_expr()).alias("margin_category")
        )
    )
    store_attrs = broadcast_if_small(stores.select("store_id", "store_name", "region", "city"))
    rollup = checkpointed(customer_rollup(facts))
    profile = (
        customers_once(customers)
        .select("customer_id", "customer_segment")
        .join(rollup.select("customer_id", "lifetime_value"), "customer_id", "left")
    )
    key_counts = rollup.select("customer_id", F.col("transaction_count").alias("rows"))
    # Customers first: only this join may shuffle sale lines, which are smaller without the other tables' texts.
    with_customers = skew_safe_join(facts, profile, "customer_id", key_counts, how="left")
    joined = with_customers.join(product_attrs, "product_id", "left").join(store_attrs, "store_id", "left")
    return joined.select(*facts.columns, *MASTER_ATTRIBUTES)


MASTER_DATASET_SQL = f"""
WITH {CLEAN_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}, pc AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS lifetime_value FROM fact GROUP BY customer_id),
pm AS (
  SELECT product_id, product_name, category,
         CASE WHEN m < 30 THEN 'Low Margin' WHEN m < 50 THEN 'Medium Margin' ELSE 'High Margin' END AS margin_category
  FROM (SELECT *, {PRODUCT_MARGIN_SQL} AS m FROM products))
SELECT f.* EXCLUDE (ingest_seq), x.year, x.month, x.quarter, x.day_of_week,
       pm.product_name, pm.category, pm.margin_category, s.store_name, s.region, s.city, c.customer_segment, CASE WHEN c.customer_id IS NULL THEN NULL ELSE pc.lifetime_value END AS lifetime_value
FROM fact f
JOIN (SELECT DISTINCT ingest_seq, year, month, quarter, day_of_week FROM pos_transactions) x ON x.ingest_seq = f.ingest_seq
LEFT JOIN pm ON f.product_id = pm.product_id
LEFT JOIN stores s ON f.store_id = s.store_id
LEFT JOIN cust c ON f.customer_id = c.customer_id
LEFT JOIN pc ON c.customer_id = pc.customer_id
"""
