"""Warehouse reports over fact rows and the dimension tables.

Inputs are *fact rows* (one per ``transaction_id``, see
:func:`tillwise.operators.cleaning.warehouse_facts`) and the dimension tables.
Group keys keep SQL semantics: a NULL key is its own group and text is grouped
exactly as stored. Means and shares are rounded half away from zero on the
exact value (:mod:`tillwise.functions.numeric`).

Plan shape: fact rows are aggregated per entity key (product, store,
customer) right after the de-duplication shuffle - partial aggregation runs in
the same stage - and only those per-key rows meet the dimension tables.
Products and stores are bounded master tables and are broadcast after a size
check; customers grow with the data and are joined with a shuffle, one row per
key on both sides, so the walk-in account's many sale lines never reach a
join as separate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import completed_years, padded_day_name, sunday_day_number
from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import exact_mean, round_ratio, share_pct, sql_round_ratio as R
from tillwise.functions.text import currency_text, percent_text
from tillwise.operators.cleaning import CUSTOMERS_ONCE_SQL, WAREHOUSE_FACTS_SQL, customers_once, stores_parsed
from tillwise.sources.schemas import FACT_COLUMNS, TOTAL



def _sum_total(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def _line_measures() -> list[Column]:
    """Per-key partial measures of fact rows, summed again after joins."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum("quantity").cast("long").alias("_units"),
        _sum_total("total_amount").alias("_amount"),
        F.count("total_amount").alias("_amount_n"),
        _sum_total("profit").alias("_profit"),
        _sum_total("profit_margin").alias("_margin"),
        F.count("profit_margin").alias("_margin_n"),
        _sum_total("unit_price").alias("_price"),
        F.count("unit_price").alias("_price_n"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    ]


def per_key(facts: DataFrame, key: str) -> DataFrame:
    """Fact rows rolled up per ``key`` (partial measures named ``_rows``, ``_amount``, ...)."""
    return facts.groupBy(key).agg(*_line_measures())


def _resum() -> dict[str, Column]:
    return {
        "rows": F.sum("_rows").cast("long"),
        "units": F.sum("_units").cast("long"),
        "amount": _sum_total("_amount"),
        "amount_n": F.sum("_amount_n").cast("long"),
        "profit": _sum_total("_profit"),
        "margin": _sum_total("_margin"),
        "margin_n": F.sum("_margin_n").cast("long"),
        "price": _sum_total("_price"),
        "price_n": F.sum("_price_n").cast("long"),
    }


def _with_share(df: DataFrame, part: str, name: str, digits: int = 2) -> DataFrame:
    """Add ``name`` = 100 * part / (sum of part over all rows of ``df``).

    ``df`` is a grouped report (categories, regions, segments...), so the
    whole-frame window runs over a handful of rows.
    """
    whole = F.sum(part).over(Window.partitionBy())
    return df.withColumn(name, share_pct(F.col(part), whole, digits=digits))


# ---------------------------------------------------------------------------
# Preview and totals


def sales_preview(facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` fact rows with the smallest transaction ids, all fact columns."""
    return facts.select(*FACT_COLUMNS).orderBy("transaction_id").limit(n)


SALES_PREVIEW_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price,
       discount_pct, discount_amount, total_amount, total_cost, profit, profit_margin, payment_method
FROM fact ORDER BY transaction_id LIMIT 100
"""


def table_counts(products: DataFrame, stores: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct keys per warehouse table as text, in the order Products, Stores, Customers, Transactions."""
    parts = [
        ("Products", products, "product_id"),
        ("Stores", stores, "store_id"),
        ("Customers", customers, "customer_id"),
        ("Transactions", transactions, "transaction_id"),
    ]
    frames = [
        df.agg(F.count_distinct(key).alias("n")).select(
            F.lit(label).alias("table_name"), F.col("n").cast("string").alias("record_count"), F.lit(i).alias("_o")
        )
        for i, (label, df, key) in enumerate(parts)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.coalesce(1).orderBy("_o").drop("_o")


TABLE_COUNTS_SQL = """
SELECT table_name, record_count FROM (
  SELECT 'Products' AS table_name, CAST(count(DISTINCT product_id) AS VARCHAR) AS record_count, 0 AS o FROM products
  UNION ALL SELECT 'Stores', CAST(count(DISTINCT store_id) AS VARCHAR), 1 FROM stores
  UNION ALL SELECT 'Customers', CAST(count(DISTINCT customer_id) AS VARCHAR), 2 FROM customers
  UNION ALL SELECT 'Transactions', CAST(count(DISTINCT transaction_id) AS VARCHAR), 3 FROM pos_transactions
) ORDER BY o
"""


def total_revenue_profit(facts: DataFrame) -> DataFrame:
    """One row: total revenue, total profit, unweighted mean of row margins (2 places)."""
    return facts.agg(
        _sum_total("total_amount").alias("total_revenue"),
        _sum_total("profit").alias("total_profit"),
        exact_mean(F.sum("profit_margin"), F.count("profit_margin")).alias("avg_margin"),
    )


TOTAL_REVENUE_PROFIT_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {R('sum(profit_margin)', 'count(profit_margin)')} AS avg_margin
FROM fact
"""


def formatted_summary(facts: DataFrame) -> DataFrame:
    """Headline totals as report text: '$1,234,567.90' currency and '31.07%' margin."""
    t = total_revenue_profit(facts)
    return t.select(
        currency_text(F.col("total_revenue")).alias("total_revenue"),
        currency_text(F.col("total_profit")).alias("total_profit"),
        percent_text(F.col("avg_margin")).alias("avg_margin"),
    )


def _sql_currency(x: str) -> str:
    rounded = R(x, "1", digits=2, num_scale=2, den_scale=0, precision=38)
    body = f"format('{{:,.2f}}', abs({rounded}))"
    text = f"(CASE WHEN {rounded} < 0 THEN '-' ELSE '' END) || regexp_replace({body}, '^0\\.', '.')"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE '$' || {text} END)"


FORMATTED_SUMMARY_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, t AS (
  SELECT sum(total_amount) AS rev, sum(profit) AS prof,
         {R('sum(profit_margin)', 'count(profit_margin)')} AS m
  FROM fact)
SELECT {_sql_currency('rev')} AS total_revenue, {_sql_currency('prof')} AS total_profit,
       CAST(m AS VARCHAR) || '%' AS avg_margin
FROM t
"""


# ---------------------------------------------------------------------------
# Product reports


def _products_small(products: DataFrame, cols: list[str]) -> DataFrame:
    return broadcast_if_small(products.select("product_id", *cols))


def top_products(facts: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` (product_name, category) groups by revenue, with units sold."""
    per_product = per_key(facts, "product_id")
    joined = per_product.join(_products_small(products, ["product_name", "category"]), "product_id")
    m = _resum()
    g = joined.groupBy("product_name", "category").agg(m["amount"].alias("revenue"), m["units"].alias("units_sold"))
    return g.orderBy(
        F.col("revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(n)


TOP_PRODUCTS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT p.product_name, p.category, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact f JOIN products p ON f.product_id = p.product_id
GROUP BY p.product_name, p.category
ORDER BY revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 5
"""


def category_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: products sold, transactions, units, revenue, profit, mean margin, revenue share."""
    per_product = per_key(facts, "product_id")
    joined = per_product.join(_products_small(products, ["category"]), "product_id")
    m = _resum()
    g = joined.groupBy("category").agg(
        F.count("product_id").alias("products"),
        m["rows"].alias("transactions"),
        m["units"].alias("units_sold"),
        m["amount"].alias("revenue"),
        m["profit"].alias("profit"),
        exact_mean(m["margin"], m["margin_n"]).alias("avg_margin"),
    )
    return _with_share(g, "revenue", "revenue_share").orderBy(
        F.col("revenue").desc_nulls_first(), F.col("category").asc_nulls_last()
    )


CATEGORY_PERFORMANCE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, g AS (
  SELECT p.category, count(DISTINCT f.product_id) AS products, count(*) AS transactions,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold, sum(f.total_amount) AS revenue,
         sum(f.profit) AS profit, {R('sum(f.profit_margin)', 'count(f.profit_margin)')} AS avg_margin
  FROM fact f JOIN products p ON f.product_id = p.product_id
  GROUP BY p.category)
SELECT category, products, transactions, units_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(profit AS DECIMAL(22,2)) AS profit, avg_margin,
       {R('revenue * 100', 'sum(revenue) OVER ()', num_scale=2, den_scale=2)} AS revenue_share
FROM g ORDER BY revenue DESC NULLS FIRST
"""


def product_profitability(facts: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (product_name, category) groups by profit, with ``profit_rank`` among all groups."""
    per_product = per_key(facts, "product_id")
    joined = per_product.join(_products_small(products, ["product_name", "category"]), "product_id")
    m = _resum()
    g = joined.groupBy("product_name", "category").agg(
        m["rows"].alias("transactions"),
        m["units"].alias("units_sold"),
        exact_mean(m["price"], m["price_n"]).alias("avg_price"),
        m["amount"].alias("revenue"),
        m["profit"].alias("profit"),
        exact_mean(m["margin"], m["margin_n"]).alias("avg_margin"),
    )
    ranked = g.withColumn("profit_rank", F.rank().over(Window.orderBy(F.col("profit").desc_nulls_first())).cast("int"))
    return ranked.orderBy(
        F.col("profit").desc_nulls_first(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(n)


PRODUCT_PROFITABILITY_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, g AS (
  SELECT p.product_name, p.category, count(*) AS transactions, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         {R('sum(f.unit_price)', 'count(f.unit_price)')} AS avg_price,
         CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
         {R('sum(f.profit_margin)', 'count(f.profit_margin)')} AS avg_margin
  FROM fact f JOIN products p ON f.product_id = p.product_id
  GROUP BY p.product_name, p.category)
SELECT *, CAST(rank() OVER (ORDER BY profit DESC NULLS FIRST) AS INTEGER) AS profit_rank
FROM g ORDER BY profit DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 20
"""


def category_turnover(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct products sold, units, revenue, and both per product."""
    per_product = per_key(facts, "product_id")
    joined = per_product.join(_products_small(products, ["category"]), "product_id")
    m = _resum()
    g = joined.groupBy("category").agg(
        F.count("product_id").alias("unique_products"),
        m["units"].alias("total_units_sold"),
        m["amount"].alias("revenue"),
    )
    return g.withColumns(
        {
            "avg_units_per_product": round_ratio(F.col("total_units_sold"), F.col("unique_products"), 2, 0, 0),
            "avg_revenue_per_product": round_ratio(F.col("revenue"), F.col("unique_products"), 2, 2, 0),
        }
    ).orderBy(F.col("total_units_sold").desc_nulls_first(), F.col("category").asc_nulls_last())


CATEGORY_TURNOVER_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, g AS (
  SELECT p.category, count(DISTINCT f.product_id) AS unique_products,
         CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fact f JOIN products p ON f.product_id = p.product_id
  GROUP BY p.category)
SELECT *, {R('total_units_sold', 'unique_products', num_scale=0)} AS avg_units_per_product,
       {R('revenue', 'unique_products')} AS avg_revenue_per_product
FROM g ORDER BY total_units_sold DESC NULLS FIRST
"""


# ---------------------------------------------------------------------------
# Store reports


def _stores_small(stores: DataFrame, cols: list[str]) -> DataFrame:
    return broadcast_if_small(stores.select("store_id", *cols))


def regional_performance(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region: stores that sold, transactions, revenue, profit, mean row margin."""
    per_store = per_key(facts, "store_id")
    joined = per_store.join(_stores_small(stores, ["region"]), "store_id")
    m = _resum()
    return (
        joined.groupBy("region")
        .agg(
            F.count("store_id").alias("stores"),
            m["rows"].alias("transactions"),
            m["amount"].alias("revenue"),
            m["profit"].alias("profit"),
            exact_mean(m["margin"], m["margin_n"]).alias("avg_margin"),
        )
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("region").asc_nulls_last())
    )


REGIONAL_PERFORMANCE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT s.region, count(DISTINCT s.store_id) AS stores, count(*) AS transactions,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       {R('sum(f.profit_margin)', 'count(f.profit_margin)')} AS avg_margin
FROM fact f JOIN stores s ON f.store_id = s.store_id
GROUP BY s.region ORDER BY revenue DESC NULLS FIRST
"""


def store_ranking(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Every (store_name, city, region, state) group with its revenue rank (ties share, next skips)."""
    keys = ["store_name", "city", "region", "state"]
    per_store = per_key(facts, "store_id")
    joined = per_store.join(_stores_small(stores, keys), "store_id")
    m = _resum()
    g = joined.groupBy(*keys).agg(
        m["rows"].alias("transactions"),
        m["units"].alias("units_sold"),
        m["amount"].alias("revenue"),
        m["profit"].alias("profit"),
        exact_mean(m["amount"], m["amount_n"]).alias("avg_transaction"),
        exact_mean(m["margin"], m["margin_n"]).alias("avg_margin"),
    )
    ranked = g.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first())).cast("int"))
    return ranked.orderBy(F.col("revenue").desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys])


STORE_RANKING_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, g AS (
  SELECT s.store_name, s.city, s.region, s.state, count(*) AS transactions,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
         CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
         {R('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_transaction,
         {R('sum(f.profit_margin)', 'count(f.profit_margin)')} AS avg_margin
  FROM fact f JOIN stores s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.city, s.region, s.state)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue DESC NULLS FIRST
"""


def store_age_performance(facts: DataFrame, stores: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Stores (idle ones included) by (store_name, opened_date) with completed years of age at ``as_of``.

    ``as_of`` defaults to today; reports pin it so reruns agree.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    per_store = per_key(facts, "store_id")
    base = stores_parsed(stores).select("store_id", "store_name", "opened_date")
    joined = base.join(per_store, "store_id", "left")
    m = _resum()
    g = joined.groupBy("store_name", "opened_date").agg(
        F.coalesce(m["rows"], F.lit(0).cast("long")).alias("transactions"),
        m["amount"].alias("revenue"),
        m["profit"].alias("profit"),
    )
    return g.select(
        "store_name",
        "opened_date",
        completed_years(F.col("opened_date"), as_of_col).alias("store_age_years"),
        "transactions",
        "revenue",
        "profit",
    ).orderBy(
        F.col("store_age_years").desc_nulls_first(),
        F.col("store_name").asc_nulls_last(),
        F.col("opened_date").asc_nulls_last(),
    )


STORE_AGE_PERFORMANCE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, s AS (
  SELECT store_id, store_name, CAST(opened_date AS DATE) AS opened_date FROM stores),
g AS (
  SELECT s.store_name, s.opened_date, count(f.transaction_id) AS transactions,
         CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit
  FROM s LEFT JOIN fact f ON s.store_id = f.store_id
  GROUP BY s.store_name, s.opened_date)
SELECT store_name, opened_date,
       CAST(date_part('year', DATE '2025-01-01') - date_part('year', opened_date)
            - CASE WHEN (date_part('month', DATE '2025-01-01'), date_part('day', DATE '2025-01-01'))
                        < (date_part('month', opened_date), date_part('day', opened_date)) THEN 1 ELSE 0 END
            AS INTEGER) AS store_age_years,
       transactions, revenue, profit
FROM g ORDER BY store_age_years DESC NULLS FIRST
"""


# ---------------------------------------------------------------------------
# Customer reports


def segment_analysis(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: customers (buyers or not), transactions, revenue, mean sale, revenue share."""
    per_customer = per_key(facts, "customer_id")
    base = customers_once(customers).select("customer_id", "customer_segment")
    joined = base.join(per_customer, "customer_id", "left")
    m = _resum()
    g = joined.groupBy("customer_segment").agg(
        F.count("customer_id").alias("customers"),
        F.coalesce(m["rows"], F.lit(0).cast("long")).alias("transactions"),
        m["amount"].alias("revenue"),
        exact_mean(m["amount"], m["amount_n"]).alias("avg_transaction"),
    )
    return _with_share(g, "revenue", "revenue_share").orderBy(
        F.col("revenue").desc_nulls_first(), F.col("customer_segment").asc_nulls_last()
    )


SEGMENT_ANALYSIS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}, g AS (
  SELECT c.customer_segment, count(DISTINCT c.customer_id) AS customers, count(f.transaction_id) AS transactions,
         sum(f.total_amount) AS revenue, {R('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_transaction
  FROM cust c LEFT JOIN fact f ON c.customer_id = f.customer_id
  GROUP BY c.customer_segment)
SELECT customer_segment, customers, transactions, CAST(revenue AS DECIMAL(22,2)) AS revenue, avg_transaction,
       {R('revenue * 100', 'sum(revenue) OVER ()', num_scale=2, den_scale=2)} AS revenue_share
FROM g ORDER BY revenue DESC NULLS FIRST
"""


def top_customers(facts: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (customer_name, customer_segment, email) groups by spend."""
    keys = ["customer_name", "customer_segment", "email"]
    per_customer = per_key(facts, "customer_id")
    base = customers_once(customers).select("customer_id", *keys)
    joined = per_customer.join(base, "customer_id")
    m = _resum()
    g = joined.groupBy(*keys).agg(
        m["rows"].alias("total_purchases"),
        m["amount"].alias("total_spent"),
        exact_mean(m["amount"], m["amount_n"]).alias("avg_purchase"),
        F.max("_last").alias("last_purchase"),
    )
    return g.orderBy(F.col("total_spent").desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys]).limit(n)


TOP_CUSTOMERS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}
SELECT c.customer_name, c.customer_segment, c.email, count(*) AS total_purchases,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_spent,
       {R('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_purchase,
       max(f.transaction_date) AS last_purchase
FROM cust c JOIN fact f ON c.customer_id = f.customer_id
GROUP BY c.customer_name, c.customer_segment, c.email
ORDER BY total_spent DESC NULLS FIRST, customer_name ASC NULLS LAST, customer_segment ASC NULLS LAST,
         email ASC NULLS LAST
LIMIT 10
"""


def segment_lifetime_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: buyers and the means of per-buyer spend, purchases, mean sale and active days."""
    per_customer = per_key(facts, "customer_id").select(
        "customer_id",
        F.col("_amount").alias("total_spent"),
        F.col("_rows").alias("purchase_count"),
        # 13 decimals, so that the mean of means is rounded once, on a value that ties survive.
        F.try_divide(F.col("_amount").cast("decimal(18,2)"), F.col("_amount_n").cast("decimal(10,0)")).alias("avg_transaction"),
        F.datediff("_last", "_first").alias("days_active"),
    )
    base = customers_once(customers).select("customer_id", "customer_segment")
    joined = per_customer.join(base, "customer_id")
    g = joined.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.sum("total_spent"), F.count("total_spent")).alias("avg_lifetime_value"),
        round_ratio(F.sum("purchase_count"), F.count("purchase_count"), 2, 0, 0).alias("avg_purchases_per_customer"),
        F.round(F.avg("avg_transaction"), 2).cast("decimal(22,2)").alias("avg_transaction_value"),
        round_ratio(F.sum("days_active"), F.count("days_active"), 0, 0, 0).alias("avg_days_active"),
    )
    return g.orderBy(F.col("avg_lifetime_value").desc_nulls_first(), F.col("customer_segment").asc_nulls_last())


SEGMENT_LIFETIME_VALUE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}, pc AS (
  SELECT customer_id, sum(total_amount) AS total_spent, count(*) AS purchase_count,
         avg(CAST(total_amount AS DOUBLE)) AS avg_transaction,
         max(transaction_date) - min(transaction_date) AS days_active
  FROM fact GROUP BY customer_id)
SELECT c.customer_segment, count(*) AS customers,
       {R('sum(pc.total_spent)', 'count(pc.total_spent)')} AS avg_lifetime_value,
       {R('sum(pc.purchase_count)', 'count(pc.purchase_count)', num_scale=0)} AS avg_purchases_per_customer,
       CAST(round(avg(pc.avg_transaction), 2) AS DECIMAL(22,2)) AS avg_transaction_value,
       {R('sum(pc.days_active)', 'count(pc.days_active)', digits=0, num_scale=0)} AS avg_days_active
FROM pc JOIN cust c ON pc.customer_id = c.customer_id
GROUP BY c.customer_segment ORDER BY avg_lifetime_value DESC NULLS FIRST
"""


# ---------------------------------------------------------------------------
# Calendar and payment reports


def _period_report(facts: DataFrame, key: Column, name: str, with_profit: bool = True) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units_sold"),
        _sum_total("total_amount").alias("revenue"),
    ]
    if with_profit:
        aggs += [
            _sum_total("profit").alias("profit"),
            exact_mean(F.sum("profit_margin"), F.count("profit_margin")).alias("avg_margin"),
        ]
    return facts.groupBy(key.alias(name)).agg(*aggs).orderBy(F.col(name).asc_nulls_last())


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month: transactions, units, revenue, profit, mean row margin."""
    return _period_report(facts, F.date_format("transaction_date", "yyyy-MM"), "month")


MONTHLY_TREND_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       {R('sum(profit_margin)', 'count(profit_margin)')} AS avg_margin
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def yearly_performance(facts: DataFrame) -> DataFrame:
    """Per calendar year: transactions, units, revenue, profit, mean row margin."""
    return _period_report(facts, F.year("transaction_date"), "year")


YEARLY_PERFORMANCE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
       {R('sum(profit_margin)', 'count(profit_margin)')} AS avg_margin
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def daily_pattern(facts: DataFrame) -> DataFrame:
    """Per weekday (name padded to 9, Sunday = 0): transactions, units, revenue, mean sale."""
    d = F.col("transaction_date")
    return (
        facts.groupBy(padded_day_name(d).alias("day_of_week"), sunday_day_number(d).alias("day_number"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("long").alias("units_sold"),
            _sum_total("total_amount").alias("revenue"),
            exact_mean(F.sum("total_amount"), F.count("total_amount")).alias("avg_transaction"),
        )
        .orderBy(F.col("day_number").asc_nulls_last())
    )


DAILY_PATTERN_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}
SELECT rpad(dayname(transaction_date), 9, ' ') AS day_of_week,
       CAST(dayofweek(transaction_date) AS INTEGER) AS day_number,
       count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {R('sum(total_amount)', 'count(total_amount)')} AS avg_transaction
FROM fact GROUP BY 1, 2 ORDER BY 2 NULLS LAST
"""


def payment_distribution(facts: DataFrame) -> DataFrame:
    """Per payment method: transactions, revenue, mean sale, shares of transactions and revenue."""
    g = facts.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_total("total_amount").alias("revenue"),
        exact_mean(F.sum("total_amount"), F.count("total_amount")).alias("avg_transaction"),
    )
    all_rows = F.sum("transactions").over(Window.partitionBy())
    g = g.withColumn(
        "transaction_percentage", round_ratio(F.col("transactions") * F.lit(100), all_rows, 2, 0, 0)
    )
    return _with_share(g, "revenue", "revenue_percentage").orderBy(
        F.col("transactions").desc_nulls_first(), F.col("payment_method").asc_nulls_last()
    )


PAYMENT_DISTRIBUTION_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, g AS (
  SELECT payment_method, count(*) AS transactions, sum(total_amount) AS revenue,
         {R('sum(total_amount)', 'count(total_amount)')} AS avg_transaction
  FROM fact GROUP BY payment_method)
SELECT payment_method, transactions, CAST(revenue AS DECIMAL(22,2)) AS revenue, avg_transaction,
       {R('transactions * 100', 'sum(transactions) OVER ()', num_scale=0)} AS transaction_percentage,
       {R('revenue * 100', 'sum(revenue) OVER ()', num_scale=2, den_scale=2)} AS revenue_percentage
FROM g ORDER BY transactions DESC
"""
