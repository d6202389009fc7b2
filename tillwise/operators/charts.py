"""Chart-ready aggregates for the dashboard panels.

Each function returns the small table behind one panel; binning and
label alignment happen on the executors, so only panel-sized results ever
leave the cluster. NULL group keys are left out unless a panel says
otherwise. Inputs are cleaned fact rows (discounts filled).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.bands import (
    WEEKDAYS,
    discount_bin_order,
    discount_labels,
    margin_status,
    season,
    season_labels,
    size_labels,
    transaction_size,
    weekday_labels,
)
from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import as_double_ratio, round_ratio, sql_round_ratio as R
from tillwise.operators.cleaning import CLEAN_FACTS_SQL, CUSTOMERS_ONCE_SQL, customers_once
from tillwise.operators.features import margin_pct_expr, sql_discount_label, sql_discount_order
from tillwise.operators.quantiles import distinct_counts, quantiles_of_counts
from tillwise.operators.summaries import segment_buyers
from tillwise.sources.schemas import TOTAL
from tillwise.sources.workspace import checkpointed


# Target margin drawn on the category margin chart, in percent.
MARGIN_TARGET = 35


def _money(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


# ---------------------------------------------------------------------------
# Time series


def monthly_series(facts: DataFrame) -> DataFrame:
    """Revenue, profit and transactions per month start; undated rows left out."""
    dated = facts.filter(F.col("transaction_date").isNotNull())
    return (
        dated.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(_money("total_amount").alias("revenue"), _money("profit").alias("profit"), F.count(F.lit(1)).alias("transactions"))
        .orderBy("month")
    )


MONTHLY_SERIES_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS profit, count(*) AS transactions
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def quarterly_series(facts: DataFrame) -> DataFrame:
    """Revenue and profit per (year, quarter), labelled like '2022-Q1'."""
    d = F.col("transaction_date")
    g = facts.filter(d.isNotNull()).groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
    return (
        g.agg(_money("total_amount").alias("revenue"), _money("profit").alias("profit"))
        .select(
            "year",
            "quarter",
            F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias("quarter_label"),
            "revenue",
            "profit",
        )
        .orderBy("year", "quarter")
    )


QUARTERLY_SERIES_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       CAST(year(transaction_date) AS VARCHAR) || '-Q' || CAST(quarter(transaction_date) AS VARCHAR) AS quarter_label,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def weekday_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and transactions for Monday..Sunday; a day without rows has NULLs."""
    spark = facts.sparkSession
    d = F.col("transaction_date")
    g = facts.filter(d.isNotNull()).groupBy(F.weekday(d).alias("day_order")).agg(
        _money("total_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    return (
        weekday_labels(spark)
        .join(g, "day_order", "left")
        .select("day_name", "day_order", "revenue", "transactions")
        .orderBy("day_order")
    )


WEEKDAY_REVENUE_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT isodow(transaction_date) - 1 AS d, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM (VALUES {', '.join(f"('{n}', {i})" for i, n in enumerate(WEEKDAYS))}) t(day_name, day_order))
SELECT l.day_name, CAST(l.day_order AS INTEGER) AS day_order, g.revenue, g.transactions
FROM l LEFT JOIN g ON l.day_order = g.d ORDER BY l.day_order
"""


def season_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and profit per season (Spring, Summer, Fall, Winter); undated rows count as Fall."""
    spark = facts.sparkSession
    g = facts.groupBy(season(F.month("transaction_date")).alias("season")).agg(
        _money("total_amount").alias("revenue"), _money("profit").alias("profit")
    )
    return season_labels(spark).join(g, "season", "left").select("season", "season_order", "revenue", "profit").orderBy(
        "season_order"
    )


SEASON_REVENUE_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
  FROM fact GROUP BY 1),
l AS (SELECT * FROM (VALUES ('Spring', 1), ('Summer', 2), ('Fall', 3), ('Winter', 4)) t(season, season_order))
SELECT l.season, CAST(l.season_order AS INTEGER) AS season_order, g.revenue, g.profit
FROM l LEFT JOIN g ON l.season = g.season ORDER BY l.season_order
"""


# ---------------------------------------------------------------------------
# Products, stores, regions and segments


def _per_key(facts: DataFrame, key: str) -> DataFrame:
    return facts.filter(F.col(key).isNotNull()).groupBy(key).agg(
        _money("total_amount").alias("_amount"),
        _money("profit").alias("_profit"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("quantity").cast("long").alias("_units"),
        _money("unit_price").alias("_price"),
        F.count("unit_price").alias("_price_n"),
    )


def _by_attribute(facts: DataFrame, dim: DataFrame, key: str, attr: str) -> DataFrame:
    """Per-key roll-up joined to one attribute of a bounded dimension; NULL attribute left out."""
    attrs = broadcast_if_small(dim.select(key, attr))
    return _per_key(facts, key).join(attrs, key).filter(F.col(attr).isNotNull())


def category_margin(facts: DataFrame, products: DataFrame, target: int = MARGIN_TARGET) -> DataFrame:
    """Profit over revenue per category (2 places) with a traffic-light status and the target."""
    g = _by_attribute(facts, products, "product_id", "category").groupBy("category").agg(
        F.sum("_profit").cast(TOTAL).alias("profit"), F.sum("_amount").cast(TOTAL).alias("revenue")
    )
    margin = round_ratio(F.col("profit") * 100, F.col("revenue"), 2, num_scale=2, den_scale=2)
    return (
        g.withColumn("profit_margin", margin)
        .withColumn("status", margin_status(F.col("profit_margin")))
        .withColumn("target", F.lit(target).cast("int"))
        .orderBy(F.col("profit_margin").desc_nulls_last(), F.col("category"))
    )


CATEGORY_MARGIN_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT p.category, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fact f LEFT JOIN products p ON f.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY p.category),
m AS (SELECT *, {R('profit * 100', 'revenue', num_scale=2, den_scale=2)} AS profit_margin FROM g)
SELECT *, CASE WHEN profit_margin > 40 THEN 'green' WHEN profit_margin > 30 THEN 'orange' ELSE 'red' END AS status,
       CAST(35 AS INTEGER) AS target
FROM m ORDER BY profit_margin DESC NULLS LAST
"""


def top_product_names(facts: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest revenue, listed smallest first for a bar chart."""
    g = _by_attribute(facts, products, "product_id", "product_name").groupBy("product_name").agg(
        F.sum("_amount").cast(TOTAL).alias("revenue")
    )
    top = g.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name")).limit(n)
    return top.orderBy(F.col("revenue").asc_nulls_first(), F.col("product_name").desc())


TOP_PRODUCT_NAMES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT p.product_name, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fact f LEFT JOIN products p ON f.product_id = p.product_id
  WHERE p.product_name IS NOT NULL GROUP BY p.product_name
  ORDER BY revenue DESC NULLS LAST, product_name LIMIT 10)
SELECT * FROM g ORDER BY revenue ASC NULLS FIRST, product_name DESC
"""


def price_vs_profit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name: mean unit price over its sale lines, total profit and units."""
    g = _by_attribute(facts, products, "product_id", "product_name").groupBy("product_name").agg(
        as_double_ratio(F.sum("_price"), F.sum("_price_n")).alias("avg_unit_price"),
        F.sum("_profit").cast(TOTAL).alias("profit"),
        F.sum("_units").cast("long").alias("units"),
    )
    return g.orderBy("product_name")


PRICE_VS_PROFIT_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT p.product_name, avg(CAST(f.unit_price AS DOUBLE)) AS avg_unit_price,
       CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact f LEFT JOIN products p ON f.product_id = p.product_id
WHERE p.product_name IS NOT NULL GROUP BY p.product_name ORDER BY p.product_name
"""


def top_stores(facts: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """Revenue and profit of the ``n`` store names with the highest revenue."""
    g = _by_attribute(facts, stores, "store_id", "store_name").groupBy("store_name").agg(
        F.sum("_amount").cast(TOTAL).alias("revenue"), F.sum("_profit").cast(TOTAL).alias("profit")
    )
    return g.orderBy(F.col("revenue").desc_nulls_last(), F.col("store_name")).limit(n)


TOP_STORES_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT s.store_name, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit
FROM fact f LEFT JOIN stores s ON f.store_id = s.store_id
WHERE s.store_name IS NOT NULL GROUP BY s.store_name ORDER BY revenue DESC NULLS LAST, store_name LIMIT 10
"""


def _share_1(part: str, whole: Column) -> Column:
    return round_ratio(F.col(part) * 100, whole, 1, num_scale=0, den_scale=0, precision=5)


def region_share(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Transactions per region and their percentage (1 place) of rows with a known region."""
    g = _by_attribute(facts, stores, "store_id", "region").groupBy("region").agg(
        F.sum("_rows").cast("long").alias("transactions")
    )
    from pyspark.sql import Window

    return g.withColumn("share_pct", _share_1("transactions", F.sum("transactions").over(Window.partitionBy()))).orderBy(
        F.col("transactions").desc(), "region"
    )


REGION_SHARE_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT s.region, count(*) AS transactions
  FROM fact f LEFT JOIN stores s ON f.store_id = s.store_id WHERE s.region IS NOT NULL GROUP BY s.region)
SELECT region, transactions,
       {R('transactions * 100', 'sum(transactions) OVER ()', digits=1, num_scale=0, precision=5)} AS share_pct
FROM g ORDER BY transactions DESC
"""


def region_category_matrix(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue of every (region, category) pair seen in the sales, 0 where a pair has none.

    The grid is generated from the distinct regions and categories (both come
    from bounded master tables) by two ``explode`` steps, then left-joined to
    the sums, so no join fans out.
    """
    cats = broadcast_if_small(products.select("product_id", "category"))
    regs = broadcast_if_small(stores.select("store_id", "region"))
    pairs = (
        facts.filter(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("product_id", "store_id")
        .agg(_money("total_amount").alias("_amount"))
        .join(cats, "product_id")
        .join(regs, "store_id")
        .filter(F.col("region").isNotNull() & F.col("category").isNotNull())
    )
    sums = checkpointed(pairs.groupBy("region", "category").agg(F.sum("_amount").cast(TOTAL).alias("revenue")))
    grid = (
        sums.agg(F.collect_set("region").alias("_r"), F.collect_set("category").alias("_c"))
        .select(F.explode("_r").alias("region"), "_c")
        .select("region", F.explode("_c").alias("category"))
    )
    return (
        grid.join(sums, ["region", "category"], "left")
        .select("region", "category", F.coalesce("revenue", F.lit(0).cast(TOTAL)).alias("revenue"))
        .orderBy("region", "category")
    )


REGION_CATEGORY_MATRIX_SQL = f"""
WITH {CLEAN_FACTS_SQL}, rows AS (
  SELECT s.region, p.category, f.total_amount
  FROM fact f JOIN stores s ON f.store_id = s.store_id JOIN products p ON f.product_id = p.product_id
  WHERE s.region IS NOT NULL AND p.category IS NOT NULL),
sums AS (SELECT region, category, sum(total_amount) AS revenue FROM rows GROUP BY 1, 2),
grid AS (SELECT r.region, c.category FROM (SELECT DISTINCT region FROM rows) r, (SELECT DISTINCT category FROM rows) c)
SELECT g.region, g.category, CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM grid g LEFT JOIN sums s ON g.region = s.region AND g.category = s.category ORDER BY 1, 2
"""


def segment_share(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers per segment and their percentage (1 place)."""
    from pyspark.sql import Window

    g = segment_buyers(facts, customers).select("customer_segment", "buyers")
    return g.withColumn("share_pct", _share_1("buyers", F.sum("buyers").over(Window.partitionBy()))).orderBy(
        F.col("buyers").desc(), "customer_segment"
    )


SEGMENT_SHARE_SQL = f"""
WITH {CLEAN_FACTS_SQL}, {CUSTOMERS_ONCE_SQL}, g AS (
  SELECT c.customer_segment, count(DISTINCT f.customer_id) AS buyers
  FROM fact f JOIN cust c ON f.customer_id = c.customer_id
  WHERE c.customer_segment IS NOT NULL GROUP BY c.customer_segment)
SELECT customer_segment, buyers,
       {R('buyers * 100', 'sum(buyers) OVER ()', digits=1, num_scale=0, precision=5)} AS share_pct
FROM g ORDER BY buyers DESC
"""


def payment_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and transactions per payment method, smallest revenue first."""
    return (
        facts.filter(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(_money("total_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("revenue").asc_nulls_first(), "payment_method")
    )


PAYMENT_REVENUE_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT payment_method, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
FROM fact WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY revenue ASC NULLS FIRST
"""


# ---------------------------------------------------------------------------
# Bands and bins


def size_distribution(facts: DataFrame) -> DataFrame:
    """Transactions per size band, Small to Very Large; an empty band has NULL."""
    spark = facts.sparkSession
    g = facts.groupBy(transaction_size(F.col("total_amount")).alias("transaction_size")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    return size_labels(spark).join(g, "transaction_size", "left").select(
        "transaction_size", "size_order", "transactions"
    ).orderBy("size_order")


SIZE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium'
              WHEN total_amount < 500 THEN 'Large' ELSE 'Very Large' END AS transaction_size, count(*) AS transactions
  FROM fact GROUP BY 1),
l AS (SELECT * FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3), ('Very Large', 4)) t(transaction_size, size_order))
SELECT l.transaction_size, CAST(l.size_order AS INTEGER) AS size_order, g.transactions
FROM l LEFT JOIN g ON l.transaction_size = g.transaction_size ORDER BY l.size_order
"""


def _discount_bins(facts: DataFrame) -> DataFrame:
    return facts.withColumn("bin_order", discount_bin_order(F.col("discount_pct"))).filter(F.col("bin_order").isNotNull())


def discount_distribution(facts: DataFrame) -> DataFrame:
    """Transactions per discount bin in bin order; an empty bin has 0."""
    spark = facts.sparkSession
    g = _discount_bins(facts).groupBy("bin_order").agg(F.count(F.lit(1)).alias("transactions"))
    return (
        discount_labels(spark)
        .join(g, "bin_order", "left")
        .select("discount_range", "bin_order", F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"))
        .orderBy("bin_order")
    )


_DISCOUNT_LABELS_SQL = """(VALUES ('No Discount', 1), ('1-5%', 2), ('6-10%', 3), ('11-15%', 4), ('16-20%', 5),
       ('21%+', 6)) t(discount_range, bin_order)"""

DISCOUNT_DISTRIBUTION_SQL = f"""
WITH {CLEAN_FACTS_SQL}, g AS (
  SELECT {sql_discount_order('discount_pct')} AS b, count(*) AS n FROM fact GROUP BY 1),
l AS (SELECT * FROM {_DISCOUNT_LABELS_SQL})
SELECT l.discount_range, CAST(l.bin_order AS INTEGER) AS bin_order, coalesce(g.n, 0) AS transactions
FROM l LEFT JOIN g ON l.bin_order = g.b ORDER BY l.bin_order
"""


def discount_impact(facts: DataFrame) -> DataFrame:
    """Per discount bin: mean margin percent, revenue and transactions, plus the overall mean margin.

    One pass: rows outside the bins form a NULL-bin group that counts toward
    the overall mean and is dropped by the label join.
    """
    spark = facts.sparkSession
    with_margin = facts.withColumn("_m", margin_pct_expr()).withColumn("bin_order", discount_bin_order(F.col("discount_pct")))
    g = checkpointed(
        with_margin.groupBy("bin_order").agg(
            F.sum("_m").alias("_msum"),
            F.count("_m").alias("_mn"),
            _money("total_amount").alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    overall = g.agg(as_double_ratio(F.sum("_msum"), F.sum("_mn")).alias("overall_avg_margin"))
    per_bin = g.filter(F.col("bin_order").isNotNull()).withColumn("avg_margin", as_double_ratio(F.col("_msum"), F.col("_mn")))
    return (
        discount_labels(spark)
        .join(per_bin, "bin_order", "left")
        .crossJoin(F.broadcast(overall))
        .select(
            "discount_range",
            "bin_order",
            "avg_margin",
            F.coalesce("revenue", F.lit(0).cast(TOTAL)).alias("revenue"),
            F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"),
            "overall_avg_margin",
        )
        .orderBy("bin_order")
    )


_MARGIN_SQL = R("profit * 100", "total_amount", num_scale=2, den_scale=2)

DISCOUNT_IMPACT_SQL = f"""
WITH {CLEAN_FACTS_SQL}, m AS (SELECT *, {_MARGIN_SQL} AS pm FROM fact),
g AS (
  SELECT {sql_discount_order('discount_pct')} AS b, avg(CAST(pm AS DOUBLE)) AS avg_margin,
         sum(total_amount) AS revenue, count(*) AS n
  FROM m GROUP BY 1),
o AS (SELECT avg(CAST(pm AS DOUBLE)) AS overall_avg_margin FROM m),
l AS (SELECT * FROM {_DISCOUNT_LABELS_SQL})
SELECT l.discount_range, CAST(l.bin_order AS INTEGER) AS bin_order, g.avg_margin,
       CAST(coalesce(g.revenue, 0) AS DECIMAL(22,2)) AS revenue, coalesce(g.n, 0) AS transactions, o.overall_avg_margin
FROM l LEFT JOIN g ON l.bin_order = g.b, o ORDER BY l.bin_order
"""


# ---------------------------------------------------------------------------
# Histograms


def histogram_of_counts(counted: DataFrame, value_col: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width histogram from distinct values and their multiplicity ``_n``.

    ``bin`` 1..bins, ``bin_start``, ``bin_end`` and the count. Bins are
    left-closed, the last bin also holds the maximum, empty bins are kept with
    0, and a constant column is widened to [v - 0.5, v + 0.5]. The range is
    fetched as two scalars; the binning then runs on the distinct-value table,
    so no pass over the rows is needed.
    """
    spark = counted.sparkSession
    v = F.col(value_col).cast("double")
    row = counted.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if row is None or row["lo"] is None:
        lo_val, hi_val = -0.5, 0.5
    elif row["hi"] > row["lo"]:
        lo_val, hi_val = float(row["lo"]), float(row["hi"])
    else:
        lo_val, hi_val = float(row["lo"]) - 0.5, float(row["hi"]) + 0.5
    lo, w = F.lit(lo_val), F.lit((hi_val - lo_val) / bins)
    guess = F.floor((v - lo) / w)
    fixed = F.when(v < lo + guess * w, guess - 1).when(v >= lo + (guess + 1) * w, guess + 1).otherwise(guess)
    idx = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1
    counts = counted.groupBy(idx.cast("int").alias("bin")).agg(F.sum("_n").cast("long").alias(count_name))
    labels = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return labels.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name),
    )


def _sql_histogram(values_sql: str, bins: int, count_name: str, extra_sql: str, extra_name: str) -> str:
    return f"""
vals AS ({values_sql}),
r0 AS (SELECT min(v) AS mn, max(v) AS mx FROM vals),
r AS (SELECT CASE WHEN mx > mn THEN mn ELSE mn - 0.5 END AS lo, CASE WHEN mx > mn THEN mx ELSE mx + 0.5 END AS hi FROM r0),
rw AS (SELECT lo, (hi - lo) / {bins} AS w FROM r),
g0 AS (SELECT v, floor((v - lo) / w) AS guess, lo, w FROM vals, rw),
g1 AS (SELECT CASE WHEN v < lo + guess * w THEN guess - 1 WHEN v >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END AS i
       FROM g0),
c AS (SELECT CAST(least(greatest(i, 0), {bins - 1}) + 1 AS INTEGER) AS bin, count(*) AS n FROM g1 GROUP BY 1),
x AS ({extra_sql})
SELECT CAST(b.bin AS INTEGER) AS bin, rw.lo + (b.bin - 1) * rw.w AS bin_start, rw.lo + b.bin * rw.w AS bin_end,
       coalesce(c.n, 0) AS {count_name}, x.{extra_name}
FROM range(1, {bins + 1}) b(bin) CROSS JOIN rw LEFT JOIN c ON c.bin = b.bin CROSS JOIN x ORDER BY 1
"""


LTV_BINS = 30
MARGIN_BINS = 50


def customer_lifetime_values(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime value of each known customer with at least one non-null amount."""
    per_customer = facts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _money("total_amount").alias("lifetime_value")
    )
    known = customers_once(customers).select("customer_id")
    return per_customer.join(known, "customer_id").filter(F.col("lifetime_value").isNotNull())


def ltv_histogram(facts: DataFrame, customers: DataFrame, bins: int = LTV_BINS) -> DataFrame:
    """Equal-width histogram of customer lifetime value with the median on every row."""
    counted = distinct_counts(customer_lifetime_values(facts, customers), "lifetime_value")
    hist = histogram_of_counts(counted, "lifetime_value", bins, "customers")
    median = quantiles_of_counts(counted, "lifetime_value", [0.5], ["median_ltv"])
    return hist.crossJoin(F.broadcast(median)).orderBy("bin")


LTV_HISTOGRAM_SQL = f"""
WITH {CLEAN_FACTS_SQL}, {CUSTOMERS_ONCE_SQL},
{_sql_histogram(
    "SELECT CAST(sum(f.total_amount) AS DOUBLE) AS v FROM fact f JOIN cust c ON f.customer_id = c.customer_id "
    "GROUP BY f.customer_id HAVING sum(f.total_amount) IS NOT NULL",
    LTV_BINS, "customers", "SELECT quantile_cont(v, 0.5) AS median_ltv FROM vals", "median_ltv")}
"""


def margin_histogram(facts: DataFrame, bins: int = MARGIN_BINS) -> DataFrame:
    """Equal-width histogram of row margin percent with the mean margin on every row."""
    counted = distinct_counts(facts.select(margin_pct_expr().alias("m")), "m")
    hist = histogram_of_counts(counted, "m", bins, "transactions")
    mean = counted.agg(as_double_ratio(F.sum(F.col("m") * F.col("_n")), F.sum("_n")).alias("mean_margin"))
    return hist.crossJoin(F.broadcast(mean)).orderBy("bin")


MARGIN_HISTOGRAM_SQL = f"""
WITH {CLEAN_FACTS_SQL},
{_sql_histogram(
    f"SELECT CAST({_MARGIN_SQL} AS DOUBLE) AS v FROM fact WHERE {_MARGIN_SQL} IS NOT NULL",
    MARGIN_BINS, "transactions", "SELECT avg(v) AS mean_margin FROM vals", "mean_margin")}
"""


def region_category_grid(matrix: DataFrame) -> DataFrame:
    """The region by category grid view of :func:`region_category_matrix`: one row per region,
    one column per category (categories come from the matrix, a bounded set)."""
    return matrix.groupBy("region").pivot("category").agg(F.first("revenue")).orderBy("region")
