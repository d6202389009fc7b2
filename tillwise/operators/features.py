"""Row-level features of cleaned sale lines and products.

All of these are narrow projections: they run inside the scan stage (after
the de-duplication shuffle for sale lines) and add no exchange of their own,
except :func:`price_lines`, which joins the bounded products table by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillwise.functions.bands import discount_bin_order, discount_range, margin_category, season, transaction_size
from tillwise.functions.calendar import calendar_columns
from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import round_ratio, round_row_ratio, sql_round_ratio as R
from tillwise.operators.cleaning import CLEAN_FACTS_SQL

MONEY = "decimal(12,2)"


def margin_pct_expr(profit: str = "profit", amount: str = "total_amount"):
    """round(100 * profit / amount, 2) half away from zero; NULL when amount is 0 or NULL."""
    return round_row_ratio(F.col(profit) * F.lit(100), F.col(amount), 2, num_scale=2, den_scale=2)


def price_lines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Re-price sale lines from unit price, quantity, discount percent and product cost.

    discount = round(price * q * pct / 100, 2); amount = price * q - discount;
    cost = unit_cost * q; profit = amount - cost; margin = round(100 * profit /
    amount, 2), NULL when the amount is 0. Lines whose product is unknown drop out.
    """
    costs = broadcast_if_small(products.select("product_id", "unit_cost"))
    p, q = F.col("unit_price"), F.col("quantity")
    pct = F.coalesce(F.col("discount_pct"), F.lit(0))
    gross = p * q
    lines = facts.select("transaction_id", "product_id", "unit_price", "quantity", "discount_pct").join(costs, "product_id")
    priced = lines.select(
        "transaction_id",
        round_ratio(gross * pct, F.lit(100), 2, num_scale=4, den_scale=0, precision=12).alias("discount_amount"),
        gross.alias("_gross"),
        (F.col("unit_cost") * q).cast(MONEY).alias("total_cost"),
    )
    priced = priced.withColumn("total_amount", (F.col("_gross") - F.col("discount_amount")).cast(MONEY))
    priced = priced.withColumn("profit", (F.col("total_amount") - F.col("total_cost")).cast(MONEY))
    return priced.select(
        "transaction_id",
        "discount_amount",
        "total_amount",
        "total_cost",
        "profit",
        margin_pct_expr().cast(MONEY).alias("profit_margin"),
    )


PRICE_LINES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, l AS (
  SELECT f.transaction_id, f.unit_price * f.quantity AS gross, f.discount_pct AS pct, f.quantity,
         p.unit_cost
  FROM fact f JOIN products p ON f.product_id = p.product_id),
d AS (
  SELECT transaction_id, {R('gross * pct', '100', num_scale=4, precision=12)} AS discount_amount, gross,
         CAST(unit_cost * quantity AS DECIMAL(12,2)) AS total_cost
  FROM l),
t AS (SELECT *, CAST(gross - discount_amount AS DECIMAL(12,2)) AS total_amount FROM d)
SELECT transaction_id, discount_amount, total_amount, total_cost,
       CAST(total_amount - total_cost AS DECIMAL(12,2)) AS profit,
       CAST({R('(total_amount - total_cost) * 100', 'total_amount', num_scale=2, den_scale=2)} AS DECIMAL(12,2))
         AS profit_margin
FROM t
"""


def calendar_features(facts: DataFrame) -> DataFrame:
    """transaction_id with year, month, month_name, quarter, day_of_week (Monday 0),
    day_name, ISO week_of_year and is_weekend, all from transaction_date."""
    cols = calendar_columns(F.col("transaction_date"))
    return facts.select("transaction_id", *[c.alias(n) for n, c in cols.items()])


CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month, monthname(transaction_date) AS month_name,
       CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week, dayname(transaction_date) AS day_name,
       CAST(weekofyear(transaction_date) AS INTEGER) AS week_of_year,
       CAST(coalesce(isodow(transaction_date) IN (6, 7), false) AS INTEGER) AS is_weekend
FROM fact
"""


def season_labels(facts: DataFrame) -> DataFrame:
    """transaction_id, month of the sale date and its season (NULL month is Fall)."""
    month = F.month("transaction_date")
    return facts.select("transaction_id", month.alias("month"), season(month).alias("season"))


SEASON_LABELS_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id, CAST(month(transaction_date) AS INTEGER) AS month,
       CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM fact
"""


def sale_metrics(facts: DataFrame) -> DataFrame:
    """transaction_id, profit_margin_pct, revenue_per_unit (both 2 places) and 0/1 discount_given."""
    return facts.select(
        "transaction_id",
        margin_pct_expr().alias("profit_margin_pct"),
        round_row_ratio(F.col("total_amount"), F.col("quantity"), 2, num_scale=2, den_scale=0).alias("revenue_per_unit"),
        F.coalesce(F.col("discount_pct") > 0, F.lit(False)).cast("int").alias("discount_given"),
    )


SALE_METRICS_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id,
       {R('profit * 100', 'total_amount', num_scale=2, den_scale=2)} AS profit_margin_pct,
       {R('total_amount', 'quantity')} AS revenue_per_unit,
       CAST(coalesce(discount_pct > 0, false) AS INTEGER) AS discount_given
FROM fact
"""


def transaction_size_band(facts: DataFrame) -> DataFrame:
    """transaction_id, total_amount and its size band."""
    return facts.select("transaction_id", "total_amount", transaction_size(F.col("total_amount")).alias("transaction_size"))


TRANSACTION_SIZE_BAND_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id, total_amount,
       CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium'
            WHEN total_amount < 500 THEN 'Large' ELSE 'Very Large' END AS transaction_size
FROM fact
"""


def product_margin_expr():
    """List-price margin percent of a product, 2 places; NULL when the price is 0."""
    return round_row_ratio(
        (F.col("unit_price") - F.col("unit_cost")) * F.lit(100), F.col("unit_price"), 2, num_scale=2, den_scale=2
    )


def product_margin_bands(products: DataFrame) -> DataFrame:
    """product_id, list-price margin percent and its band (from the rounded value)."""
    m = product_margin_expr()
    return products.select("product_id", m.alias("margin_pct")).withColumn(
        "margin_category", margin_category(F.col("margin_pct"))
    )


PRODUCT_MARGIN_SQL = R("(unit_price - unit_cost) * 100", "unit_price", num_scale=2, den_scale=2)

PRODUCT_MARGIN_BANDS_SQL = f"""
WITH m AS (SELECT product_id, {PRODUCT_MARGIN_SQL} AS margin_pct FROM products)
SELECT product_id, margin_pct,
       CASE WHEN margin_pct < 30 THEN 'Low Margin' WHEN margin_pct < 50 THEN 'Medium Margin'
            ELSE 'High Margin' END AS margin_category
FROM m
"""


def discount_range_bins(facts: DataFrame) -> DataFrame:
    """transaction_id, discount_pct and its discount chart bin label and number."""
    pct = F.col("discount_pct")
    return facts.select(
        "transaction_id", "discount_pct", discount_range(pct).alias("discount_range"), discount_bin_order(pct).alias("bin_order")
    )


DISCOUNT_BIN_SQL = """CASE WHEN {p} < 0 OR {p} > 100 THEN NULL WHEN {p} <= 5 THEN {a} WHEN {p} <= 10 THEN {b}
            WHEN {p} <= 15 THEN {c} WHEN {p} <= 20 THEN {d} WHEN {p} <= 30 THEN {e} WHEN {p} <= 100 THEN {f} END"""


def sql_discount_label(p: str) -> str:
    return DISCOUNT_BIN_SQL.format(
        p=p, a="'No Discount'", b="'1-5%'", c="'6-10%'", d="'11-15%'", e="'16-20%'", f="'21%+'"
    )


def sql_discount_order(p: str) -> str:
    return DISCOUNT_BIN_SQL.format(p=p, a=1, b=2, c=3, d=4, e=5, f=6)


DISCOUNT_RANGE_BINS_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id, discount_pct, {sql_discount_label('discount_pct')} AS discount_range,
       CAST({sql_discount_order('discount_pct')} AS INTEGER) AS bin_order
FROM fact
"""


def profit_reconciliation(facts: DataFrame, tolerance: float = 0.01) -> tuple[DataFrame, Observation]:
    """Recompute profit as total_amount - total_cost and flag gaps above ``tolerance``.

    Returns the rows and an ``Observation`` whose ``mismatches`` metric holds
    the number of flagged rows once the rows have been computed.
    """
    calc = (F.col("total_amount") - F.col("total_cost")).cast("decimal(13,2)")
    rows = facts.select("transaction_id", "profit", calc.alias("calculated_profit")).withColumn(
        "mismatch", F.abs(F.col("profit") - F.col("calculated_profit")) > F.lit(tolerance).cast("decimal(5,2)")
    )
    obs = Observation("profit_reconciliation")
    return rows.observe(obs, F.count_if(F.col("mismatch")).alias("mismatches")), obs


PROFIT_RECONCILIATION_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT transaction_id, profit, CAST(total_amount - total_cost AS DECIMAL(13,2)) AS calculated_profit,
       abs(profit - (total_amount - total_cost)) > 0.01 AS mismatch
FROM fact
"""
