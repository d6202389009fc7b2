"""What made a category's profit change from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small
from tillwise.functions.numeric import round_ratio, sql_round_ratio
from tillwise.operators.cleaning import WAREHOUSE_FACTS_SQL
from tillwise.sources.schemas import TOTAL

EFFECTS = ["profit_change", "volume_effect", "price_effect", "cost_effect", "range_effect"]


def profit_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly profit change per category, split into effects that add up to it.

    Columns: ``year, category, profit_change, volume_effect, price_effect,
    cost_effect, range_effect``. Last year's revenue and cost are scaled to
    this year's units: the scaled profit less last year's is the volume effect,
    what revenue and cost differ from their scaled values are the price and
    cost effects. Products without units in one of the years, and lines without
    a product, count as range effect. Lines without a date or amount are left
    out; unknown products have a null category. Every sale line counts for its
    own year and as last year's of the next, so one grouping pairs the years.
    """
    dated = facts.where("transaction_date IS NOT NULL AND total_amount IS NOT NULL")
    yearly = dated.groupBy("product_id", F.year("transaction_date").alias("sold")).agg(
        F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"), F.coalesce(F.sum("total_cost"), F.lit(0)).alias("cost")
    )
    both = yearly.withColumn("year", F.explode(F.array("sold", F.col("sold") + 1)))
    now = F.col("year") == F.col("sold")

    def total(column: str, current: bool, kind: str = "decimal(22,2)"):
        return F.sum(F.when(now if current else ~now, F.col(column)).otherwise(0)).cast(kind)

    paired = both.groupBy("year", "product_id").agg(
        *(total(c, True).alias(c) for c in ("revenue", "cost")),
        *(total(c, False).alias(f"last_{c}") for c in ("revenue", "cost")),
        total("units", True, "decimal(14,0)").alias("units"),
        total("units", False, "decimal(14,0)").alias("last_units"),
        F.max(now).alias("has_now"),
        F.max(~now).alias("has_last"),
    )
    compared = F.coalesce(F.col("product_id").isNotNull() & (F.col("units") > 0) & (F.col("last_units") > 0), F.lit(False))
    scaled = {f"scaled_{c}": round_ratio(F.col(f"last_{c}") * F.col("units"), F.col("last_units")) for c in ("revenue", "cost")}
    change = F.col("revenue") - F.col("cost") - F.col("last_revenue") + F.col("last_cost")
    effects = paired.withColumns(scaled).select(
        "year",
        "product_id",
        "has_now",
        "has_last",
        change.alias("profit_change"),
        F.when(compared, F.expr("scaled_revenue - scaled_cost - last_revenue + last_cost")).otherwise(0).alias("volume_effect"),
        F.when(compared, F.expr("revenue - scaled_revenue")).otherwise(0).alias("price_effect"),
        F.when(compared, F.expr("scaled_cost - cost")).otherwise(0).alias("cost_effect"),
        F.when(compared, 0).otherwise(change).alias("range_effect"),
    )
    named = effects.join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in EFFECTS]
    by_category = named.groupBy("year", "category").agg(*sums, F.max("has_now").alias("has_now"), F.max("has_last").alias("has_last"))
    years = by_category.groupBy("year").agg(F.max("has_now").alias("now"), F.max("has_last").alias("last")).where("now AND last")
    return by_category.join(F.broadcast(years), "year", "left_semi").select("year", "category", *EFFECTS)


PROFIT_BRIDGE_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL},
y AS (
  SELECT year(transaction_date) AS year, product_id, sum(quantity) AS units, sum(total_amount) AS revenue, coalesce(sum(total_cost), 0) AS cost
  FROM fact WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2),
k AS (SELECT year, product_id FROM y UNION SELECT year + 1, product_id FROM y),
p AS (
  SELECT k.year, k.product_id, coalesce(n.units, 0) AS u, coalesce(n.revenue, 0) AS r, coalesce(n.cost, 0) AS c,
         coalesce(l.units, 0) AS lu, coalesce(l.revenue, 0) AS lr, coalesce(l.cost, 0) AS lc
  FROM k LEFT JOIN y n ON n.year = k.year AND n.product_id IS NOT DISTINCT FROM k.product_id
  LEFT JOIN y l ON l.year = k.year - 1 AND l.product_id IS NOT DISTINCT FROM k.product_id
  WHERE k.year IN (SELECT year FROM y) AND k.year - 1 IN (SELECT year FROM y)),
s AS (
  SELECT *, coalesce(product_id IS NOT NULL AND u > 0 AND lu > 0, false) AS same,
         {sql_round_ratio('lr * u', 'lu')} AS sr, {sql_round_ratio('lc * u', 'lu')} AS sc
  FROM p)
SELECT CAST(s.year AS INTEGER) AS year, category, CAST(sum(r - c - lr + lc) AS DECIMAL(22,2)) AS profit_change,
       CAST(sum(CASE WHEN same THEN sr - sc - lr + lc ELSE 0 END) AS DECIMAL(22,2)) AS volume_effect,
       CAST(sum(CASE WHEN same THEN r - sr ELSE 0 END) AS DECIMAL(22,2)) AS price_effect,
       CAST(sum(CASE WHEN same THEN sc - c ELSE 0 END) AS DECIMAL(22,2)) AS cost_effect,
       CAST(sum(CASE WHEN same THEN 0 ELSE r - c - lr + lc END) AS DECIMAL(22,2)) AS range_effect
FROM s LEFT JOIN products USING (product_id) GROUP BY s.year, category
"""
