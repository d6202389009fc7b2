"""Returned units traced back to the purchases they came from.

Purchased units of a customer and product form a line, earliest first, and
returns take units off its front. Where a return starts and ends on that line
follows from running sums, so no row waits for another: the stock left after
each sale line is its running balance less the lowest balance so far (or less
nothing, if that was never below zero). Returns and purchases whose stretches
of the line overlap belong together. The line is cut into short blocks, so even
an account with very many purchases of one product is joined in small pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import WAREHOUSE_FACTS_SQL
from tillwise.sources.workspace import checkpointed

#: Units of the line of purchases that are joined at once.
BLOCK_UNITS = 64

ITEM = ["customer_id", "product_id"]


def _placed(lines: DataFrame) -> DataFrame:
    """Sale lines with ``matched`` units and the place ``start`` to ``stop`` that they take on the line of purchases.

    Sums run within a day first; days are then summed up, at most one row per
    item and day, so no item's sale lines are sorted in one task.
    """
    day = [*ITEM, "transaction_date"]
    so_far = Window.partitionBy(*day).orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*day).orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    running = lines.withColumn("balance", F.sum("quantity").over(so_far)).withColumns(
        {
            "bought": F.sum(F.greatest("quantity", F.lit(0))).over(so_far),
            "lowest": F.min("balance").over(so_far),
            "lowest_before": F.min("balance").over(before),
        }
    )
    stored = checkpointed(running)
    days = stored.groupBy(*day).agg(
        F.sum("quantity").alias("day_balance"),
        F.sum(F.greatest("quantity", F.lit(0))).alias("day_bought"),
        F.min("balance").alias("day_lowest"),
    )
    earlier = Window.partitionBy(*ITEM).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumns(
        {
            "opening_balance": F.coalesce(F.sum("day_balance").over(earlier), F.lit(0)),
            "opening_bought": F.coalesce(F.sum("day_bought").over(earlier), F.lit(0)),
        }
    ).withColumn("opening_lowest", F.least(F.lit(0), F.min(F.col("opening_balance") + F.col("day_lowest")).over(earlier)))
    placed = stored.join(opening.drop("day_balance", "day_bought", "day_lowest"), day)

    def unmatched(lowest: str) -> Column:
        return -F.least("opening_lowest", F.col("opening_balance") + F.col(lowest))

    bought = F.col("opening_bought") + F.col("bought")
    returned = bought - F.col("opening_balance") - F.col("balance")
    is_return = F.col("quantity") < 0
    return placed.select(
        *day,
        "transaction_id",
        "quantity",
        F.when(is_return, -F.col("quantity") - unmatched("lowest") + unmatched("lowest_before")).otherwise(F.col("quantity")).alias("matched"),
        F.when(is_return, returned - unmatched("lowest")).otherwise(bought).alias("stop"),
    ).withColumn("start", F.col("stop") - F.col("matched"))


def match_returns(lines: DataFrame) -> DataFrame:
    """The purchases that each return took its units from.

    ``lines`` holds one row per sale line with its arrival number
    ``ingest_seq``. Columns: ``return_id, purchase_id, units, days_between``.
    Returns take units from earlier purchases of the same customer and
    product, the earliest with units left first. Units without a purchase make
    one row with a null ``purchase_id``; so do returns without a customer,
    product or date. Store and price do not matter; voided lines are ignored.
    """
    lines = lines.where("quantity <> 0").select(*ITEM, "transaction_date", "ingest_seq", "transaction_id", F.col("quantity").cast("long"))
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*ITEM, "transaction_date"])
    placed = checkpointed(_placed(lines.where(known)))
    blocks = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_UNITS), F.floor((F.col("stop") - 1) / BLOCK_UNITS))).alias("block")

    def side(name: str) -> DataFrame:
        columns = {"transaction_id": f"{name}_id", "transaction_date": f"{name}_date", "start": f"{name}_start", "stop": f"{name}_stop"}
        chosen = placed.where("matched > 0").where("quantity < 0" if name == "return" else "quantity > 0")
        return chosen.select(*ITEM, *columns, blocks).withColumnsRenamed(columns)

    start, stop = F.greatest("return_start", "purchase_start"), F.least("return_stop", "purchase_stop")
    pairs = side("return").join(side("purchase"), [*ITEM, "block"])
    matched = pairs.where((start < stop) & (F.floor(start / BLOCK_UNITS) == F.col("block"))).select(
        "return_id", "purchase_id", (stop - start).alias("units"), F.date_diff("return_date", "purchase_date").alias("days_between")
    )
    left = placed.where("quantity < 0").select("transaction_id", (-F.col("quantity") - F.col("matched")).alias("units")).where("units > 0")
    unknown = lines.where(f"quantity < 0 AND NOT ({known})").select("transaction_id", (-F.col("quantity")).alias("units"))
    missing = left.unionAll(unknown).select(
        F.col("transaction_id").alias("return_id"), F.lit(None).cast("long").alias("purchase_id"), "units", F.lit(None).cast("int").alias("days_between")
    )
    return matched.unionAll(missing)


MATCH_RETURNS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL},
b AS (
  SELECT *, sum(quantity) OVER w AS balance, sum(greatest(quantity, 0)) OVER w AS bought
  FROM fact WHERE quantity <> 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY transaction_date, ingest_seq)),
l AS (
  SELECT *, greatest(0, -min(balance) OVER w) AS missing
  FROM b WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY transaction_date, ingest_seq)),
r AS (
  SELECT *, bought - balance - missing AS stop,
         -quantity - missing + coalesce(lag(missing) OVER (PARTITION BY customer_id, product_id ORDER BY transaction_date, ingest_seq), 0) AS matched
  FROM l)
SELECT r.transaction_id AS return_id, p.transaction_id AS purchase_id,
       CAST(least(r.stop, p.bought) - greatest(r.stop - r.matched, p.bought - p.quantity) AS BIGINT) AS units,
       CAST(r.transaction_date - p.transaction_date AS INTEGER) AS days_between
FROM r JOIN l p ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.quantity > 0
  AND p.bought - p.quantity < r.stop AND r.stop - r.matched < p.bought
WHERE r.quantity < 0 AND r.matched > 0
UNION ALL
SELECT transaction_id, NULL, CAST(-quantity - matched AS BIGINT), NULL FROM r WHERE quantity < 0 AND -quantity > matched
UNION ALL
SELECT transaction_id, NULL, CAST(-quantity AS BIGINT), NULL FROM fact
WHERE quantity < 0 AND (customer_id IS NULL OR product_id IS NULL OR transaction_date IS NULL)
"""
