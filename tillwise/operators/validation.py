"""Row rules for sale lines: collect what is wrong with a line instead of failing the load.

A rule names a column and what makes its value unusable. Every line gets the
list of its reasons; lines without any pass. Master tables are looked up by
their keys only: products and stores are bounded and broadcast after a size
check. Customers are not; each customer id of the sale lines is looked up once,
and only ids without a customer, which are few, go back to the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small, skew_safe_join
from tillwise.operators.cleaning import ISO_DATE, first_arrival

#: Columns that every sale line needs, in the order in which reasons are listed.
REQUIRED = ["transaction_date", "product_id", "store_id", "customer_id", "total_amount"]


def is_iso_date(text: Column) -> Column:
    """Whether text is a real calendar date written yyyy-MM-dd; null for null."""
    return text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, ISO_DATE).isNotNull()


def unknown_ids(lines: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """``key, rows``: ids that sale lines name and ``master`` lacks, with their number of lines."""
    named = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return named.join(master.select(key).distinct(), key, "left_anti")


def with_reasons(lines: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """``lines`` with ``reasons``: what is wrong with each line by itself, empty if nothing is.

    ``masters`` maps id columns to the tables that must hold them. Reasons are
    'missing COLUMN', 'invalid transaction_date' and 'unknown COLUMN'.
    """
    checked = lines
    for key, master in masters.items():
        unknown = unknown_ids(lines, master, key)
        flagged = unknown.select(key, F.lit(True).alias(f"_unknown_{key}"))
        if key == "customer_id":
            # A missing master row for a frequent id must not gather all its lines in one task.
            counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            checked = skew_safe_join(checked, flagged, key, counts)
        else:
            checked = checked.join(broadcast_if_small(flagged), key, "left")
    reasons = []
    for name in REQUIRED:
        reason = F.when(F.col(name).isNull(), f"missing {name}")
        if name == "transaction_date":
            reason = reason.when(~is_iso_date(F.col(name)), f"invalid {name}")
        if name in masters:
            reason = reason.when(F.col(f"_unknown_{name}"), f"unknown {name}")
        reasons.append(reason)
    return checked.select(*lines.columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def first_usable(lines: DataFrame) -> DataFrame:
    """Per transaction id its first passing line, or its first line if none passes, with ``reasons``."""
    ranked = lines.withColumn("_rank", F.struct(F.size("reasons") > 0, "ingest_seq"))
    return first_arrival(ranked, "transaction_id", "_rank").drop("_rank")


VALIDATED_LOAD_SQL = """
WITH t AS (
  SELECT *, list_filter([
    CASE WHEN transaction_date IS NULL THEN 'missing transaction_date'
         WHEN NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(transaction_date AS DATE) IS NULL
         THEN 'invalid transaction_date' END,
    CASE WHEN product_id IS NULL THEN 'missing product_id'
         WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown product_id' END,
    CASE WHEN store_id IS NULL THEN 'missing store_id'
         WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown store_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing customer_id'
         WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown customer_id' END,
    CASE WHEN total_amount IS NULL THEN 'missing total_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM pos_transactions)
SELECT transaction_id, len(reasons) = 0 AS loaded, ingest_seq, reasons
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY len(reasons) > 0, ingest_seq) AS rn FROM t)
WHERE rn = 1
"""
