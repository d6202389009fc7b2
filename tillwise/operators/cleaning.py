"""Cleaning the raw exports: first arrival per key, filled discounts, parsed dates.

Every downstream report works on *fact rows*: for each ``transaction_id`` the
sale line that arrived first (lowest ``ingest_seq``). Re-deliveries are exact
copies and corrections arrive later, so keeping the first arrival drops both.

The de-duplication keeps the rows with no earlier arrival of the same key: a
running count over a window partitioned by the key and ordered by arrival.
That is one shuffle of only the columns the query goes on to use, and one
sort on the reduce side. (``row_number() = 1`` would make Spark add a
map-side window group limit, i.e. a second full sort before the shuffle, to
save the one or two percent of rows that are repeats.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.schemas import DATE_COLUMNS, FACT_COLUMNS

ISO_DATE = "yyyy-MM-dd"

# Calendar columns the export carries next to the sale date; the warehouse drops them.
EXPORT_CALENDAR_COLUMNS = ["year", "month", "quarter", "day_of_week"]
INGEST_COLUMNS = ["ingest_seq", "ingested_at", "source_file"]


def first_arrival(df: DataFrame, key: str | list[str] = "transaction_id", order_by: str = "ingest_seq") -> DataFrame:
    """Keep the row with the lowest ``order_by`` per ``key``; all columns unchanged."""
    earlier = Window.partitionBy(key).orderBy(F.col(order_by).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrivals = df.withColumn("_arrival", F.count(F.lit(1)).over(earlier))
    return arrivals.filter(F.col("_arrival") == 1).drop("_arrival")


def fill_discounts(df: DataFrame) -> DataFrame:
    """Missing ``discount_pct`` and ``discount_amount`` become 0; totals are not recomputed."""
    return df.withColumns(
        {
            "discount_pct": F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")),
            "discount_amount": F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(12,2)")),
        }
    )


def parse_iso_date(text: Column, name: str) -> Column:
    """ISO ``yyyy-MM-dd`` text to DATE. NULL stays NULL; unparsable text fails the job.

    A cast is faster than a parse by pattern, but also accepts other spellings;
    text that the date doesn't give back goes through the pattern.
    """
    cast = text.try_cast("date")
    parsed = F.try_to_date(text, ISO_DATE)
    bad = text.isNotNull() & parsed.isNull()
    strict = F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable date in {name}: "), text))).otherwise(parsed)
    return F.when(cast.cast("string") == text, cast).otherwise(strict)


def parse_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse the named ISO date columns strictly (see :func:`parse_iso_date`)."""
    return df.withColumns({c: parse_iso_date(F.col(c), c) for c in cols})


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Cleaned sale lines: first arrival per id, discounts filled, date parsed.

    Ingest bookkeeping columns are dropped; every other value is kept as given.
    """
    kept = first_arrival(tx).drop(*INGEST_COLUMNS)
    return parse_dates(fill_discounts(kept), ["transaction_date"])


def warehouse_facts(tx: DataFrame) -> DataFrame:
    """Warehouse fact rows: first arrival per id, date parsed, the fourteen fact columns.

    Missing discounts stay NULL, as the warehouse stores them.
    """
    kept = first_arrival(tx)
    return parse_dates(kept, ["transaction_date"]).select(*FACT_COLUMNS)


def cleaned_facts(tx: DataFrame) -> DataFrame:
    """Cleaned fact rows with the fourteen fact columns (discounts filled)."""
    return clean_transactions(tx).select(*FACT_COLUMNS)


def customers_once(customers: DataFrame) -> DataFrame:
    """One customer row per ``customer_id``; repeated rows of an id are copies."""
    return parse_dates(customers.dropDuplicates(["customer_id"]), DATE_COLUMNS["customers"])


def stores_parsed(stores: DataFrame) -> DataFrame:
    """Stores with ``opened_date`` parsed to a date."""
    return parse_dates(stores, DATE_COLUMNS["stores"])


# Reference SQL (DuckDB) for the cleaning steps, shared by the reference queries
# of the operators: warehouse fact rows, cleaned fact rows (discounts filled) and
# customers once per id. Tables are the raw exports registered under their names.
WAREHOUSE_FACTS_SQL = """
fact AS (
  SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date, store_id, customer_id,
         product_id, quantity, unit_price, discount_pct, discount_amount, total_amount, total_cost,
         profit, profit_margin, payment_method, ingest_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS rn
        FROM pos_transactions) t
  WHERE rn = 1
)"""

CLEAN_FACTS_SQL = """
fact AS (
  SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date, store_id, customer_id,
         product_id, quantity, unit_price,
         coalesce(discount_pct, CAST(0 AS DECIMAL(5,2))) AS discount_pct,
         coalesce(discount_amount, CAST(0 AS DECIMAL(12,2))) AS discount_amount,
         total_amount, total_cost, profit, profit_margin, payment_method, ingest_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS rn
        FROM pos_transactions) t
  WHERE rn = 1
)"""

CUSTOMERS_ONCE_SQL = """
cust AS (
  SELECT customer_id, customer_name, email, CAST(join_date AS DATE) AS join_date, customer_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id) AS rn FROM customers) c
  WHERE rn = 1
)"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {CLEAN_FACTS_SQL}, src AS (
  SELECT f.*, p.year, p.month, p.quarter, p.day_of_week
  FROM fact f JOIN (SELECT transaction_id, ingest_seq, year, month, quarter, day_of_week FROM pos_transactions) p
    ON f.transaction_id = p.transaction_id AND f.ingest_seq = p.ingest_seq)
SELECT DISTINCT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
       discount_amount, total_amount, total_cost, profit, profit_margin, payment_method, year, month, quarter,
       day_of_week
FROM src
"""
