"""Declared schemas of the raw exports and the warehouse tables.

Tables are always read with these schemas: nothing is inferred, so a file
whose layout drifts fails at the scan instead of producing wrong types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
# Sums of money columns: Spark widens sum(decimal(12,2)) to decimal(22,2).
TOTAL = T.DecimalType(22, 2)


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


PRODUCTS = _fields(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("unit_cost", MONEY),
    ("unit_price", MONEY),
)

STORES = _fields(
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("region", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("opened_date", T.StringType()),
)

CUSTOMERS = _fields(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("email", T.StringType()),
    ("join_date", T.StringType()),
    ("customer_segment", T.StringType()),
)

POS_TRANSACTIONS = _fields(
    ("transaction_id", T.LongType()),
    ("transaction_date", T.StringType()),
    ("store_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", PERCENT),
    ("discount_amount", MONEY),
    ("total_amount", MONEY),
    ("total_cost", MONEY),
    ("profit", MONEY),
    ("payment_method", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("profit_margin", MONEY),
    ("ingest_seq", T.LongType()),
    ("ingested_at", T.TimestampType()),
    ("source_file", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "stores": STORES,
    "customers": CUSTOMERS,
    "pos_transactions": POS_TRANSACTIONS,
}

# Key column of each raw table: the warehouse keeps one row per key.
TABLE_KEYS: dict[str, str] = {
    "products": "product_id",
    "stores": "store_id",
    "customers": "customer_id",
    "pos_transactions": "transaction_id",
}

# The fourteen fact columns the warehouse keeps, in warehouse order.
FACT_COLUMNS: list[str] = [
    "transaction_id",
    "transaction_date",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "total_amount",
    "total_cost",
    "profit",
    "profit_margin",
    "payment_method",
]

# Warehouse table name for each raw table.
WAREHOUSE_NAMES: dict[str, str] = {
    "products": "dim_products",
    "stores": "dim_stores",
    "customers": "dim_customers",
    "pos_transactions": "fact_sales",
}

# Columns holding ISO date text in the raw exports; parsed to DATE on load.
DATE_COLUMNS: dict[str, list[str]] = {
    "products": [],
    "stores": ["opened_date"],
    "customers": ["join_date"],
    "pos_transactions": ["transaction_date"],
}
