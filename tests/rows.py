"""Building small sale-line and dimension tables by hand for edge-case tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillwise.sources.schemas import CUSTOMERS, POS_TRANSACTIONS, PRODUCTS, STORES

_SEQ = [0]


def _dec(v):
    return None if v is None else Decimal(str(v))


def sale(transaction_id, **kw):
    """One raw sale line with defaults for every column not given."""
    _SEQ[0] += 1
    row = {
        "transaction_id": transaction_id,
        "transaction_date": "2023-05-10",
        "store_id": 1,
        "customer_id": 100,
        "product_id": 10,
        "quantity": 1,
        "unit_price": 10,
        "discount_pct": 0,
        "discount_amount": 0,
        "total_amount": 10,
        "total_cost": 5,
        "profit": 5,
        "payment_method": "Card",
        "year": 2023,
        "month": 5,
        "quarter": 2,
        "day_of_week": "Wednesday",
        "profit_margin": 50,
        "ingest_seq": _SEQ[0],
        "ingested_at": dt.datetime(2023, 5, 11, 1, 0, 0),
        "source_file": "made-up.csv",
    }
    row.update(kw)
    for c in ("unit_price", "discount_pct", "discount_amount", "total_amount", "total_cost", "profit", "profit_margin"):
        row[c] = _dec(row[c])
    return tuple(row[f.name] for f in POS_TRANSACTIONS.fields)


def sales_frame(spark, rows):
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


def products_frame(spark, rows):
    """rows: (product_id, name, category, unit_cost, unit_price)."""
    return spark.createDataFrame([(a, b, c, _dec(d), _dec(e)) for a, b, c, d, e in rows], PRODUCTS)


def stores_frame(spark, rows):
    """rows: (store_id, store_name, region, city, state, opened_date)."""
    return spark.createDataFrame(rows, STORES)


def customers_frame(spark, rows):
    """rows: (customer_id, customer_name, email, join_date, customer_segment)."""
    return spark.createDataFrame(rows, CUSTOMERS)
