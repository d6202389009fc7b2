"""Cross-sell pairs: how often two products are bought by one customer on one day.

A pair is two distinct sale lines of the same customer and day with a lower
first product id. Counting them with a self-join on (customer, day) would turn
every basket into all of its line pairs as rows; the walk-in account buys
hundreds of products a day, so that is quadratic in the largest groups.

Instead:

1. sale lines are reduced to one row per (customer, day, product) with the
   line count ``n``, the count of non-null amounts ``nn`` and their sum ``a``
   (partial aggregation collapses repeats before the shuffle). A basket then
   has at most one row per product, and products are a bounded master table;
2. baskets are co-located and sorted, and each task accumulates the product
   co-occurrence matrix of its baskets in NumPy (a pair of products (p, q)
   gains ``n_p * n_q`` pairs and ``a_p * nn_q + a_q * nn_p`` revenue). Only the
   non-zero cells of the task's matrix leave the task;
3. Spark sums the per-task cells by product pair, then names the products and
   groups by the two names.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small
from tillwise.operators.cleaning import WAREHOUSE_FACTS_SQL
from tillwise.sources.schemas import TOTAL

PAIR_SCHEMA = "product_1_id long, product_2_id long, pairs long, valid_pairs long, revenue_cents long"

# Line pairs materialised in memory at once by one task; a single product's partners may exceed it.
PAIRS_PER_CHUNK = 1_000_000

# Cells that a task gathers before it adds them up, and passes them on if they stay more than half.
HELD_CELLS = 2_000_000


def _pairs_of_rows(rows: slice, ends: np.ndarray, pid: np.ndarray, n: np.ndarray, nn: np.ndarray, cents: np.ndarray) -> pd.DataFrame:
    """Co-occurrence cells of the given rows with the later ones of their baskets, which end before ``ends``."""
    at = np.arange(rows.start, rows.stop)
    partners = ends[rows] - at - 1
    first = np.repeat(at, partners)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    cells = pd.DataFrame(
        {
            "product_1_id": pid[first],
            "product_2_id": pid[second],
            "pairs": n[first] * n[second],
            "valid_pairs": nn[first] * nn[second],
            "revenue_cents": cents[first] * nn[second] + cents[second] * nn[first],
        }
    )
    return cells.groupby(["product_1_id", "product_2_id"], as_index=False, sort=False).sum()


def _basket_codes(pdf: pd.DataFrame) -> np.ndarray:
    """Basket number of each row of rows sorted by (customer_id, day)."""
    cid = pdf["customer_id"].to_numpy(dtype=np.int64)
    day = pdf["_day"].to_numpy(dtype=np.int64)
    change = np.r_[True, (cid[1:] != cid[:-1]) | (day[1:] != day[:-1])]
    return np.cumsum(change)


def _chunks(partners: np.ndarray) -> Iterator[slice]:
    """Runs of rows with a bounded number of pairs; a large basket is divided as well."""
    total, begin = np.cumsum(partners), 0
    while begin < len(partners):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + PAIRS_PER_CHUNK, side="right")))
        if total[end - 1] > before:
            yield slice(begin, end)
        begin = end


class CellSums:
    """Co-occurrence cells summed by product pair, of which a bounded number is held."""

    def __init__(self):
        self.parts: list[pd.DataFrame] = []
        self.rows = 0

    def add(self, cells: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Take in ``cells``; yields sums that no longer fit."""
        self.parts.append(cells)
        self.rows += len(cells)
        if self.rows > HELD_CELLS:
            sums = self.sums()
            if len(sums) > HELD_CELLS // 2:
                yield sums
                sums = sums.iloc[:0]
            self.parts, self.rows = [sums], len(sums)

    def sums(self) -> pd.DataFrame:
        return pd.concat(self.parts).groupby(["product_1_id", "product_2_id"], as_index=False, sort=False).sum().astype("int64")


def cooccurrence_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: product co-occurrence cells of sorted basket rows, mostly summed per task."""
    held = CellSums()
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            carry = None
            continue
        basket = _basket_codes(pdf)
        last = np.flatnonzero(basket != basket[-1])
        cut = int(last[-1]) + 1 if len(last) else 0
        carry = pdf.iloc[cut:]
        for cells in _cells(pdf.iloc[:cut]):
            yield from held.add(cells)
    if carry is not None:
        for cells in _cells(carry):
            yield from held.add(cells)
    if held.rows:
        yield held.sums()


def _cells(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Co-occurrence cells of whole baskets (rows sorted by basket, then product id)."""
    if pdf.empty:
        return
    basket = _basket_codes(pdf)
    ends = np.searchsorted(basket, basket, side="right")
    columns = [pdf[c].to_numpy(dtype=np.int64) for c in ("product_id", "_n", "_nn", "_cents")]
    for rows in _chunks(ends - np.arange(len(pdf)) - 1):
        yield _pairs_of_rows(rows, ends, *columns)


def product_pair_counts(facts: DataFrame, known: DataFrame) -> DataFrame:
    """Per product-id pair (lower id first): pairs, pairs with both amounts, and their revenue in cents.

    ``known`` holds the ``product_id`` of every known product; lines of other
    products are left out.
    """
    # Ship the task code with the job, so Python workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    lines = (
        facts.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .join(known.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "transaction_date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count("total_amount").alias("_nn"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_amount"),
        )
    )
    # A fixed number of partitions: a basket's work grows with its pairs, not with the bytes Spark would merge partitions by.
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    baskets = (
        lines.withColumn("_day", F.unix_date("transaction_date"))
        .withColumn("_cents", (F.col("_amount") * 100).cast("long"))
        .repartition(partitions, "customer_id", "transaction_date")
        .sortWithinPartitions("customer_id", "_day", "product_id")
    )
    cells = baskets.select("customer_id", "_day", "product_id", "_n", "_nn", "_cents").mapInPandas(
        cooccurrence_cells, PAIR_SCHEMA
    )
    return cells.groupBy("product_1_id", "product_2_id").agg(
        F.sum("pairs").alias("pairs"), F.sum("valid_pairs").alias("valid_pairs"), F.sum("revenue_cents").alias("revenue_cents")
    )


def cross_sell_pairs(facts: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` product-name pairs by times bought together, with combined revenue."""
    names = broadcast_if_small(products.select("product_id", "product_name"))
    counts = product_pair_counts(facts, names)
    first = names.select(F.col("product_id").alias("product_1_id"), F.col("product_name").alias("product_1"))
    second = names.select(F.col("product_id").alias("product_2_id"), F.col("product_name").alias("product_2"))
    named = counts.join(first, "product_1_id").join(second, "product_2_id")
    g = named.groupBy("product_1", "product_2").agg(
        F.sum("pairs").cast("long").alias("times_bought_together"),
        F.sum("valid_pairs").alias("_valid"),
        F.sum("revenue_cents").alias("_cents"),
    )
    return (
        g.select(
            "product_1",
            "product_2",
            "times_bought_together",
            F.when(F.col("_valid") > 0, (F.col("_cents").cast("decimal(22,0)") / 100).cast(TOTAL)).alias("combined_revenue"),
        )
        .orderBy(F.col("times_bought_together").desc(), F.col("product_1").asc_nulls_last(), F.col("product_2").asc_nulls_last())
        .limit(n)
    )


CROSS_SELL_PAIRS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, l AS (
  SELECT f.customer_id, f.transaction_date, f.product_id, f.total_amount, p.product_name
  FROM fact f JOIN products p ON f.product_id = p.product_id
  WHERE f.customer_id IS NOT NULL AND f.transaction_date IS NOT NULL)
SELECT a.product_name AS product_1, b.product_name AS product_2, count(*) AS times_bought_together,
       CAST(sum(a.total_amount + b.total_amount) AS DECIMAL(22,2)) AS combined_revenue
FROM l a JOIN l b ON a.customer_id = b.customer_id AND a.transaction_date = b.transaction_date
                  AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY times_bought_together DESC, product_1, product_2 LIMIT 20
"""
