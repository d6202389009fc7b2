"""Products to recommend to a customer, judged by what buyers of the same products bought.

Two products are similar if many of their buyers are the same people. The
buyers that products share are counted by
:func:`tillwise.operators.cooccurrence.product_pair_counts`, with everything a
customer ever bought as one basket, so the walk-in account counts as one buyer
and no list of purchases is ever turned into pairs of rows.

Nor are scores: nearly every customer has one for nearly every product. The
counts of a product with all others are packed into one value, a row per product.
Customers are dealt to tasks; each task holds its customers' purchases, reads the
packed rows a few at a time, and keeps only the best products per customer.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small
from tillwise.operators.cleaning import WAREHOUSE_FACTS_SQL
from tillwise.operators.cooccurrence import product_pair_counts
from tillwise.sources.workspace import checkpointed

RECOMMENDATIONS = 10

#: Products that a task scores at once, and purchases it looks up for that.
PRODUCTS_AT_ONCE, PURCHASES_AT_ONCE = 128, 20_000


def purchases(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id``, once each: the known products that a customer took at least one unit of."""
    bought = facts.where("customer_id IS NOT NULL AND quantity > 0").select("customer_id", "product_id")
    return bought.join(broadcast_if_small(products.select("product_id")), "product_id", "left_semi").distinct()


def common_buyers(bought: DataFrame, products: DataFrame, ids: np.ndarray) -> DataFrame:
    """``product_id, common``: for each product that has buyers in common with others, their packed number per product of ``ids``."""
    once = bought.withColumns({"transaction_date": F.lit("1970-01-01").cast("date"), "total_amount": F.lit(0)})
    one, other = F.col("product_1_id"), F.col("product_2_id")
    directions = [F.struct(p.alias("product_id"), q.alias("other_id")) for p, q in ((one, other), (other, one))]
    counted = product_pair_counts(once, products).select(F.explode(F.array(*directions)).alias("pair"), "pairs").select("pair.*", "pairs")

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        common = np.zeros(len(ids), np.uint32)
        common[np.searchsorted(ids, rows["other_id"])] = rows["pairs"]
        return pd.DataFrame({"product_id": rows["product_id"].iloc[:1], "common": [zlib.compress(common.tobytes(), 1)]})

    return counted.groupBy("product_id").applyInPandas(packed, "product_id long, common binary")


class BestProducts:
    """The best new products of some customers, among those scored so far in ascending order of id."""

    def __init__(self, lines: pd.DataFrame, ids: np.ndarray, buyers: np.ndarray, n: int):
        lines = lines.sort_values("customer_id", kind="stable")
        self.customers, self.starts = np.unique(lines["customer_id"].to_numpy(np.int64), return_index=True)
        self.bought = np.searchsorted(ids, lines["product_id"].to_numpy(np.int64))
        self.ids, self.buyers, self.n = ids, buyers, n
        self.scores = np.zeros((len(self.customers), n))
        self.products = np.zeros((len(self.customers), n), np.int64)

    def add(self, products: list[int], common: list[bytes]) -> None:
        """Score further products, given with their packed numbers of common buyers."""
        at = np.searchsorted(self.ids, products)
        counts = np.stack([np.frombuffer(zlib.decompress(c), np.uint32) for c in common])
        similarity = np.ascontiguousarray((counts / np.sqrt(self.buyers[at][:, None] * self.buyers)).T)
        ends = np.r_[self.starts[1:], len(self.bought)]
        begin = 0
        while begin < len(self.customers):
            end = max(begin + 1, int(np.searchsorted(ends, self.starts[begin] + PURCHASES_AT_ONCE, side="right")))
            self._score(slice(begin, end), slice(self.starts[begin], ends[end - 1]), at, similarity)
            begin = end

    def _score(self, customers: slice, lines: slice, at: np.ndarray, similarity: np.ndarray) -> None:
        bought, starts = self.bought[lines], self.starts[customers] - lines.start
        scores = np.round(np.add.reduceat(similarity[bought], starts, axis=0), 6)
        place = np.minimum(np.searchsorted(at, bought), len(at) - 1)
        known = at[place] == bought
        owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(bought)]))
        scores[owner[known], place[known]] = 0
        # Products come in ascending order, so a stable sort leaves equal scores in order of id.
        scores = np.hstack([self.scores[customers], scores])
        products = np.hstack([self.products[customers], np.broadcast_to(self.ids[at], (len(starts), len(at)))])
        best = np.argsort(-scores, axis=1, kind="stable")[:, : self.n]
        self.scores[customers] = np.take_along_axis(scores, best, axis=1)
        self.products[customers] = np.take_along_axis(products, best, axis=1)

    def rows(self) -> pd.DataFrame:
        customer, rank = np.nonzero(self.scores > 0)
        return pd.DataFrame(
            {"customer_id": self.customers[customer], "rank": rank + 1, "product_id": self.products[customer, rank], "score": self.scores[customer, rank]}
        )


def best_new_products(batches: Iterator[pd.DataFrame], ids: np.ndarray, buyers: np.ndarray, n: int) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the purchases of a task's customers come first, then the products to score."""
    lines, best = [], None
    for rows in batches:
        scored = rows["common"].notna()
        if best is None:
            lines.append(rows.loc[~scored, ["customer_id", "product_id"]])
        rows = rows[scored]
        if len(rows) and best is None:
            best = BestProducts(pd.concat(lines), ids, buyers, n)
        for i in range(0, len(rows), PRODUCTS_AT_ONCE):
            some = rows.iloc[i : i + PRODUCTS_AT_ONCE]
            best.add(some["product_id"].tolist(), some["common"].tolist())
    if best is not None:
        yield best.rows()


def product_recommendations(facts: DataFrame, products: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """The ``n`` products each customer has not bought yet that are most similar to those they bought.

    Columns: ``customer_id, rank, product_id, product_name, score``. A product's
    score sums its similarities to everything the customer bought; equal scores
    rank by product id. The similarity of two products is the number of their
    common buyers divided by the geometric mean of both products' buyers: 1 if
    the same people bought both. Customers who bought everything, or nothing that
    others bought along with other products, get fewer or no rows.
    """
    # Ship the task code with the job, so Python workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bought = checkpointed(purchases(facts, products))
    # One short row per product of the master table; every task needs them all.
    counts = bought.groupBy("product_id").count().orderBy("product_id").toPandas()
    ids, buyers = counts["product_id"].to_numpy(np.int64), counts["count"].to_numpy(np.float64)
    common = checkpointed(common_buyers(bought, products, ids))
    # Every task reads all packed rows, so there are no more tasks than keep the machines busy.
    tasks = 2 * facts.sparkSession.sparkContext.defaultParallelism
    everyone = common.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), F.lit(None).cast("long").alias("customer_id"), "product_id", "common")
    dealt = bought.select(F.pmod(F.hash("customer_id"), F.lit(tasks)).alias("task"), "customer_id", "product_id", F.lit(None).cast("binary").alias("common"))
    together = dealt.unionByName(everyone).repartitionById(tasks, "task").sortWithinPartitions(F.col("common").isNotNull(), "product_id")
    score = partial(best_new_products, ids=ids, buyers=buyers, n=n)
    ranked = together.select("customer_id", "product_id", "common").mapInPandas(score, "customer_id long, rank int, product_id long, score double")
    named = ranked.join(broadcast_if_small(products.select("product_id", "product_name")), "product_id")
    return named.select("customer_id", "rank", "product_id", "product_name", "score")


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {WAREHOUSE_FACTS_SQL}, b AS (
  SELECT DISTINCT customer_id, product_id FROM fact SEMI JOIN products USING (product_id) WHERE customer_id IS NOT NULL AND quantity > 0),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
s AS (
  SELECT x.product_id AS p, y.product_id AS q, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS similarity
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY 1, 2),
c AS (SELECT b.customer_id, s.q AS product_id, round(sum(similarity), 6) AS score FROM b JOIN s ON s.p = b.product_id GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
  FROM c ANTI JOIN b USING (customer_id, product_id) WHERE score > 0)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, score FROM r JOIN products USING (product_id) WHERE rank <= {RECOMMENDATIONS}
"""
