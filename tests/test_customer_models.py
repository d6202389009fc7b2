"""Customer clusters and repeat purchases, held against other ways to the same result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tests.conftest import data_folder
from tests.rows import products_frame, sale, sales_frame
from tillwise.operators import recommendations
from tillwise.operators.cleaning import warehouse_facts
from tillwise.operators.clusters import MEASURES, customer_clusters
from tillwise.operators.labels import label_spellings, with_labels
from tillwise.operators.recommendations import product_recommendations
from tillwise.operators.repeat_purchases import repeat_purchase_odds
from tillwise.plans import jobs
from tillwise.sources.star import read_star


def _mid_ranks(values: pd.Series) -> np.ndarray:
    return ((values.rank(method="average") - 0.5) / len(values)).to_numpy()


def _spread(points: np.ndarray, cluster: np.ndarray) -> float:
    """Sum of squared distances to the cluster means."""
    return sum(((points[cluster == c] - points[cluster == c].mean(axis=0)) ** 2).sum() for c in np.unique(cluster))


def _least_spread(points: np.ndarray, k: int, starts: int = 40) -> float:
    """The lowest spread that plain k-means finds from many random starts."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            cluster = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            moved = np.array([points[cluster == c].mean(axis=0) if (cluster == c).any() else centres[c] for c in range(k)])
            if np.allclose(moved, centres):
                break
            centres = moved
        best = min(best, _spread(points, cluster))
    return best


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_clusters_are_close_to_the_best_division(spark, tables):
    got = jobs.customer_clusters(spark, data_folder(tables)).toPandas()
    points = np.column_stack([_mid_ranks(got[m].astype(float)) for m in MEASURES])
    cluster = got["cluster"].to_numpy()
    assert sorted(set(cluster)) == [1, 2, 3, 4, 5] and got["customer_id"].is_unique
    assert _spread(points, cluster) <= 1.05 * _least_spread(points, 5)
    spend = [points[cluster == c, 2].mean() for c in range(1, 6)]
    assert spend == sorted(spend)


def test_few_customers_make_few_clusters(spark):
    schema = "customer_id long, recency int, frequency long, monetary decimal(22,2)"
    rfm = spark.createDataFrame([(1, 5, 1, Decimal(10)), (2, 5, 1, Decimal(10)), (3, 9, 2, Decimal(30)), (4, None, 1, Decimal(5)), (5, 3, 1, None)], schema)
    assert {r.customer_id: r.cluster for r in customer_clusters(rfm).collect()} == {1: 1, 2: 1, 3: 2}
    assert [r.cluster for r in customer_clusters(rfm.where("customer_id < 3")).collect()] == [1, 1]
    assert customer_clusters(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("tables, share", [("sf0.001", 1.0), ("sf0.01", 0.9), ("sf0.1", 0.9)])
def test_repeat_purchase_odds_beat_the_common_share(spark, tables, share):
    folder, as_of = data_folder(tables), jobs.RETURN_AS_OF
    odds = jobs.repeat_purchase_odds(spark, folder).toPandas().set_index("customer_id")["probability"]
    facts = warehouse_facts(read_star(spark, folder).transactions).where("customer_id IS NOT NULL AND quantity > 0 AND transaction_date IS NOT NULL")
    lines = facts.select("customer_id", "transaction_date").toPandas()
    assert set(odds.index) == set(lines.customer_id[lines.transaction_date < as_of]) and odds.between(0, 1).all()
    later = lines[(lines.transaction_date >= as_of) & (lines.transaction_date < as_of + dt.timedelta(days=90))]
    returned = odds.index.isin(later.customer_id).astype(float)
    error, common = ((odds - returned) ** 2).mean(), returned.var()
    assert error <= share * common


def test_repeat_purchase_odds_without_history(spark):
    # Made-up sales: one known buyer, a return, a later sale and a sale without customer.
    rows = [sale(1), sale(2, customer_id=7, quantity=-1), sale(3, customer_id=8, transaction_date="2023-06-01"), sale(4, customer_id=None)]
    got = repeat_purchase_odds(warehouse_facts(sales_frame(spark, rows)), dt.date(2023, 5, 20))
    assert [tuple(r) for r in got.collect()] == [(100, 0.5)]


def test_repeat_purchase_odds_in_a_session_that_observed_a_table(spark):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    # Made-up sales: customers 1 to 4 buy in January, 1 and 2 several times; these return in March, and 1 again in May.
    days = [(c, "2023-01-10") for c in (1, 1, 1, 2, 2, 2, 3, 4)] + [(1, "2023-03-10"), (2, "2023-03-12"), (1, "2023-05-02")]
    rows = [sale(i, customer_id=c, transaction_date=day) for i, (c, day) in enumerate(days)]
    odds = {r.customer_id: r.probability for r in repeat_purchase_odds(warehouse_facts(sales_frame(spark, rows)), dt.date(2023, 5, 20)).collect()}
    assert sorted(odds) == [1, 2, 3, 4] and all(0 < p < 1 for p in odds.values()) and odds[1] > odds[3] == odds[4]


def test_recommendations_by_hand(spark):
    # Made-up purchases: 1 buys A and B, 2 buys A and B and C, 3 buys A only and returns D.
    bought = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (3, 10), (2, 99), (None, 12)]
    rows = [sale(i, customer_id=c, product_id=p) for i, (c, p) in enumerate(bought)] + [sale(50, customer_id=3, product_id=13, quantity=-1)]
    products = products_frame(spark, [(i, n, "Food", 1, 2) for i, n in ((10, "A"), (11, "B"), (12, "C"), (13, "D"))])
    got = product_recommendations(warehouse_facts(sales_frame(spark, rows)), products).orderBy("customer_id", "rank").collect()
    third, half = round(1 / 3**0.5 + 1 / 2**0.5, 6), round(2 / 6**0.5, 6)
    assert [tuple(r) for r in got] == [(1, 1, 12, "C", third), (3, 1, 11, "B", half), (3, 2, 12, "C", round(1 / 3**0.5, 6))]


def test_recommendations_do_not_depend_on_what_is_scored_at_once(spark, monkeypatch):
    folder = data_folder("sf0.001")
    whole = sorted(map(tuple, jobs.product_recommendations(spark, folder).collect()))
    monkeypatch.setattr(recommendations, "PRODUCTS_AT_ONCE", 3)
    monkeypatch.setattr(recommendations, "PURCHASES_AT_ONCE", 5)
    parts = sorted(map(tuple, jobs.product_recommendations(spark, folder).collect()))
    assert whole and parts == whole


def test_spellings_share_the_most_common_tidy_label(spark):
    texts = ["Card", " card", "card ", "card", "Gift  card", "gift card", "", "  ", None, "Café", "Cafe"]
    rows, columns = spark.createDataFrame([(t,) for t in texts], "payment_method string"), {"sales": ["payment_method"]}
    spellings = label_spellings({"sales": rows}, columns)
    labels = {r.spelling: r.label for r in spellings.collect()}
    assert labels == {
        "Card": "card", " card": "card", "card ": "card", "card": "card", "Gift  card": "Gift card", "gift card": "Gift card",
        "": None, "  ": None, "Café": "Café", "Cafe": "Cafe",
    }
    written = [r[0] for r in with_labels(rows, "sales", spellings, columns).collect()]
    assert sorted(written, key=str) == sorted([labels.get(t) for t in texts], key=str)
