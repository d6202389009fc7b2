"""Basket rules, validated loads, restatements and forecasts on small rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.rows import customers_frame, products_frame, sale, sales_frame, stores_frame
from tillwise.operators import arrivals, forecast, growth
from tillwise.operators.basket_rules import basket_rules, least_baskets
from tillwise.operators.cleaning import parse_dates, warehouse_facts
from tillwise.operators.profit_bridge import profit_bridge
from tillwise.operators.returns import match_returns
from tillwise.plans import jobs
from tillwise.plans.validated_load import load_validated
from tillwise.sources.star import Star, read_star


def rules_by_hand(baskets, min_support, min_confidence):
    """Every rule, by counting all subsets of all baskets."""
    held = Counter(chain.from_iterable(combinations(sorted(b), k) for b in baskets for k in range(1, len(b) + 1)))
    total, found = len(baskets), {}
    for items, n in held.items():
        for consequent in items if len(items) > 1 else ():
            given = tuple(i for i in items if i != consequent)
            if n / total >= min_support and n / held[given] >= min_confidence:
                found[given, consequent] = (n, n / total, n / held[given], n / held[given] / (held[consequent,] / total))
    return found


@pytest.mark.parametrize("min_support, min_confidence", [(0.05, 0.2), (0.1, 0.5), (1.0, 1.0)])
def test_basket_rules_equal_counting_all_subsets(spark, min_support, min_confidence):
    rng = random.Random(3)
    baskets = [{p for p in range(8) if rng.random() < rng.choice([0.1, 0.3, 0.6])} for _ in range(60)] + [set(range(8))] * 4
    rows = [sale(1000 * i + p, customer_id=i, product_id=p) for i, own in enumerate(baskets) for p in own]
    rows += [sale(-1 - i, customer_id=i, product_id=next(iter(own))) for i, own in enumerate(baskets) if own]
    rows += [sale(-900, customer_id=None), sale(-901, product_id=None, customer_id=999), sale(-902, transaction_date=None)]
    found = basket_rules(warehouse_facts(sales_frame(spark, rows)), min_support, min_confidence)
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in found.collect()}
    want = rules_by_hand([b for b in baskets if b], min_support, min_confidence)
    assert got.keys() == want.keys()
    for rule, figures in want.items():
        assert got[rule] == pytest.approx(figures)


def test_support_counts_the_least_share_that_reaches_it():
    for total in range(1, 2000):
        n = least_baskets(total, 0.005)
        assert n / total >= 0.005 and (n == 1 or (n - 1) / total < 0.005)


def test_no_rules_without_baskets(spark):
    assert basket_rules(warehouse_facts(sales_frame(spark, [sale(1, customer_id=None)]))).count() == 0


def small_star(spark, rows):
    return Star(
        products_frame(spark, [(10, "Tea", "Drinks", 1, 2)]),
        stores_frame(spark, [(1, "Town Kiosk", "Northern", "Town", "Province", "2020-01-01")]),
        customers_frame(spark, [(100, "Buyer", None, None, "Standard")]),
        sales_frame(spark, rows),
    )


def test_bad_lines_are_quarantined_and_do_not_block_good_ones(spark, tmp_path):
    # Deliberately broken lines, made up for the test.
    copy = sale(8, total_amount=None, ingest_seq=80)
    rows = [
        sale(1, transaction_date="2023-02-30", ingest_seq=10),
        sale(1, ingest_seq=12),
        sale(1, quantity=9, ingest_seq=11),
        sale(2, transaction_date="2023-1-05", product_id=None, store_id=77, customer_id=5, total_amount=None, ingest_seq=20),
        sale(2, transaction_date=None, ingest_seq=21),
        sale(3, quantity=-2, total_amount=-20, ingest_seq=30),
        sale(4, transaction_date="05.01.2023", ingest_seq=40),
        copy,
        copy,
    ]
    found = load_validated(spark, small_star(spark, rows), f"{tmp_path}/load")
    every_reason = ["invalid transaction_date", "missing product_id", "unknown store_id", "unknown customer_id", "missing total_amount"]
    assert sorted(map(tuple, found.collect())) == [
        (1, True, 11, []),
        (2, False, 20, every_reason),
        (3, True, 30, []),
        (4, False, 40, ["invalid transaction_date"]),
        (8, False, 80, ["missing total_amount"]),
    ]
    facts = spark.read.parquet(f"{tmp_path}/load/fact_sales")
    assert sorted((r.transaction_id, r.quantity) for r in facts.collect()) == [(1, 9), (3, -2)]
    kept = spark.read.parquet(f"{tmp_path}/load/quarantine")
    assert sorted((r.transaction_id, r.transaction_date) for r in kept.collect()) == [(2, "2023-1-05"), (4, "05.01.2023"), (8, "2023-05-10")]

    # The next delivery repairs one line and repeats another.
    load_validated(spark, small_star(spark, [sale(4, ingest_seq=90), sale(3, quantity=5, ingest_seq=91)]), f"{tmp_path}/load")
    assert sorted((r.transaction_id, r.quantity) for r in spark.read.parquet(f"{tmp_path}/load/fact_sales").collect()) == [(1, 9), (3, -2), (4, 1)]


def test_corrections_move_revenue_between_months(spark):
    moved = sale(1, transaction_date="2023-02-01", total_amount=30, profit=None, ingest_seq=3)
    rows = [
        sale(1, transaction_date="2023-01-31", total_amount=10, profit=4, ingest_seq=1),
        sale(1, transaction_date="2023-01-31", total_amount=99, profit=9, ingest_seq=2),
        moved,
        moved,
        sale(2, transaction_date=None, total_amount=None, profit=7, ingest_seq=4),
    ]
    lines = arrivals.restated_lines(sales_frame(spark, rows))
    assert sorted((r.transaction_id, r.total_amount, r.loaded_amount) for r in lines.collect()) == [(1, 30, 10), (2, None, None)]
    got = {r.month: tuple(r)[1:] for r in arrivals.monthly_restatement(lines).collect()}
    assert got == {dt.date(2023, 1, 1): (0, 10, 0, 4, 0), dt.date(2023, 2, 1): (1, 0, 30, 0, 0), None: (0, 0, 0, 7, 7)}


def test_new_stores_do_not_count_as_growth(spark):
    def sold(i, month, store, amount):
        return sale(i, transaction_date=f"{month}-15", store_id=store, total_amount=amount)

    rows = [sold(1, "2022-03", 1, 8), sold(2, "2023-03", 1, 9), sold(3, "2023-03", 2, 500), sold(4, "2022-04", 1, 0), sold(5, "2023-04", 1, None)]
    got = growth.like_for_like_growth(warehouse_facts(sales_frame(spark, rows)))
    assert sorted(map(tuple, got.collect())) == [(dt.date(2023, 3, 1), 1, 9, 8, Decimal("12.50")), (dt.date(2023, 4, 1), 1, 0, 0, None)]


def test_arrival_lag_uses_utc_dates(spark):
    late = dt.datetime(2023, 5, 11, 23, 30, tzinfo=dt.timezone.utc)
    tx = sales_frame(spark, [sale(1, ingested_at=late), sale(2, transaction_date=None)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {r.month: (r.arrivals, r.min_lag_days) for r in arrivals.arrival_lag(tx).collect()} == {dt.date(2023, 5, 1): (1, 1), None: (1, None)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("as_of", [dt.date(2024, 12, 1), dt.date(2024, 6, 3)])
def test_forecast_beats_the_yearly_mean(spark, as_of):
    facts = warehouse_facts(read_star(spark, data_folder("sf0.1")).transactions)
    found = forecast.store_traffic_forecast(facts, as_of).toPandas()
    daily = facts.where("store_id IS NOT NULL").groupBy("store_id", "transaction_date").count().toPandas()
    actual = {(r.store_id, r.transaction_date): r["count"] for _, r in daily.iterrows()}
    year = [as_of - dt.timedelta(days=k) for k in range(1, 365)]
    error = baseline = 0.0
    for store, rows in found.groupby("store_id"):
        mean = sum(actual.get((store, day), 0) for day in year) / 364
        assert sorted(rows["forecast_date"]) == [as_of + dt.timedelta(days=k) for k in range(28)]
        for day, expected in zip(rows["forecast_date"], rows["expected_lines"], strict=True):
            error += (expected - actual.get((store, day), 0)) ** 2
            baseline += (mean - actual.get((store, day), 0)) ** 2
    assert (found["expected_lines"] >= 0).all() and error < baseline


def test_forecast_needs_history(spark):
    facts = warehouse_facts(sales_frame(spark, [sale(1, transaction_date="2024-12-05"), sale(2, transaction_date=None)]))
    assert forecast.store_traffic_forecast(facts, dt.date(2024, 12, 1)).count() == 0
    one = forecast.store_traffic_forecast(facts.withColumn("transaction_date", F.lit(dt.date(2024, 11, 30))), dt.date(2024, 12, 1))
    assert one.where("expected_lines >= 0").count() == 28


def test_master_dataset_carries_every_fact_column(spark):
    columns = jobs.master_dataset(spark, data_folder("sf0.001")).columns
    assert columns[:4] == ["transaction_id", "transaction_date", "store_id", "customer_id"] and columns[-1] == "lifetime_value"
    assert len(columns) == 26


def test_returns_take_units_in_order_of_purchase(spark):
    rng = random.Random(5)
    rows, stock, want = [], {}, Counter()
    for day in range(1, 29):
        for _ in range(rng.randrange(12)):
            key, units = (rng.randrange(3), rng.randrange(2)), rng.choice([-90, -3, -2, -1, 0, 1, 2, 3, 150])
            number, date = len(rows), dt.date(2023, 2, day)
            rows.append(sale(number, transaction_date=str(date), customer_id=key[0], product_id=key[1], quantity=units))
            line = stock.setdefault(key, [])
            line += [(number, date)] * units
            for _ in range(-units):
                origin, bought = line.pop(0) if line else (None, None)
                want[number, origin, bought and (date - bought).days] += 1
    rows += [sale(-1, customer_id=None, quantity=-4), sale(-2, transaction_date=None, quantity=-1), sale(-3, customer_id=None)]
    want |= Counter({(-1, None, None): 4, (-2, None, None): 1})
    got = match_returns(parse_dates(sales_frame(spark, rows), ["transaction_date"])).collect()
    assert len(got) == len(want)
    assert {(r.return_id, r.purchase_id, r.days_between): r.units for r in got} == dict(want)


def test_profit_bridge_adds_up(spark):
    def sold(i, year, product, quantity, amount, cost):
        return sale(i, transaction_date=f"{year}-03-01", product_id=product, quantity=quantity, total_amount=amount, total_cost=cost)

    rows = [sold(1, 2021, 10, 2, 20, 10), sold(2, 2022, 10, 3, 36, 18), sold(3, 2022, 11, 1, 9, 4), sold(4, 2024, 10, 1, 5, 1), sold(5, 2022, None, 1, 2, 1)]
    products = products_frame(spark, [(10, "a", "Toys", 5, 10), (11, "b", "Toys", 4, 9)])
    got = {r.category: tuple(map(float, r[2:])) for r in profit_bridge(warehouse_facts(sales_frame(spark, rows)), products).collect() if r.year == 2022}
    # Scaled to three units, the first year's revenue is 30 and its cost 15.
    assert got == {"Toys": (13, 5, 6, -3, 5), None: (1, 0, 0, 0, 1)}
    assert profit_bridge(warehouse_facts(sales_frame(spark, rows)), products).count() == 2
