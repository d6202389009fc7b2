"""Hand-worked edge cases of the operators on tiny tables built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import customers_frame, products_frame, sale, sales_frame, stores_frame
from tillwise.functions.bands import discount_range, margin_category, transaction_size
from tillwise.functions.numeric import exact_mean, round_ratio
from tillwise.functions.text import currency_text
from tillwise.operators import charts, customers, features, quality, reports
from tillwise.operators.cleaning import cleaned_facts, warehouse_facts
from tillwise.operators.cooccurrence import cross_sell_pairs
from tillwise.operators.quantiles import distinct_counts, exact_quantiles


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_round_ratio_is_half_away_from_zero_on_exact_value(spark):
    df = spark.createDataFrame(
        [(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("0.02"), 3), (Decimal("1.00"), 0)], "n decimal(12,2), d long"
    )
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, 2, 0)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.01"), None]


def test_exact_mean_does_not_round_twice(spark):
    # 0.00499975 is below the tie: a six-place mean would round it up to 0.01.
    df = spark.createDataFrame([(Decimal("19.999"), 4000)], "s decimal(22,3), c long")
    assert df.select(exact_mean(F.col("s"), F.col("c"), 2, 3)).first()[0] == Decimal("0.00")


def test_price_lines_rounds_each_step(spark):
    tx = sales_frame(spark, [sale(1, product_id=7, unit_price=19.99, quantity=3, discount_pct=15)])
    products = products_frame(spark, [(7, "Made-up Kettle", "Home", 10.00, 19.99)])
    row = features.price_lines(cleaned_facts(tx), products).first()
    assert (row.discount_amount, row.total_amount, row.total_cost, row.profit, row.profit_margin) == (
        Decimal("9.00"), Decimal("50.97"), Decimal("30.00"), Decimal("20.97"), Decimal("41.14"),
    )


def test_calendar_uses_iso_week_and_calendar_year(spark):
    tx = sales_frame(spark, [sale(1, transaction_date="2023-01-01")])
    row = features.calendar_features(cleaned_facts(tx)).first()
    assert (row.year, row.week_of_year, row.day_of_week, row.is_weekend, row.day_name) == (2023, 52, 6, 1, "Sunday")
    assert reports.daily_pattern(warehouse_facts(tx)).first().day_number == 0


def test_null_date_calendar_is_null_but_not_weekend(spark):
    tx = sales_frame(spark, [sale(1, transaction_date=None)])
    row = features.calendar_features(cleaned_facts(tx)).first()
    assert row.year is None and row.is_weekend == 0


def test_sale_metrics_divide_by_zero_gives_null(spark):
    tx = sales_frame(spark, [sale(1, total_amount=0, quantity=0, profit=0)])
    row = features.sale_metrics(cleaned_facts(tx)).first()
    assert row.profit_margin_pct is None and row.revenue_per_unit is None


def test_size_bands_and_null_amount(spark):
    df = _one_col(spark, ["49.99", "50", "200", "500", None], "string").select(F.col("v").cast("decimal(12,2)").alias("v"))
    got = [r[0] for r in df.select(transaction_size(F.col("v"))).collect()]
    assert got == ["Small", "Medium", "Large", "Very Large", "Very Large"]


def test_margin_band_uses_rounded_margin(spark):
    products = products_frame(spark, [(1, "Made-up Lamp", "Home", 700.04, 1000.00)])
    row = features.product_margin_bands(products).first()
    assert (row.margin_pct, row.margin_category) == (Decimal("30.00"), "Medium Margin")
    assert spark.range(1).select(margin_category(F.lit(None).cast("decimal(5,2)"))).first()[0] == "High Margin"


def test_discount_bins_are_shifted_and_right_closed(spark):
    df = _one_col(spark, [0, 5, 10, 30, 40, 101], "int")
    got = [r[0] for r in df.select(discount_range(F.col("v"))).collect()]
    assert got == ["No Discount", "No Discount", "1-5%", "16-20%", "21%+", None]


def test_currency_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.895"),), (Decimal("-1234.5"),), (Decimal("0.5"),), (None,)], "v decimal(13,3)"
    )
    got = [r[0] for r in df.select(currency_text(F.col("v"), scale=3)).collect()]
    assert got == ["$1,234,567.90", "$-1,234.50", "$.50", None]


def test_exact_quantiles_interpolate(spark):
    df = _one_col(spark, [1, 2, 3, 4, None], "int")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (row.a, row.b, row.c) == (1.75, 2.5, 3.25)


@pytest.fixture
def all_partitions(spark):
    """Keeps every shuffle partition, so that small test tables are spread over all buckets."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_quantiles_match_numpy_on_skewed_values(spark, all_partitions):
    rng = np.random.default_rng(7)
    values = np.round(np.concatenate([rng.exponential(20, 3000), [250000.0, -90.0]]), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").select(F.col("v").cast("decimal(12,2)").alias("v"))
    row = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"]).first()
    want = np.quantile(values, [0.1, 0.25, 0.5, 0.9])
    assert np.allclose([row.a, row.b, row.c, row.d], want, rtol=0, atol=1e-9)


def test_one_huge_value_does_not_crowd_the_others_into_one_bucket(spark, all_partitions):
    counted = distinct_counts(spark.range(8000).select(F.when(F.col("id") == 0, 10**15).otherwise(F.col("id")).alias("v")), "v")
    sizes = [r["count"] for r in counted.groupBy("_b").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000


def test_iqr_fences_and_outliers(spark):
    rows = [sale(i + 1, total_amount=v) for i, v in enumerate([1, 2, 3, 4, 100])]
    out = quality.iqr_outliers(cleaned_facts(sales_frame(spark, rows))).collect()
    assert len(out) == 1 and out[0].total_amount == Decimal("100.00")
    assert (out[0].lower_fence, out[0].upper_fence, out[0].outlier_count) == (-1.0, 7.0, 1)
    rows = [sale(i + 10, total_amount=v) for i, v in enumerate([1, 2, 3, 4, 7])]
    assert quality.iqr_outliers(cleaned_facts(sales_frame(spark, rows))).count() == 0


def test_frequency_score_splits_equal_frequencies_by_id(spark):
    rows = [sale(i, customer_id=500 + i, transaction_date="2023-01-0%d" % i) for i in range(1, 7)]
    scores = customers.rfm_scores(cleaned_facts(sales_frame(spark, rows))).orderBy("customer_id").collect()
    assert [r.f_score for r in scores] == [1, 1, 2, 3, 4, 4]


def test_frequency_score_matches_rank_formula_with_ties(spark):
    freqs = [3, 1, 1, 2, 5, 1, 2, 2, 4, 1, 3]
    rows, tid = [], 0
    for c, f in enumerate(freqs):
        for _ in range(f):
            tid += 1
            rows.append(sale(tid, customer_id=900 + c))
    scores = {r.customer_id: r.f_score for r in customers.rfm_scores(cleaned_facts(sales_frame(spark, rows))).collect()}
    order = sorted(range(len(freqs)), key=lambda c: (freqs[c], 900 + c))
    n = len(freqs)
    for r, c in enumerate(order, start=1):
        assert scores[900 + c] == 1 + sum(4 * (r - 1) > k * (n - 1) for k in (1, 2, 3))


def test_cohort_periods_and_matrix_gaps(spark):
    rows = [sale(i, customer_id=7, transaction_date=d) for i, d in enumerate(["2022-12-31", "2023-01-01", "2023-03-15"], 1)]
    counts = customers.cohort_counts(cleaned_facts(sales_frame(spark, rows)))
    got = sorted((r.cohort, r.period_number) for r in counts.collect())
    assert got == [(dt.date(2022, 12, 1), 0), (dt.date(2022, 12, 1), 1), (dt.date(2022, 12, 1), 3)]
    row = customers.cohort_matrix(counts).first()
    assert (row.period_0, row.period_1, row.period_2, row.period_3) == (1, 1, None, 1)


def test_store_ranking_ties_share_rank(spark):
    rows = [sale(1, store_id=1, total_amount=100), sale(2, store_id=2, total_amount=100), sale(3, store_id=3, total_amount=50)]
    stores = stores_frame(spark, [(i, f"Made-up Store {i}", "Metro", "Town", "Prov", "2010-01-01") for i in (1, 2, 3)])
    ranks = sorted(r.revenue_rank for r in reports.store_ranking(warehouse_facts(sales_frame(spark, rows)), stores).collect())
    assert ranks == [1, 1, 3]


def test_segment_lifetime_value_is_mean_of_means(spark):
    rows = [sale(1, customer_id=1, total_amount=10), sale(2, customer_id=1, total_amount=30), sale(3, customer_id=2, total_amount=100)]
    cust = customers_frame(spark, [(1, "Made-up A", None, "2020-01-01", "Gold"), (2, "Made-up B", None, "2020-01-01", "Gold")])
    row = reports.segment_lifetime_value(warehouse_facts(sales_frame(spark, rows)), cust).first()
    assert (row.avg_lifetime_value, row.avg_transaction_value) == (Decimal("70.00"), Decimal("60.00"))


def test_idle_store_age_and_totals(spark):
    tx = sales_frame(spark, [sale(1, store_id=99)])
    stores = stores_frame(spark, [(5, "Made-up Idle", "Metro", "Town", "Prov", "2020-02-29")])
    row = reports.store_age_performance(warehouse_facts(tx), stores, dt.date(2021, 2, 28)).first()
    assert (row.store_age_years, row.transactions, row.revenue) == (0, 0, None)


def test_cross_sell_pairs_and_basket(spark):
    rows = [
        sale(1, customer_id=3, product_id=1, total_amount=10),
        sale(2, customer_id=3, product_id=1, total_amount=20),
        sale(3, customer_id=3, product_id=2, total_amount=5),
    ]
    products = products_frame(spark, [(1, "Made-up One", "A", 1, 2), (2, "Made-up Two", "A", 1, 2)])
    tx = sales_frame(spark, rows)
    row = cross_sell_pairs(warehouse_facts(tx), products).first()
    assert (row.times_bought_together, row.combined_revenue) == (2, Decimal("40.00"))
    b = customers.baskets(cleaned_facts(tx).withColumn("ingest_seq", F.col("transaction_id")), "ingest_seq").first()
    assert (b.product_ids, b.basket_size) == ([1, 1, 2], 3)


def test_cross_sell_skips_pairs_with_null_amount(spark):
    rows = [sale(1, customer_id=3, product_id=1, total_amount=None), sale(2, customer_id=3, product_id=2, total_amount=5)]
    products = products_frame(spark, [(1, "Made-up One", "A", 1, 2), (2, "Made-up Two", "A", 1, 2)])
    row = cross_sell_pairs(warehouse_facts(sales_frame(spark, rows)), products).first()
    assert (row.times_bought_together, row.combined_revenue) == (1, None)


def test_cross_sell_tasks_hold_a_bounded_number_of_pairs(monkeypatch):
    from tillwise.operators import cooccurrence

    # Made-up baskets: each of 30 customers buys 40 products on one day.
    lines = pd.DataFrame({"customer_id": np.repeat(np.arange(30), 40), "_day": 1, "product_id": np.tile(np.arange(40), 30), "_n": 1, "_nn": 1, "_cents": 100})
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_CHUNK", 1000)
    whole = list(cooccurrence.cooccurrence_cells(iter([lines])))
    monkeypatch.setattr(cooccurrence, "HELD_CELLS", 1500)
    parts = list(cooccurrence.cooccurrence_cells(iter([lines[:500], lines[500:]])))
    assert len(whole) == 1 and len(parts) > 1 and max(map(len, parts)) <= 1500
    summed = pd.concat(parts).groupby(["product_1_id", "product_2_id"]).sum()
    assert summed.equals(whole[0].groupby(["product_1_id", "product_2_id"]).sum()) and set(summed["pairs"]) == {30}


def test_cross_sell_divides_a_large_basket(monkeypatch):
    from tillwise.operators import cooccurrence

    # A made-up basket of 60 products, which make 1,770 pairs.
    basket = pd.DataFrame({"customer_id": 1, "_day": 1, "product_id": np.arange(60), "_n": 1, "_nn": 1, "_cents": 100})
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_CHUNK", 100)
    parts = list(cooccurrence._cells(basket))
    assert max(map(len, parts)) <= 100 and sum(map(len, parts)) == 1770
    assert len(pd.concat(parts).drop_duplicates(["product_1_id", "product_2_id"])) == 1770


def test_ltv_histogram_bins_and_median(spark):
    rows = [sale(1, customer_id=1, total_amount=0), sale(2, customer_id=2, total_amount=5), sale(3, customer_id=3, total_amount=10), sale(4, customer_id=4, total_amount=None)]
    cust = customers_frame(spark, [(i, f"Made-up {i}", None, None, "Standard") for i in (1, 2, 3, 4)])
    hist = charts.ltv_histogram(cleaned_facts(sales_frame(spark, rows)), cust, bins=2).collect()
    assert [r.customers for r in hist] == [1, 2] and hist[0].median_ltv == 5.0


def test_scores_do_not_depend_on_the_number_of_buckets(spark, request):
    freqs = [3, 1, 1, 2, 5, 1, 2, 2, 4, 1, 3, 7, 2]
    rows, tid = [], 0
    for c, f in enumerate(freqs):
        for i in range(f):
            tid += 1
            rows.append(sale(tid, customer_id=700 + c, total_amount=10 * (c + 1) + i, transaction_date=f"2023-02-{1 + c:02d}"))
    facts = cleaned_facts(sales_frame(spark, rows))
    one_bucket = sorted(tuple(r) for r in customers.rfm_scores(facts).collect())
    request.getfixturevalue("all_partitions")
    assert one_bucket == sorted(tuple(r) for r in customers.rfm_scores(facts).collect())


def test_row_ratio_matches_wide_ratio(spark):
    from tillwise.functions.numeric import round_row_ratio

    # Made-up amounts around rounding ties and signs.
    pairs = [("0.01", "3.00"), ("-0.05", "0.08"), ("12.35", "-0.02"), ("9999999999.99", "0.01"), ("0.00", "0.00"), ("1.00", "8.00")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "p decimal(12,2), t decimal(12,2)")
    wide = round_ratio(F.col("p") * 100, F.col("t"), 2, 2, 2)
    narrow = round_row_ratio(F.col("p") * 100, F.col("t"), 2, 2, 2)
    for w, n in df.select(wide, narrow).collect():
        assert w == n


def test_skew_safe_join_equals_plain_join(spark):
    from tillwise.functions.joins import skew_safe_join

    # Made-up rows: key 1 holds most of them, key None and key 99 (no profile) also occur.
    keys = [1] * 60 + [2, 3, 3, None, None, 99] + list(range(4, 30))
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, k long")
    profile = spark.createDataFrame([(k, f"attr-{k}") for k in range(1, 30)], "k long, attr string")
    counts = facts.filter("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    for how in ("left", "inner"):
        split = skew_safe_join(facts, profile, "k", counts, how=how, hot_share=0.1)
        plain = facts.join(profile, "k", how).select(*split.columns)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        cold_side = split._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1]
        assert "isnotnull(k" in cold_side.split("Join")[0], "rows without a key reach the shuffle join"


def test_format_report_renders_after_sorting(spark):
    from tillwise.functions.text import format_report

    df = spark.createDataFrame([("a", Decimal("1234.50"), Decimal("12.30"))], "k string, revenue decimal(22,2), share decimal(22,2)")
    row = format_report(df, money=["revenue"], percent=["share"]).first()
    assert (row.revenue, row.share) == ("$1,234.50", "12.30%")


def test_region_category_grid_is_a_view_of_the_long_matrix(spark):
    long = spark.createDataFrame(
        [("Metro", "Books", Decimal("5.00")), ("Metro", "Toys", Decimal("0.00")), ("Northern", "Books", Decimal("2.50")), ("Northern", "Toys", Decimal("1.00"))],
        "region string, category string, revenue decimal(22,2)",
    )
    grid = {r.region: (r.Books, r.Toys) for r in charts.region_category_grid(long).collect()}
    assert grid == {"Metro": (Decimal("5.00"), Decimal("0.00")), "Northern": (Decimal("2.50"), Decimal("1.00"))}


def test_unparsable_sale_date_fails_the_job(spark):
    import pytest

    # Made-up corrupt date text.
    tx = sales_frame(spark, [sale(1, transaction_date="2023-13-45"), sale(2, transaction_date=None)])
    with pytest.raises(Exception, match="unparsable date"):
        cleaned_facts(tx).collect()


def test_only_iso_sale_dates_are_parsed(spark):
    import pytest

    # Made-up spellings that a plain cast to a date would accept.
    for text in ("2023-5-1", "2023-05", " 2023-05-01", "2023-05-01 10:00:00"):
        with pytest.raises(Exception, match="unparsable date|INCONSISTENT_BEHAVIOR"):
            cleaned_facts(sales_frame(spark, [sale(1, transaction_date=text)])).collect()
    leap = cleaned_facts(sales_frame(spark, [sale(1, transaction_date="2024-02-29")])).first()
    assert leap.transaction_date.isoformat() == "2024-02-29"


def test_tables_stored_as_part_folders_are_read(spark, tmp_path):
    from tillwise.sources.star import read_star

    products_frame(spark, [(1, "Made-up One", "A", 1, 2)]).write.parquet(str(tmp_path / "products"))
    stores_frame(spark, [(1, "Made-up Store", "Metro", "Town", "Prov", None)]).write.parquet(str(tmp_path / "stores"))
    customers_frame(spark, [(1, "Made-up Buyer", None, None, "Gold")]).write.parquet(str(tmp_path / "customers"))
    sales_frame(spark, [sale(1, customer_id=1, store_id=1, product_id=1)]).write.parquet(str(tmp_path / "pos_transactions"))
    star = read_star(spark, str(tmp_path))
    assert [t.count() for t in star.tables().values()] == [1, 1, 1, 1]
    assert reports.category_performance(warehouse_facts(star.transactions), star.products).first().transactions == 1


def test_segment_mean_sale_rounds_the_exact_mean(spark):
    # Mean sales of 0.005 and 0.045 have the exact mean 0.025.
    amounts = [(1, 100, 0.01), (2, 100, 0), (3, 101, 0.09), (4, 101, 0)]
    tx = sales_frame(spark, [sale(i, customer_id=c, total_amount=a) for i, c, a in amounts])
    buyers = customers_frame(spark, [(c, f"Buyer {c}", None, "2022-01-01", "Standard") for c in (100, 101)])
    row = reports.segment_lifetime_value(warehouse_facts(tx), buyers).first()
    assert row.avg_transaction_value == Decimal("0.03")


def test_cohort_matrix_refuses_periods_without_a_column(spark):
    counts = spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2025, 1, 1), 36, 4)], "cohort date, order_month date, period_number int, buyers long")
    with pytest.raises(Exception, match="found period 36"):
        customers.cohort_matrix(counts).collect()
