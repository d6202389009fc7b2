"""Round trips of the sinks and restarts of the streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.rows import sales_frame
from tillwise.operators.enrich import MASTER_ATTRIBUTES, master_dataset
from tillwise.plans.curate import curate_tables, read_curated
from tillwise.sources.csv_export import export_star_csv
from tillwise.sources.star import csv_reader, read_star, read_table


def _multiset_equal(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _blank_as_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def test_csv_export_reads_back_the_same_rows(spark, tmp_path):
    star = read_star(spark, data_folder("odd"))
    counts = {r.table_name: r.record_count for r in export_star_csv(spark, star, str(tmp_path)).collect()}
    for name, df in star.tables().items():
        back = csv_reader(spark, name).csv(str(tmp_path / name))
        assert counts[name] == df.count()
        assert _multiset_equal(_blank_as_null(df), _blank_as_null(back)), name


def test_curated_tables_are_replaced_by_a_rerun(spark, tmp_path):
    star = read_star(spark, data_folder("sf0.001"))
    out = str(tmp_path / "curated")
    counts = {r.table_name: r.record_count for r in curate_tables(spark, star, out).collect()}
    ids = star.transactions.select("transaction_id").distinct().count()
    assert counts["transactions_cleaned"] == ids == counts["master_dataset"]
    assert counts["customers_cleaned"] == star.customers.select("customer_id").distinct().count()
    assert counts["products_cleaned"] == star.products.count()
    again = {r.table_name: r.record_count for r in curate_tables(spark, star, out).collect()}
    assert again == counts
    assert {r.table_name: r.record_count for r in _recount(spark, out)} == counts
    clean = read_curated(spark, out)["transactions_cleaned"]
    revenue = clean.agg(F.sum("total_amount")).first()[0]
    master_revenue = read_curated(spark, out)["master_dataset"].agg(F.sum("total_amount")).first()[0]
    assert revenue == master_revenue


def test_master_table_repeats_the_cleaned_lines(spark, tmp_path, capsys):
    star = read_star(spark, data_folder("odd"))
    curate_tables(spark, star, str(tmp_path / "curated"))
    tables = read_curated(spark, str(tmp_path / "curated"))
    clean, master = tables["transactions_cleaned"], tables["master_dataset"]
    assert master.columns == clean.columns + MASTER_ATTRIBUTES
    repeated = master.select(clean.columns)
    assert repeated.schema == clean.schema and repeated.exceptAll(clean).isEmpty() and clean.exceptAll(repeated).isEmpty()
    # Lines meet their customers, for which they may have to move, before they get any product's texts.
    master_dataset(clean, star.products, star.stores, star.customers).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Join [product_id") < plan.index("Join [customer_id")


def _recount(spark, out):
    return [
        type("Row", (), {"table_name": name, "record_count": df.count()})
        for name, df in read_curated(spark, out).items()
    ]


def _slices(spark, landing, rows_by_slice):
    for i, rows in enumerate(rows_by_slice):
        path = f"{landing}/slice-{i:03d}"
        if not os.path.exists(path):
            sales_frame(spark, rows).coalesce(1).write.parquet(path)


def test_a_large_csv_file_is_split_unless_fields_hold_line_breaks(spark, tmp_path):
    lines = [f"{i},Product {i},Food,1.00,2.00" for i in range(20_000)]
    header = "product_id,product_name,category,unit_cost,unit_price"
    for name, more in (("plain", '7,"Say ""hi"", please",Food,1.00,2.00'), ("broken", '7,"two\nlines",Food,1.00,2.00')):
        (tmp_path / name / "products").mkdir(parents=True)
        (tmp_path / name / "products" / "all.csv").write_text("\n".join([header, *lines, more]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        plain, broken = (read_table(spark, str(tmp_path / name), "products", "csv") for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
        assert plain.where("product_name = 'Say \"hi\", please'").count() == 1 and plain.count() == 20_001
        assert broken.where("product_name = 'two\nlines'").count() == 1 and broken.count() == 20_001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
