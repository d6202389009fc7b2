"""One label for the spellings that split a report group, such as ' card' and 'Card'."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small

#: Label columns by table.
LABEL_COLUMNS = {
    "pos_transactions": ["payment_method"],
    "customers": ["customer_segment"],
    "products": ["category"],
    "stores": ["region", "city", "state"],
}


def tidy(text: Column) -> Column:
    """``text`` without outer white space and with one space for each inner run of it; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", ""), F.lit(""))


def label_spellings(tables: dict[str, DataFrame], columns: dict[str, list[str]] = LABEL_COLUMNS) -> DataFrame:
    """The spellings in use in each label column, and the label that stands for them.

    Columns: ``table_name, column_name, spelling, label, row_count``. Spellings
    that differ in case and white space only are one label, named after the tidy
    form on most rows; of equally frequent forms the lowest in code point order.
    Blank spellings have no label, and nulls are not listed. Each table is read
    once and reduced to its distinct spellings.
    """

    def counted(table: str) -> DataFrame:
        texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns[table]]))
        rows = tables[table].select(F.lit(table).alias("table_name"), texts.alias("t")).select("table_name", "t.*").where("spelling IS NOT NULL")
        return rows.groupBy("table_name", "column_name", "spelling").agg(F.count(F.lit(1)).alias("row_count"))

    spellings = reduce(DataFrame.unionByName, [counted(table) for table in columns]).withColumn("form", tidy(F.col("spelling")))
    group = ["table_name", "column_name", F.lower("form")]
    on_rows = F.sum("row_count").over(Window.partitionBy(*group, "form"))
    best = Window.partitionBy(*group).orderBy(F.desc("form_rows"), "form")
    labelled = spellings.withColumn("form_rows", on_rows).withColumn("label", F.first("form").over(best))
    return labelled.select("table_name", "column_name", "spelling", "label", "row_count")


def with_labels(rows: DataFrame, table: str, spellings: DataFrame, columns: dict[str, list[str]] = LABEL_COLUMNS) -> DataFrame:
    """``rows`` of ``table`` with labels in place of spellings; blank ones become null."""
    for column in columns[table]:
        own = spellings.where((F.col("table_name") == table) & (F.col("column_name") == column))
        labels = own.select(F.col("spelling").alias(column), F.col("label").alias("_label"))
        rows = rows.join(broadcast_if_small(labels), column, "left").withColumn(column, F.col("_label")).select(rows.columns)
    return rows


def _spellings_sql() -> str:
    once = {
        "pos_transactions": "(SELECT * FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)",
        "customers": "(SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)",
    }
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS spelling, count(*) AS row_count FROM {once.get(t, t)} WHERE {c} IS NOT NULL GROUP BY ALL"
        for t, columns in LABEL_COLUMNS.items()
        for c in columns
    )


CONFORM_LABELS_SQL = f"""
WITH s AS (SELECT *, nullif(trim(regexp_replace(spelling, '\\s+', ' ', 'g')), '') AS form FROM ({_spellings_sql()})),
f AS (SELECT table_name, column_name, form, sum(row_count) AS n FROM s GROUP BY ALL),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY table_name, column_name, lower(form) ORDER BY n DESC, form) = 1)
SELECT s.table_name, s.column_name, s.spelling, l.form AS label, s.row_count
FROM s LEFT JOIN l ON l.table_name = s.table_name AND l.column_name = s.column_name AND lower(l.form) = lower(s.form)
"""
