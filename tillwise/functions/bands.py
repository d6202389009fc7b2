"""Banding expressions: season, sale size, product margin and discount bins.

Each band is a ``when`` chain evaluated in the JVM. Where a chart needs every
band listed even when empty, ``*_labels`` returns the fixed label table to
left-join aggregates onto.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Seasons in chart order, with the calendar months each one covers.
SEASONS = [("Spring", [3, 4, 5]), ("Summer", [6, 7, 8]), ("Fall", [9, 10, 11]), ("Winter", [12, 1, 2])]

# Sale size bands: upper bounds (exclusive) in currency units, then the open top band.
SIZE_BANDS = [("Small", 50), ("Medium", 200), ("Large", 500), ("Very Large", None)]

# Product list-margin bands: upper bounds (exclusive) in percent, then the open top band.
MARGIN_BANDS = [("Low Margin", 30), ("Medium Margin", 50), ("High Margin", None)]

# Discount chart bins: right-closed on these edges, with 0 included in the first bin.
DISCOUNT_EDGES = [0, 5, 10, 15, 20, 30, 100]
# Labels the discount charts print for those bins; they read one bin low (5% is "No Discount").
DISCOUNT_LABELS = ["No Discount", "1-5%", "6-10%", "11-15%", "16-20%", "21%+"]

# Weekday names, Monday first (Monday is day 0).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Traffic-light thresholds for category margin: green above 40, orange above 30, else red.
MARGIN_STATUS = [("green", 40), ("orange", 30)]


def season(month: Column) -> Column:
    """Winter for Dec-Feb, Spring Mar-May, Summer Jun-Aug, otherwise (NULL too) Fall."""
    by_month = {name: months for name, months in SEASONS}
    return (
        F.when(month.isin(by_month["Winter"]), "Winter")
        .when(month.isin(by_month["Spring"]), "Spring")
        .when(month.isin(by_month["Summer"]), "Summer")
        .otherwise("Fall")
    )


def transaction_size(amount: Column) -> Column:
    """Small < 50, Medium < 200, Large < 500, otherwise (NULL too) Very Large."""
    expr = None
    for label, bound in SIZE_BANDS:
        if bound is None:
            return expr.otherwise(label)
        expr = F.when(amount < bound, label) if expr is None else expr.when(amount < bound, label)
    raise AssertionError("size bands must end with an open band")


def margin_category(margin_pct: Column) -> Column:
    """Low < 30, Medium < 50, otherwise (NULL too) High Margin, on the rounded margin."""
    expr = None
    for label, bound in MARGIN_BANDS:
        if bound is None:
            return expr.otherwise(label)
        expr = F.when(margin_pct < bound, label) if expr is None else expr.when(margin_pct < bound, label)
    raise AssertionError("margin bands must end with an open band")


def margin_status(margin: Column) -> Column:
    """'green' above 40, 'orange' above 30, otherwise (NULL too) 'red'."""
    (green, g), (orange, o) = MARGIN_STATUS
    return F.when(margin > g, green).when(margin > o, orange).otherwise("red")


def _discount_chain(pct: Column, values: list) -> Column:
    edges = DISCOUNT_EDGES
    expr = F.when((pct < edges[0]) | (pct > edges[-1]), F.lit(None))
    for upper, value in zip(edges[1:], values):
        expr = expr.when(pct <= upper, F.lit(value))
    return expr


def discount_range(pct: Column) -> Column:
    """Discount chart label of ``pct``; NULL outside 0..100."""
    return _discount_chain(pct, DISCOUNT_LABELS)


def discount_bin_order(pct: Column) -> Column:
    """1-based bin number of ``pct`` on the discount edges; NULL outside 0..100."""
    return _discount_chain(pct, list(range(1, len(DISCOUNT_LABELS) + 1))).cast("int")


def label_table(spark: SparkSession, labels: list[str], label_col: str, order_col: str, start: int = 1) -> DataFrame:
    """A small fixed table of chart labels with their display order."""
    rows = [(label, i) for i, label in enumerate(labels, start=start)]
    return spark.createDataFrame(rows, f"{label_col} string, {order_col} int")


def season_labels(spark: SparkSession) -> DataFrame:
    return label_table(spark, [s for s, _ in SEASONS], "season", "season_order")


def size_labels(spark: SparkSession) -> DataFrame:
    return label_table(spark, [s for s, _ in SIZE_BANDS], "transaction_size", "size_order")


def discount_labels(spark: SparkSession) -> DataFrame:
    return label_table(spark, DISCOUNT_LABELS, "discount_range", "bin_order")


def weekday_labels(spark: SparkSession) -> DataFrame:
    return label_table(spark, WEEKDAYS, "day_name", "day_order", start=0)
