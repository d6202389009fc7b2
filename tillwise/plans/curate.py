"""Curated tables: cleaned sale lines with row features, entity roll-ups, master table.

``transactions_cleaned`` is written first (partitioned by sale year) and read
back for everything else, so the de-duplication shuffle over the raw sale
lines runs once and the later tables start from stored, already-clean rows.
Each run writes a complete new set of tables into a folder of its own (the
write fails rather than touching tables already there), so a rerun replaces
the current set and never appends to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillwise.functions.bands import season, transaction_size
from tillwise.functions.calendar import calendar_columns
from tillwise.functions.numeric import round_row_ratio
from tillwise.operators.cleaning import clean_transactions
from tillwise.operators.enrich import MASTER_ATTRIBUTES, customer_features, master_dataset, product_features, store_features
from tillwise.operators.features import margin_pct_expr
from tillwise.sources.attempts import finish, finished_parts, new_attempt
from tillwise.sources.star import Star

CURATED_TABLES = ["transactions_cleaned", "customers_cleaned", "products_cleaned", "stores_cleaned", "master_dataset"]


#: Row features that take longer to derive again than to send along with a sale line.
SENT_FEATURES = ("profit_margin_pct", "revenue_per_unit")


def row_features() -> dict[str, Column]:
    """Calendar, season, sale-metric and size columns and ``calculated_profit`` of a cleaned sale line, by name."""
    cal = calendar_columns(F.col("transaction_date"))
    return {
        "calculated_profit": (F.col("total_amount") - F.col("total_cost")).cast("decimal(13,2)"),
        **cal,
        "season": season(cal["month"]),
        "profit_margin_pct": margin_pct_expr(),
        "discount_given": F.coalesce(F.col("discount_pct") > 0, F.lit(False)).cast("int"),
        "revenue_per_unit": round_row_ratio(F.col("total_amount"), F.col("quantity"), 2, num_scale=2, den_scale=0),
        "transaction_size": transaction_size(F.col("total_amount")),
    }


def transactions_cleaned(tx: DataFrame) -> DataFrame:
    """Cleaned sale lines with their row features.

    The stored year, month, quarter and day_of_week are replaced by values
    derived from the parsed sale date (day_of_week becomes Monday = 0).
    """
    return clean_transactions(tx).withColumns(row_features())


def master_cleaned(clean: DataFrame, raw: Star) -> DataFrame:
    """The master table of stored ``transactions_cleaned``.

    Most row features are derived again once the lines have met their customers,
    so that they are not sent between machines for it.
    """
    light = {name: feature for name, feature in row_features().items() if name not in SENT_FEATURES}
    master = master_dataset(clean.drop(*light), raw.products, raw.stores, raw.customers)
    return master.withColumns(light).select(*clean.columns, *MASTER_ATTRIBUTES)


def curated_paths(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in CURATED_TABLES}


def read_curated(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The five curated tables of the last finished run of :func:`curate_tables`."""
    last = finished_parts(spark, out_dir).orderBy(F.col("part").desc()).first()
    if last is None:
        raise FileNotFoundError(f"no finished run of curate_tables in {out_dir}")
    return {name: spark.read.parquet(path) for name, path in curated_paths(f"{out_dir}/data/part={last.part}/attempt={last.attempt}").items()}


def curate_tables(spark: SparkSession, raw: Star, out_dir: str) -> DataFrame:
    """Write the five curated tables under ``out_dir``; returns table_name, record_count.

    Every run writes all tables anew. Once the last one is complete the run
    replaces the one before for :func:`read_curated`; earlier files stay until
    the folder's owner expires them. Row counts are observed while writing.
    """
    run = 1 + (finished_parts(spark, out_dir).agg(F.max("part")).first()[0] or 0)
    attempt, folder = new_attempt(out_dir, run)
    paths = curated_paths(folder)
    counts = {}

    def write(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        obs = Observation(f"curated_{name}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(paths[name])
        counts[name] = int(obs.get.get("rows", 0))

    write("transactions_cleaned", transactions_cleaned(raw.transactions), ("year",))
    clean = spark.read.parquet(paths["transactions_cleaned"])
    write("customers_cleaned", customer_features(clean, raw.customers))
    write("products_cleaned", product_features(clean, raw.products))
    write("stores_cleaned", store_features(clean, raw.stores))
    write("master_dataset", master_cleaned(clean, raw))
    finish(spark, out_dir, run, attempt)
    return spark.createDataFrame([(n, counts[n]) for n in CURATED_TABLES], "table_name string, record_count bigint")
