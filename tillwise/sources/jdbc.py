"""Insert-if-absent load into a relational warehouse over JDBC.

Keys already stored are read with a JDBC query of the key column only, the
batch is reduced to its first row per absent key (as in
:mod:`tillwise.sources.warehouse`), and the rows are appended with JDBC batch
inserts of ``batch_size`` rows. Executors write in parallel, one connection
per partition; ``num_partitions`` caps the connections. The target tables must
exist with a unique key, as the warehouse defines them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import TABLE_KEYS, WAREHOUSE_NAMES
from tillwise.sources.star import Star
from tillwise.sources.warehouse import ARRIVAL_COLUMN, conform_to_warehouse, new_rows, warehouse_columns

BATCH_ROWS = 1000


def stored_keys(spark: SparkSession, url: str, table: str, key: str, props: Mapping[str, str]) -> DataFrame:
    """The key column of a warehouse table read over JDBC."""
    return spark.read.jdbc(url, f"(SELECT {key} FROM {table}) stored_keys", properties=dict(props))


def write_jdbc(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    key: str,
    props: Mapping[str, str],
    order_by: str | None = None,
    columns: list[str] | None = None,
    batch_size: int = BATCH_ROWS,
    num_partitions: int = 8,
) -> DataFrame:
    """Append the first row of every key not yet stored in ``table``; returns the rows sent."""
    columns = columns or [c for c in batch.columns if c != order_by]
    rows = new_rows(stored_keys(spark, url, table, key, props), batch, key, order_by).select(*columns)
    (
        rows.coalesce(num_partitions)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=dict(props))
    )
    return rows


def load_warehouse_jdbc(spark: SparkSession, raw: Star, url: str, props: Mapping[str, str]) -> None:
    """Insert-if-absent load of the four raw tables into the JDBC warehouse, dimensions first."""
    for table in ("products", "stores", "customers", "pos_transactions"):
        order_by = ARRIVAL_COLUMN if table == "pos_transactions" else None
        conformed = conform_to_warehouse(raw.table(table), table, (ARRIVAL_COLUMN,) if order_by else ())
        write_jdbc(
            spark, conformed, url, WAREHOUSE_NAMES[table], TABLE_KEYS[table], props, order_by, warehouse_columns(table)
        )
