"""Reading the four raw tables of the retail star.

``Star`` bundles the fact table of sale lines with its three dimension
tables. Readers take the folder as an argument and always apply the declared
schemas from :mod:`tillwise.sources.schemas`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.schemas import RAW_SCHEMAS


@dataclass
class Star:
    """The raw retail star: sale lines plus product, store and customer tables."""

    products: DataFrame
    stores: DataFrame
    customers: DataFrame
    transactions: DataFrame
    _counts: dict[str, int] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return {
            "products": self.products,
            "stores": self.stores,
            "customers": self.customers,
            "pos_transactions": self.transactions,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_SCHEMAS}

    def register_views(self, prefix: str = "") -> None:
        """Register the four tables as temp views for ad-hoc ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside ``folder``.

    A single file ``<name>.parquet`` is used when present, otherwise a folder
    ``<name>`` of part files (as Spark writes them).
    """
    single = os.path.join(folder, f"{name}.{fmt}")
    if "://" in folder or os.path.exists(single):
        return single
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(folder, name, "parquet"))
    if fmt == "csv":
        path = os.path.join(folder, name)
        return csv_reader(spark, name, has_line_breaks(spark, path)).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files at ``path`` holds a line break.

    Such a record has a line with an odd number of quotes, because quotes within
    a field are doubled. The search reads plain lines in parallel and stops at
    the first hit.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_reader(spark: SparkSession, name: str, line_breaks: bool = True):
    """CSV reader for one raw table: header line, declared schema, empty field as null.

    Files in which fields may hold ``line_breaks`` are read whole, one per task;
    others are split, so that one large file is read by many tasks.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )


def read_star(spark: SparkSession, folder: str, fmt: str = "parquet") -> Star:
    """Read products, stores, customers and pos_transactions from ``folder``."""
    return Star(
        products=read_table(spark, folder, "products", fmt),
        stores=read_table(spark, folder, "stores", fmt),
        customers=read_table(spark, folder, "customers", fmt),
        transactions=read_table(spark, folder, "pos_transactions", fmt),
    )
