"""Headered CSV export of the raw tables.

Each table goes to its own folder of CSV part files, one header line per
file, columns in table order. Null is an empty field, decimals are written in
plain notation and timestamps in ISO 8601 with microseconds; padding
spaces are kept. Quotes inside a
field are doubled, and fields holding commas, quotes or line breaks are
quoted, so :func:`tillwise.sources.star.csv_reader` with the declared schema
reads back the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillwise.sources.star import Star

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as headered CSV files into the new folder ``path``; returns rows written."""
    obs = Observation(f"csv_{abs(hash(path))}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return int(obs.get.get("rows", 0))


def export_star_csv(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write the four raw tables to ``out_dir/<table>`` as CSV; returns table_name, record_count."""
    counts = [(name, write_csv(df, f"{out_dir}/{name}")) for name, df in star.tables().items()]
    return spark.createDataFrame(counts, "table_name string, record_count bigint")
