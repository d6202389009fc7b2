"""Loading sale lines that pass the row rules, and keeping the others with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.validation import first_usable, with_reasons
from tillwise.sources.schemas import FACT_COLUMNS
from tillwise.sources.star import Star
from tillwise.sources.warehouse import ARRIVAL_COLUMN, append_if_absent, conform_to_warehouse
from tillwise.sources.workspace import checkpointed


def load_validated(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Append passing sale lines to ``folder/fact_sales`` and the others to ``folder/quarantine``.

    Per transaction id the first line that passes is loaded, even if failing
    ones came before; an id without any is quarantined as its first line, raw
    and with its ``reasons``. Ids that ``fact_sales`` already holds are not
    loaded again, so an id quarantined earlier is loaded once a good line of it
    arrives. Returns ``transaction_id, loaded, ingest_seq, reasons`` per id.
    """
    masters = {"product_id": star.products, "store_id": star.stores, "customer_id": star.customers}
    judged = checkpointed(first_usable(with_reasons(star.transactions, masters)))
    passed = F.size("reasons") == 0
    good = conform_to_warehouse(judged.where(passed), "pos_transactions", (ARRIVAL_COLUMN,))
    append_if_absent(spark, f"{folder}/fact_sales", good, "transaction_id", ARRIVAL_COLUMN, FACT_COLUMNS)
    judged.where(~passed).write.mode("append").parquet(f"{folder}/quarantine")
    return judged.select("transaction_id", passed.alias("loaded"), "ingest_seq", "reasons")
