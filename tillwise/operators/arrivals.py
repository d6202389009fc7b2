"""Sale lines by their arrivals: late deliveries, and corrections of lines already loaded.

The warehouse keeps the first arrival of every transaction id. A correction is
a later arrival of the same id; arrivals that share an ``ingest_seq`` are copies
of one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.operators.cleaning import parse_dates
from tillwise.sources.schemas import FACT_COLUMNS, TOTAL


def restated_lines(tx: DataFrame) -> DataFrame:
    """The last arrival of every transaction id, with what it replaces.

    The fact columns and ``ingest_seq`` are those of the last arrival;
    ``loaded_seq``, ``loaded_date``, ``loaded_amount`` and ``loaded_profit``
    those of the first. Both come from one pass over the arrivals of an id.
    """
    lines = parse_dates(tx, ["transaction_date"]).select(*FACT_COLUMNS, "ingest_seq")
    arrivals = Window.partitionBy("transaction_id").orderBy("ingest_seq")
    first = F.first(F.struct("ingest_seq", "transaction_date", "total_amount", "profit"))
    marked = lines.withColumns({"_first": first.over(arrivals), "_next": F.lead("ingest_seq").over(arrivals)})
    return marked.where("_next IS NULL").select(
        *FACT_COLUMNS,
        "ingest_seq",
        F.col("_first.ingest_seq").alias("loaded_seq"),
        F.col("_first.transaction_date").alias("loaded_date"),
        F.col("_first.total_amount").alias("loaded_amount"),
        F.col("_first.profit").alias("loaded_profit"),
    )


def monthly_restatement(restated: DataFrame) -> DataFrame:
    """Revenue and profit per sale month as loaded and as restated, and the number of corrected lines.

    A line counts in the month of its own version's date; versions without a
    date share the null month. A correction that moves a line to another month
    moves its revenue there.
    """
    nothing = F.lit(0).cast("decimal(12,2)")
    amount, profit = F.coalesce("total_amount", nothing), F.coalesce("profit", nothing)
    loaded_amount, loaded_profit = F.coalesce("loaded_amount", nothing), F.coalesce("loaded_profit", nothing)
    corrected = (F.col("ingest_seq") > F.col("loaded_seq")).cast("long")

    def version(date, *figures):
        names = ("corrected_lines", "loaded_revenue", "restated_revenue", "loaded_profit", "restated_profit")
        return F.struct(month_start(F.col(date)).alias("month"), *(f.alias(n) for f, n in zip(figures, names, strict=True)))

    versions = F.array(
        version("loaded_date", F.lit(0).cast("long"), loaded_amount, nothing, loaded_profit, nothing),
        version("transaction_date", corrected, nothing, amount, nothing, profit),
    )
    sums = restated.select(F.inline(versions)).groupBy("month")
    money = ("loaded_revenue", "restated_revenue", "loaded_profit", "restated_profit")
    return sums.agg(F.sum("corrected_lines").alias("corrected_lines"), *(F.sum(c).cast(TOTAL).alias(c) for c in money))


MONTHLY_RESTATEMENT_SQL = """
WITH a AS (SELECT DISTINCT transaction_id, ingest_seq, date_trunc('month', CAST(transaction_date AS DATE)) AS month, total_amount, profit
           FROM pos_transactions),
v AS (SELECT *, ingest_seq = min(ingest_seq) OVER w AS loaded, ingest_seq = max(ingest_seq) OVER w AS restated
      FROM a WINDOW w AS (PARTITION BY transaction_id))
SELECT CAST(month AS DATE) AS month, count(*) FILTER (restated AND NOT loaded) AS corrected_lines,
       CAST(coalesce(sum(total_amount) FILTER (loaded), 0) AS DECIMAL(22,2)) AS loaded_revenue,
       CAST(coalesce(sum(total_amount) FILTER (restated), 0) AS DECIMAL(22,2)) AS restated_revenue,
       CAST(coalesce(sum(profit) FILTER (loaded), 0) AS DECIMAL(22,2)) AS loaded_profit,
       CAST(coalesce(sum(profit) FILTER (restated), 0) AS DECIMAL(22,2)) AS restated_profit
FROM v WHERE loaded OR restated GROUP BY 1
"""


def arrival_lag(tx: DataFrame) -> DataFrame:
    """Days from sale to arrival (UTC) per source file and sale month, over all arrivals.

    Arrivals without a sale date count in a row with null month and lags.
    """
    lines = tx.select("ingest_seq", "source_file", "transaction_date", "ingested_at").dropDuplicates(["ingest_seq"])
    # Days since 1970 of an instant are its UTC date, whatever the session's time zone.
    arrived = F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int")
    dated = parse_dates(lines, ["transaction_date"])
    lags = dated.select("source_file", month_start(F.col("transaction_date")).alias("month"), (arrived - F.unix_date("transaction_date")).alias("lag"))
    return lags.groupBy("source_file", "month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("lag").alias("min_lag_days"),
        F.avg("lag").alias("avg_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


ARRIVAL_LAG_SQL = """
WITH a AS (SELECT DISTINCT ingest_seq, source_file, CAST(transaction_date AS DATE) AS sold, CAST(ingested_at AS DATE) AS arrived
           FROM pos_transactions)
SELECT source_file, CAST(date_trunc('month', sold) AS DATE) AS month, count(*) AS arrivals, CAST(min(arrived - sold) AS INTEGER) AS min_lag_days,
       avg(arrived - sold) AS avg_lag_days, CAST(max(arrived - sold) AS INTEGER) AS max_lag_days
FROM a GROUP BY 1, 2
"""
