"""Data-quality checks on the raw exports and the cleaned sale lines.

Checks only report; nothing here removes rows from the raw tables. Counts are
single aggregations turned into long form with ``unpivot``, so a table is read
once per check family however many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillwise.operators.cleaning import CLEAN_FACTS_SQL, first_arrival, fill_discounts
from tillwise.operators.quantiles import distinct_counts, quantiles_of_counts
from tillwise.sources.workspace import checkpointed


# Columns every sale line needs, checked for nulls on the raw rows.
CRITICAL_COLUMNS = ["transaction_id", "transaction_date", "product_id", "store_id", "customer_id", "total_amount"]
# Columns whose negative values are counted.
SIGNED_COLUMNS = ["quantity", "total_amount", "profit"]
# Fence multiplier of the interquartile range.
IQR_K = 1.5


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, ordered: bool = True) -> DataFrame:
    """``column_name``, ``null_count`` for each column (zero counts included), in column order.

    One aggregation reads the table once; ``ordered=False`` skips the final
    sort when the rows are stacked into a larger report anyway.
    """
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "null_count")
    if not ordered:
        return long
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return long.orderBy(order)


def duplicate_rows(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``duplicate_rows`` = rows minus distinct rows (NULL equals NULL).

    Rows are compared on all columns, or on ``identity`` when equal values
    there are known to mean equal rows (for example an arrival sequence
    number that is shared only by verbatim re-deliveries); that shuffles one
    column instead of the whole row. Grouping compares NULLs as equal.
    """
    cols = list(identity or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("row_count"), (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows")
    ).select(F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"), F.coalesce("duplicate_rows", F.lit(0).cast("long")).alias("duplicate_rows"))


def profile_table(df: DataFrame, name: str, identity: Sequence[str] | None = None) -> DataFrame:
    """One row per column: table_name, column_name, row_count, column_count, null_count, duplicate_rows."""
    nulls = null_counts(df, ordered=False)
    dups = duplicate_rows(df, identity)
    return nulls.crossJoin(F.broadcast(dups)).select(
        F.lit(name).alias("table_name"),
        "column_name",
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "null_count",
        "duplicate_rows",
    )


def profile_tables(tables: Mapping[str, DataFrame], identities: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """:func:`profile_table` over several tables, stacked."""
    identities = identities or {}
    frames = [profile_table(df, name, identities.get(name)) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _sql_profile(table: str, cols: list[str]) -> str:
    nulls = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, {i} AS o FROM {table}"
        for i, c in enumerate(cols)
    )
    return f"""SELECT '{table}' AS table_name, n.column_name, d.row_count, CAST({len(cols)} AS INTEGER) AS column_count,
       n.null_count, d.duplicate_rows
FROM ({nulls}) n,
     (SELECT count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
      FROM {table}) d"""


def profile_tables_sql(schemas: Mapping[str, Sequence[str]]) -> str:
    """Reference SQL of :func:`profile_tables` for the given table columns."""
    return "\nUNION ALL\n".join(_sql_profile(t, list(c)) for t, c in schemas.items())


def critical_nulls(tx: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Null counts of the columns every sale line needs, on the raw rows."""
    return null_counts(tx, cols)


CRITICAL_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM pos_transactions"
    for c in CRITICAL_COLUMNS
)


def dedupe_first(tx: DataFrame, key: str = "transaction_id", order_by: str = "ingest_seq") -> tuple[DataFrame, Observation]:
    """First-arrived row per key, unchanged, and an ``Observation`` of the removed-row count.

    The observation's metrics (``input_rows``, ``kept_rows``) are filled when
    the result is computed; ``removed = input_rows - kept_rows``.
    """
    obs_in, obs_out = Observation("dedupe_input"), Observation("dedupe_kept")
    counted = tx.observe(obs_in, F.count(F.lit(1)).alias("input_rows"))
    kept = first_arrival(counted, key, order_by).observe(obs_out, F.count(F.lit(1)).alias("kept_rows"))
    return kept, RemovedRows(obs_in, obs_out)


class RemovedRows:
    """Rows removed by a de-duplication, read after the result has been computed."""

    def __init__(self, before: Observation, after: Observation):
        self._before, self._after = before, after

    @property
    def removed_rows(self) -> int:
        return int(self._before.get["input_rows"]) - int(self._after.get["kept_rows"])


DEDUPE_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS rn FROM pos_transactions)
WHERE rn = 1
"""


def negative_counts(facts: DataFrame, cols: Sequence[str] = SIGNED_COLUMNS) -> DataFrame:
    """``column_name``, ``negative_count``: values below zero per column (zero and NULL are not)."""
    cols = list(cols)
    wide = facts.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return wide.unpivot([], cols, "column_name", "negative_count").orderBy(order)


NEGATIVE_COUNTS_SQL = f"WITH {CLEAN_FACTS_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS negative_count FROM fact" for c in SIGNED_COLUMNS
)


def _outliers(facts: DataFrame, fences: DataFrame, col: str) -> DataFrame:
    """Rows strictly outside the fences of the one-row ``fences`` (which also carries ``outlier_count``).

    The fences are fetched as scalars, so the row pass is a plain filter that
    reaches the parquet scan of the stored rows.
    """
    f = fences.first()
    if f is None or f["lower_fence"] is None:
        lo = hi = None
    else:
        lo, hi = float(f["lower_fence"]), float(f["upper_fence"])
    v = F.col(col).cast("double")
    outside = facts.select("transaction_id", col).filter(F.col(col).isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))))
    return outside.select(
        "transaction_id",
        col,
        F.lit(lo).cast("double").alias("lower_fence"),
        F.lit(hi).cast("double").alias("upper_fence"),
        F.lit(f["outlier_count"] if f is not None else 0).cast("long").alias("outlier_count"),
    )


def iqr_fences(facts: DataFrame, col: str = "total_amount", k: float = IQR_K) -> DataFrame:
    """One row: exact quartile fences and ``outlier_count``, the values strictly outside them."""
    counted = distinct_counts(facts, col)
    q = quantiles_of_counts(counted, col, [0.25, 0.75], ["_q1", "_q3"])
    return _fences(counted, q, col, k)


def _fences(counted: DataFrame, q: DataFrame, col: str, k: float) -> DataFrame:
    iqr = F.col("_q3") - F.col("_q1")
    fences = q.select((F.col("_q1") - k * iqr).alias("lower_fence"), (F.col("_q3") + k * iqr).alias("upper_fence"))
    v = F.col(col).cast("double")
    outside = (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    count = counted.crossJoin(F.broadcast(fences)).agg(F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).cast("long").alias("outlier_count"))
    return fences.crossJoin(count)


def iqr_outliers(facts: DataFrame, col: str = "total_amount", k: float = IQR_K) -> DataFrame:
    """Rows strictly outside the exact IQR fences, with the fences and the outlier count.

    The two columns used are stored once, so the quartile pass and the row
    pass read them instead of deriving the fact rows twice.
    """
    rows = checkpointed(facts.select("transaction_id", col))
    return _outliers(rows, iqr_fences(rows, col, k), col)


def iqr_outliers_approx(facts: DataFrame, col: str = "total_amount", k: float = IQR_K, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`iqr_outliers` with approximate quartiles (rank error at most n / accuracy).

    Opt-in for inputs too large for exact quartiles: the quartiles are actual
    values of the column, and rows are classified exactly against the fences
    they produce.
    """
    rows = checkpointed(facts.select("transaction_id", col))
    approx = rows.agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("_q"))
    q = approx.select(F.col("_q")[0].cast("double").alias("_q1"), F.col("_q")[1].cast("double").alias("_q3"))
    return _outliers(rows, _fences(rows.withColumn("_n", F.lit(1)), q, col, k), col)


IQR_OUTLIERS_SQL = f"""
WITH {CLEAN_FACTS_SQL}, q AS (
  SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
  FROM fact),
fe AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
o AS (
  SELECT f.transaction_id, f.total_amount, fe.lower_fence, fe.upper_fence FROM fact f, fe
  WHERE f.total_amount IS NOT NULL
    AND (CAST(f.total_amount AS DOUBLE) < fe.lower_fence OR CAST(f.total_amount AS DOUBLE) > fe.upper_fence))
SELECT *, count(*) OVER () AS outlier_count FROM o
"""


def quality_report(
    raw: Mapping[str, DataFrame],
    identities: Mapping[str, Sequence[str]] | None = None,
    fact_table: str = "pos_transactions",
) -> DataFrame:
    """Long report of (table_name, check, column_name, value) over the raw tables.

    On raw rows: ``null_count`` per column and ``duplicate_rows`` per table. On
    sale lines kept at first arrival with filled discounts: ``removed_duplicates``,
    ``negative_count`` per signed column, ``profit_mismatch`` and ``iqr_outliers``.
    """
    identities = identities or {}
    parts = []
    for name, df in raw.items():
        parts.append(null_counts(df, ordered=False).select(F.lit(name).alias("table_name"), F.lit("null_count").alias("check"), "column_name", F.col("null_count").alias("value")))
        parts.append(
            duplicate_rows(df, identities.get(name)).select(
                F.lit(name).alias("table_name"), F.lit("duplicate_rows").alias("check"), F.lit("*").alias("column_name"), F.col("duplicate_rows").alias("value")
            )
        )
    tx = raw[fact_table]
    kept = checkpointed(
        fill_discounts(first_arrival(tx)).select("transaction_id", "quantity", "total_amount", "total_cost", "profit")
    )
    removed = tx.agg(F.count(F.lit(1)).alias("a")).crossJoin(F.broadcast(kept.agg(F.count(F.lit(1)).alias("b"))))
    parts.append(removed.select(F.lit(fact_table).alias("table_name"), F.lit("removed_duplicates").alias("check"), F.lit("*").alias("column_name"), (F.col("a") - F.col("b")).alias("value")))
    parts.append(
        negative_counts(kept).select(F.lit(fact_table).alias("table_name"), F.lit("negative_count").alias("check"), "column_name", F.col("negative_count").alias("value"))
    )
    gap = F.abs(F.col("total_amount") - F.col("total_cost") - F.col("profit"))
    parts.append(
        kept.agg(F.count_if(gap > F.lit(0.01).cast("decimal(5,2)")).alias("value")).select(
            F.lit(fact_table).alias("table_name"), F.lit("profit_mismatch").alias("check"), F.lit("profit").alias("column_name"), "value"
        )
    )
    parts.append(
        iqr_fences(kept).select(
            F.lit(fact_table).alias("table_name"), F.lit("iqr_outliers").alias("check"), F.lit("total_amount").alias("column_name"), F.col("outlier_count").alias("value")
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", "column_name", F.col("value").cast("long").alias("value"))


def quality_report_sql(schemas: Mapping[str, Sequence[str]], fact_table: str = "pos_transactions") -> str:
    """Reference SQL of :func:`quality_report` for tables with the given columns."""
    parts = []
    for table, cols in schemas.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, 'null_count' AS \"check\", '{c}' AS column_name, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS value FROM {table}"
            )
        parts.append(
            f"SELECT '{table}', 'duplicate_rows', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"
        )
    parts.append(f"SELECT '{fact_table}', 'removed_duplicates', '*', (SELECT count(*) FROM {fact_table}) - (SELECT count(*) FROM fact)")
    for c in SIGNED_COLUMNS:
        parts.append(f"SELECT '{fact_table}', 'negative_count', '{c}', count(*) FILTER (WHERE {c} < 0) FROM fact")
    parts.append(
        f"SELECT '{fact_table}', 'profit_mismatch', 'profit', "
        "count(*) FILTER (WHERE abs(total_amount - total_cost - profit) > 0.01) FROM fact"
    )
    parts.append(
        f"SELECT '{fact_table}', 'iqr_outliers', 'total_amount', count(*) FROM fact, q "
        "WHERE CAST(total_amount AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(total_amount AS DOUBLE) > q3 + 1.5 * (q3 - q1)"
    )
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH {CLEAN_FACTS_SQL}, q AS (
  SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
  FROM fact)
SELECT table_name, "check", column_name, CAST(value AS BIGINT) AS value FROM (
{body}) r
"""
