"""Customer analytics: RFM scoring, purchase cohorts and customer-day baskets.

Scale notes:

* Quartile edges for recency and monetary value are exact order statistics
  (:mod:`tillwise.operators.quantiles`), not a single-task ``percentile``.
* The frequency score depends on each buyer's rank by (frequency,
  customer_id). Only the three boundary buyers (ranks ``floor(k (n - 1) / 4)
  + 1``, k = 1..3) are needed: each buyer's score is the number of boundaries
  it lies above, a narrow comparison. The boundaries are found by the same rank
  search, so no task ever holds all buyers.
* Cohorts reduce sale lines to distinct (customer, month) pairs before the
  per-customer window, so a window partition holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start, months_between_starts
from tillwise.operators.cleaning import CLEAN_FACTS_SQL
from tillwise.operators.quantiles import distinct_counts, exact_quantiles, values_at_ranks
from tillwise.sources.schemas import TOTAL
from tillwise.sources.workspace import checkpointed

QUARTILE_NAMES = ["q1", "q2", "q3"]

# Months in the sale span; the cohort matrix has one period column per month.
COHORT_PERIODS = 36


def rfm_metrics(facts: DataFrame) -> DataFrame:
    """Per buyer: recency (days to the day after the latest sale), frequency (rows), monetary (sum).

    One pass: rows are rolled up per customer_id with the NULL id kept as a
    group, so the latest sale date of all rows (the analysis date) comes from
    the same small table before that group is dropped.
    """
    per_customer = facts.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(TOTAL).alias("monetary"),
    )
    per_customer = checkpointed(per_customer)
    analysis = per_customer.agg(F.date_add(F.max("_last"), 1).alias("_analysis_date"))
    buyers = per_customer.filter(F.col("customer_id").isNotNull())
    return buyers.crossJoin(F.broadcast(analysis)).select(
        "customer_id",
        F.datediff("_analysis_date", "_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


RFM_METRICS_SQL = f"""
WITH {CLEAN_FACTS_SQL}, a AS (SELECT max(transaction_date) + 1 AS d FROM fact)
SELECT customer_id, CAST(a.d - max(transaction_date) AS INTEGER) AS recency, count(*) AS frequency,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
FROM fact, a WHERE customer_id IS NOT NULL GROUP BY customer_id, a.d
"""


def _count_below(value, edges: list) -> F.Column:
    """Number of edges strictly below ``value`` (NULL when ``value`` is NULL)."""
    total = None
    for e in edges:
        term = F.when(e < value, 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(value.isNull(), F.lit(None)).otherwise(total).cast("int")


def frequency_boundaries(rfm: DataFrame) -> list[tuple[int, int] | None]:
    """The (frequency, customer_id) keys of the buyers at the three quartile boundary ranks.

    With n buyers ranked 1..n by frequency then customer_id, boundary k is the
    buyer at rank ``floor(k (n - 1) / 4) + 1``. ``rfm`` should be a stored
    table (it is read twice).
    """
    n = rfm.count()
    if n == 0:
        return [None, None, None]
    ranks = [k * (n - 1) // 4 for k in (1, 2, 3)]
    wanted = rfm.sparkSession.range(1).select(F.explode(F.lit(ranks)).alias("rank"))
    buyers = distinct_counts(rfm.select(F.struct("frequency", "customer_id").alias("buyer")), "buyer")
    found = {r["rank"]: tuple(r["value"]) for r in values_at_ranks(buyers, "buyer", wanted).collect()}
    return [found[r] for r in ranks]


def rfm_scores(facts: DataFrame) -> DataFrame:
    """RFM metrics plus quartile scores and the three-digit code (digits r, f, m).

    The six quartile edges and the three boundary buyers are computed on the
    cluster and fetched as nine scalars; scoring is then a narrow projection
    of the stored per-buyer table.
    """
    rfm = rfm_metrics(facts)
    long = rfm.select(
        F.lit("recency").alias("metric"), F.col("recency").cast("decimal(22,2)").alias("value")
    ).unionByName(rfm.select(F.lit("monetary").alias("metric"), F.col("monetary").alias("value")))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], QUARTILE_NAMES, ["metric"])
    edges = {row["metric"]: [row[n] for n in QUARTILE_NAMES] for row in q.collect()}
    bounds = frequency_boundaries(rfm)
    rec, mon = F.col("recency").cast("double"), F.col("monetary").cast("double")
    above = F.lit(0)
    for key in bounds:
        if key is None:
            continue
        f_k, c_k = key
        past = (F.col("frequency") > f_k) | ((F.col("frequency") == f_k) & (F.col("customer_id") > c_k))
        above = above + F.when(past, 1).otherwise(0)
    r_edges = [F.lit(e) for e in edges.get("recency", [None] * 3)]
    m_edges = [F.lit(e) for e in edges.get("monetary", [None] * 3)]
    scored = rfm.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(4) - _count_below(rec, r_edges)).cast("int").alias("r_score"),
        (F.lit(1) + above).cast("int").alias("f_score"),
        (F.lit(1) + _count_below(mon, m_edges)).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


RFM_SCORES_SQL = f"""
WITH {CLEAN_FACTS_SQL}, a AS (SELECT max(transaction_date) + 1 AS d FROM fact),
rfm AS (
  SELECT customer_id, CAST(a.d - max(transaction_date) AS INTEGER) AS recency, count(*) AS frequency,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
  FROM fact, a WHERE customer_id IS NOT NULL GROUP BY customer_id, a.d),
q AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS rq,
         quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS mq, count(*) AS n
  FROM rfm),
ranked AS (SELECT rfm.*, row_number() OVER (ORDER BY frequency, customer_id) AS r FROM rfm),
s AS (
  SELECT ranked.customer_id, recency, frequency, monetary,
         CAST(4 - ((rq[1] < recency)::INT + (rq[2] < recency)::INT + (rq[3] < recency)::INT) AS INTEGER) AS r_score,
         CAST(1 + (4 * (r - 1) > 1 * (n - 1))::INT + (4 * (r - 1) > 2 * (n - 1))::INT
                + (4 * (r - 1) > 3 * (n - 1))::INT AS INTEGER) AS f_score,
         CAST(1 + (mq[1] < monetary)::INT + (mq[2] < monetary)::INT + (mq[3] < monetary)::INT AS INTEGER) AS m_score
  FROM ranked, q)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM s
"""


def rfm_distribution(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common RFM codes with their customer counts."""
    return (
        scores.filter(F.col("rfm_score").isNotNull())
        .groupBy("rfm_score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("rfm_score").asc())
        .limit(n)
    )


RFM_DISTRIBUTION_SQL = f"""
SELECT rfm_score, count(*) AS customers FROM ({RFM_SCORES_SQL}) d
WHERE rfm_score IS NOT NULL GROUP BY rfm_score ORDER BY customers DESC, rfm_score LIMIT 10
"""


def cohort_counts(facts: DataFrame) -> DataFrame:
    """Distinct buyers per (first-purchase month cohort, order month) with months elapsed."""
    dated = facts.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    months = dated.select("customer_id", month_start(F.col("transaction_date")).alias("order_month")).distinct()
    with_cohort = months.withColumn("cohort", F.min("order_month").over(Window.partitionBy("customer_id")))
    return (
        with_cohort.groupBy("cohort", "order_month")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .select(
            "cohort",
            "order_month",
            months_between_starts(F.col("order_month"), F.col("cohort")).alias("period_number"),
            "buyers",
        )
    )


COHORT_COUNTS_SQL = f"""
WITH {CLEAN_FACTS_SQL}, m AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS order_month
  FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort FROM m)
SELECT cohort, order_month,
       CAST((year(order_month) - year(cohort)) * 12 + month(order_month) - month(cohort) AS INTEGER) AS period_number,
       count(*) AS buyers
FROM c GROUP BY cohort, order_month
"""


def cohort_matrix(counts: DataFrame, periods: int = COHORT_PERIODS) -> DataFrame:
    """Cohort by period table of buyer counts (``period_0`` ...); empty cells are NULL.

    The job fails if buyers occur in a later period than the table has columns for.
    """
    late = F.raise_error(F.concat(F.lit(f"cohort_matrix has {periods} periods; found period "), F.col("period_number").cast("string")))
    counts = counts.withColumn("period_number", F.when(F.col("period_number") < periods, F.col("period_number")).otherwise(late.cast("int")))
    wide = counts.groupBy("cohort").pivot("period_number", list(range(periods))).agg(F.first("buyers"))
    return wide.select("cohort", *[F.col(str(p)).cast("long").alias(f"period_{p}") for p in range(periods)]).orderBy("cohort")


COHORT_MATRIX_SQL = f"""
WITH cc AS ({COHORT_COUNTS_SQL})
SELECT cohort, {', '.join(f'max(CASE WHEN period_number = {p} THEN buyers END) AS period_{p}' for p in range(COHORT_PERIODS))}
FROM cc GROUP BY cohort ORDER BY cohort
"""


def baskets(lines: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Product ids per (customer_id, transaction_date) in ``order_by`` order, repeats kept, and the size."""
    basket_rows = lines.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    grouped = basket_rows.groupBy("customer_id", "transaction_date").agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col("product_id").alias("p")))).alias("_items")
    )
    return grouped.select(
        "customer_id",
        "transaction_date",
        F.transform("_items", lambda x: x["p"]).alias("product_ids"),
        F.size("_items").alias("basket_size"),
    )


BASKETS_SQL = f"""
WITH {CLEAN_FACTS_SQL}
SELECT customer_id, transaction_date, list(product_id ORDER BY ingest_seq) AS product_ids,
       CAST(count(*) AS INTEGER) AS basket_size
FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY customer_id, transaction_date
"""


def basket_stats(facts: DataFrame) -> DataFrame:
    """One row: number of customer-day baskets, mean lines per basket, baskets with several lines."""
    sizes = (
        facts.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("_size"))
    )
    return sizes.agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg(F.col("_size").cast("double")).alias("avg_basket_size"),
        F.count_if(F.col("_size") > 1).alias("multi_item_baskets"),
    )


BASKET_STATS_SQL = f"""
WITH {CLEAN_FACTS_SQL}, b AS (
  SELECT customer_id, transaction_date, count(*) AS n FROM fact
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT count(*) AS baskets, avg(n) AS avg_basket_size, count(*) FILTER (WHERE n > 1) AS multi_item_baskets FROM b
"""
