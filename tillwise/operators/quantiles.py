"""Exact order statistics without gathering a column into one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer and finishes in a single task. Here the value at a given rank is found
with ordinary distributed steps instead:

1. count each distinct value (partial aggregation collapses repeats early) and
   store that table in value order: Spark's range partitioning samples the
   values, so every partition holds about as many of them, however uneven
   their distances are. The partition is stored as the value's bucket;
2. sum the counts per bucket, and from their running sum tell which bucket
   holds each requested rank;
3. only the distinct values of those buckets are sorted to read off the value.

:func:`exact_quantiles` builds on this with linear interpolation at position
``p * (n - 1)`` of the ascending values (the ``numpy``/``quantile_cont``
definition: on 1, 2, 3, 4 the quartiles are 1.75, 2.5 and 3.25).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed


def distinct_counts(values: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``_n`` and bucket, stored once.

    This is the only pass over the raw values; every later pass of the rank
    search reads this (much smaller) stored table.
    """
    present = values.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    return in_buckets(present.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")), value_col, group_cols)


def in_buckets(counted: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """A table of distinct values and their multiplicity ``_n``, stored in value order with its bucket ``_b``."""
    return checkpointed(counted.repartitionByRange(*group_cols, value_col).withColumn("_b", F.spark_partition_id()))


def values_at_ranks(counted: DataFrame, value_col: str, targets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Value at each requested 0-based rank of the ascending values; repeats count.

    ``counted`` is a :func:`distinct_counts` table; ``targets`` has
    ``group_cols`` and ``rank`` (few rows). Returns ``group_cols``, ``rank`` and
    ``value`` for every target whose rank exists in its group.
    """
    g = list(group_cols)
    per_bucket = counted.groupBy(*g, "_b").agg(F.sum("_n").alias("_in"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_start", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
    inside = (F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_in"))
    wanted = targets.select(*g, F.col("rank").cast("long").alias("rank")).distinct()
    holding = (offsets.join(F.broadcast(wanted), g) if g else offsets.crossJoin(F.broadcast(wanted))).filter(inside)

    located = counted.join(F.broadcast(holding.select(*g, "rank", "_b", "_start")), [*g, "_b"])
    upto = Window.partitionBy(*g, "rank").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = located.withColumn("_upto", F.col("_start") + F.sum("_n").over(upto))
    hit = (F.col("rank") >= F.col("_upto") - F.col("_n")) & (F.col("rank") < F.col("_upto"))
    return located.filter(hit).select(*g, "rank", F.col(value_col).alias("value"))


def exact_quantiles(
    df: DataFrame, value_col: str, probs: Sequence[float], names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Returns ``group_cols`` plus one double column per name in ``names``
    (groups without non-null values are absent).
    """
    return quantiles_of_counts(distinct_counts(df, value_col, group_cols), value_col, probs, names, group_cols)


def quantiles_of_counts(
    counted: DataFrame, value_col: str, probs: Sequence[float], names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """:func:`exact_quantiles` over a :func:`distinct_counts` table."""
    g = list(group_cols)
    counts = counted.groupBy(*g).agg(F.sum("_n").alias("_cnt"))
    spec = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    positions = (
        counts.select(*g, "_cnt", F.explode(spec).alias("_q"))
        .withColumn("_pos", F.col("_q.p") * (F.col("_cnt") - 1))
        .withColumn("_k0", F.floor("_pos").cast("long"))
        .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_cnt") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_k0"))
    )
    # One row per (quantile, side): the lower and upper neighbouring ranks.
    sides = positions.select(
        *g,
        F.col("_q.i").alias("_i"),
        "_frac",
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("_k0").alias("rank")), F.struct(F.lit(1).alias("side"), F.col("_k1").alias("rank")))).alias("_s"),
    ).select(*g, "_i", "_frac", F.col("_s.side").alias("_side"), F.col("_s.rank").alias("rank"))
    found = values_at_ranks(counted, value_col, sides, g).withColumn("value", F.col("value").cast("double"))
    paired = sides.join(F.broadcast(found), g + ["rank"]).groupBy(*g, "_i").agg(
        F.max("_frac").alias("_frac"),
        F.max(F.when(F.col("_side") == 0, F.col("value"))).alias("_v0"),
        F.max(F.when(F.col("_side") == 1, F.col("value"))).alias("_v1"),
    )
    q = paired.withColumn("_q", F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    wide = [F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    if g:
        return q.groupBy(*g).agg(*wide)
    return q.agg(*wide)
