"""Mix sources to target weights by Poisson replication.

Every document draws its number of copies from a Poisson distribution whose
mean is its source's repetition rate. The draw inverts the distribution at a
number hashed from the document and a seed, so a rerun or a retried task gives
the same mixture. Copies are then dealt out by a hash, which shuffles globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed

#: Power applied to each source's share of the characters when no weights are given; below 1 it lifts small sources.
SHARE_POWER = 0.7


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the row's values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... occurrences, until what is left cannot be drawn."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    state = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), state, add, lambda state: state["steps"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None, share_power: float = SHARE_POWER) -> DataFrame:
    """Mean number of copies per document of each source: ``source, rate``.

    The mixture keeps the corpus's size in characters. ``weights`` gives target
    shares by source (they are scaled to sum to 1; sources left out are
    dropped); without it each source's target is its share to the power
    ``share_power``. A null source is a source of its own, named by a null key.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(share_power)))
    else:
        pairs = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        wanted = sizes.withColumn("weight", F.coalesce(pairs[F.col("source")], F.lit(0.0)).cast("double"))
    totals = wanted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights")).first()
    share = F.col("weight") / F.lit(totals["all_weights"] or 1.0)
    return wanted.select("source", (share * F.lit(totals["all_chars"] or 0) / F.col("chars")).alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    share_power: float = SHARE_POWER,
    seed: int = 17,
) -> DataFrame:
    """``documents`` replicated to the target mixture, in a globally shuffled order.

    Every column is kept; a document that draws 0 copies goes, one that draws n
    appears n times. Rows that are equal in ``doc_id`` and ``text`` draw the
    same number. Null and empty texts count one character. The per-source table
    is stored first, so Spark knows its size when it picks the join.
    """
    rates = repetition_rates(documents, weights, share_power)
    steps = checkpointed(rates.where("rate > 0").select(F.col("source").alias("_mix_source"), poisson_steps(F.col("rate")).alias("_mix_steps")))
    drawn = uniform(seed, "doc_id", "text")
    joined = documents.join(steps, documents["source"].eqNullSafe(steps["_mix_source"]))
    copies = F.size(F.filter("_mix_steps", lambda step: step <= drawn))
    copied = joined.withColumn("_mix_copies", copies).where("_mix_copies > 0")
    copied = copied.select(*documents.columns, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("_mix_copy"))
    dealt = copied.withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "_mix_copy", "text"))
    return dealt.repartition("_mix_order").sortWithinPartitions("_mix_order").select(*documents.columns)
