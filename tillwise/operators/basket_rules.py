"""Association rules: products that make buyers likely to take another one the same day.

A basket is what one customer bought on one day. A rule "A, so c" says that
baskets with all products of set A often hold c as well. Rules come from
frequent product sets, found by FP-growth: baskets are merged into prefix trees
by product, so sets are grown from shared counts and no basket is ever turned
into its pairs or larger combinations.

The walk-in account's baskets hold most of the range. Products below the
minimum support can be in no rule and leave every basket before it is gathered.
At most (mean basket size / minimum support) products remain, which bounds the
largest basket and the trees whatever the number of sales.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import broadcast_if_small
from tillwise.sources.workspace import checkpointed

MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.2


def basket_products(facts: DataFrame) -> DataFrame:
    """``customer_id, transaction_date, product_id``, each product once per basket; lines without one of them are left out."""
    keys = ["customer_id", "transaction_date", "product_id"]
    return facts.select(*keys).dropna().distinct()


def least_baskets(total: int, min_support: float) -> int:
    """Fewest of ``total`` baskets whose share reaches ``min_support``."""
    n = max(1, ceil(min_support * total))
    while n > 1 and (n - 1) / total >= min_support:
        n -= 1
    return n if n / total >= min_support else n + 1


def frequent_sets(products: DataFrame, total: int, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``items, baskets``: every product set that at least ``min_support`` of the ``total`` baskets hold, items ascending."""
    needed = least_baskets(total, min_support)
    common = products.groupBy("product_id").count().where(F.col("count") >= needed).select("product_id")
    baskets = products.join(broadcast_if_small(common), "product_id").groupBy("customer_id", "transaction_date")
    gathered = checkpointed(baskets.agg(F.collect_list("product_id").alias("items")).select("items"))
    rows = gathered.count()
    if not rows:
        return gathered.select("items", F.lit(0).cast("long").alias("baskets"))
    # FP-growth takes a share of the given rows; half a basket less keeps rounding from hiding a set.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / rows).fit(gathered)
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))


def association_rules(sets: DataFrame, total: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules with one product as consequent from frequent sets, which hold all their subsets."""
    larger = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    split = larger.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("given")
    rules = split.join(given, "antecedent").join(alone, "consequent").where(confidence >= min_confidence)
    return rules.select(
        "antecedent",
        "consequent",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(total))).alias("lift"),
    )


def basket_rules(facts: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """All rules of at least the given support and confidence.

    Columns: ``antecedent`` (product ids, ascending), ``consequent``,
    ``baskets`` (that hold both), ``support`` (their share of all baskets),
    ``confidence`` (their share of the antecedent's baskets) and ``lift`` (how
    many times the consequent's own share that is). Without baskets there are no
    rules.
    """
    products = checkpointed(basket_products(facts))
    total = max(1, products.select("customer_id", "transaction_date").distinct().count())
    return association_rules(checkpointed(frequent_sets(products, total, min_support)), total, min_confidence)
