"""Customer groups of similar recency, frequency and spend, found from the data.

Amounts and counts are very uneven, so customers are compared by their position
among all others. k-means then looks for groups in the cube of the three
positions. It runs on a grid of that cube with the number of customers in each
cell, so its many passes read a table whose size has a bound however many
customers there are; the customers themselves are read once, to be assigned.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.quantiles import distinct_counts
from tillwise.sources.workspace import checkpointed

MEASURES = ["recency", "frequency", "monetary"]
#: Cells per measure: the grid has at most GRID ** 3 of them.
GRID = 64
#: k-means depends on where it starts; the best of this many runs counts.
STARTS = 12


def positions(values: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` and its ``<column>_position``: the share of rows below it plus half the share equal to it."""
    counted = distinct_counts(values, column)
    buckets = counted.groupBy("_b").agg(F.sum("_n").alias("_in"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("_b", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_start"), F.sum("_in").over(Window.partitionBy()).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy("_b").orderBy(column))
    position = (F.col("_start") + F.col("_upto") - F.col("_n") / 2) / F.col("_all")
    placed = counted.withColumn("_upto", upto).join(F.broadcast(starts), "_b")
    return placed.select(column, position.alias(f"{column}_position"))


def best_centres(points: DataFrame, k: int) -> list[list[float]]:
    """Centres of the division of weighted ``points`` (array ``at``, ``weight``) with the lowest sum of squared distances."""
    vectors = points.select(array_to_vector("at").alias("features"), "weight").cache()
    try:
        fits = [KMeans(k=k, seed=seed, maxIter=60, weightCol="weight").fit(vectors) for seed in range(STARTS)]
    finally:
        vectors.unpersist()
    return [[float(x) for x in c] for c in min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters()]


def customer_clusters(rfm: DataFrame, k: int = 5) -> DataFrame:
    """Customers (``customer_id, recency, frequency, monetary``) with their ``cluster``, 1 to ``k`` from low to high spend.

    Customers without recency or spend are left out. There are fewer clusters
    only if fewer than ``k`` positions differ.
    """
    customers = checkpointed(rfm.select("customer_id", *MEASURES).dropna())
    placed = customers
    for measure in MEASURES:
        placed = placed.join(positions(customers, measure), measure)
    at = F.array(*[F.col(f"{m}_position") for m in MEASURES])
    placed = checkpointed(placed.select("customer_id", *MEASURES, at.alias("at")))
    cell = [F.floor(F.col("at")[i] * GRID).alias(f"c{i}") for i in range(3)]
    middle = F.array(*[F.avg(F.col("at")[i]) for i in range(3)])
    weight = F.count(F.lit(1)).cast("double").alias("weight")
    points = checkpointed(placed.groupBy(*cell).agg(middle.alias("at"), weight))
    if points.count() < k:
        points = checkpointed(placed.groupBy("at").agg(weight))
        k = min(k, points.count())
    if k < 2:
        return customers.withColumn("cluster", F.lit(1))
    # Rank the centres by spend, so that the number of the nearest one is the cluster.
    centres = sorted(best_centres(points, k), key=lambda centre: centre[2])
    distances = [sum(((F.col("at")[i] - F.lit(x)) ** 2 for i, x in enumerate(centre)), F.lit(0.0)) for centre in centres]
    nearest = F.array_position(F.array(*distances), F.array_min(F.array(*distances)))
    return placed.select("customer_id", *MEASURES, nearest.cast("int").alias("cluster"))
