"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns vectors into balanced binary codes. Each
code is cut into substrings, one table per substring; vectors that agree in a
table's substring meet there and are compared by the cosine of their original
values. Tables report link counts and local groups per vector, never pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.sources.workspace import checkpointed

MIN_COSINE = 0.93
#: Vectors that the rotations are learned from at most; all vectors are indexed.
SAMPLE_VECTORS = 10_000
#: Vectors that should meet in a bucket, the most that are compared in one block, and the share of links tables may miss.
BUCKET_VECTORS, BLOCK_VECTORS, MISSED = 256, 1_024, 0.002


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Rotate principal directions so that signs lose as little of the centred sample as possible."""
    _, directions = np.linalg.eigh(sample.T @ sample)
    start, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    projected, rotation = sample @ directions, start
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


@dataclass
class HammingTables:
    """Several rotations of the same space, each cut into substrings of ``bits`` bits."""

    centre: np.ndarray
    rotations: list[np.ndarray]
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, cosine: float) -> HammingTables:
        """Substrings grow with the logarithm of the table, and enough tables keep the chance of a missed link low."""
        width = sample.shape[1]
        centre = sample.mean(0)
        centred = sample - centre
        bits = min(width, max(4, math.ceil(math.log2(max(1, rows / BUCKET_VECTORS)))))
        norm = max(float(np.median(np.linalg.norm(centred, axis=1))), 1e-6)
        flipped = 2 * math.asin(min(0.7, math.sqrt(max(0.0, 2 - 2 * cosine)) / (2 * norm))) / math.pi
        tables = math.ceil(math.log(MISSED) / math.log(1 - (1 - flipped) ** bits))
        rotations = math.ceil(tables / (width // bits))
        return cls(centre, [learn_rotation(centred, seed) for seed in range(rotations)], bits)

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One substring per table for each unit vector."""
        found = []
        for rotation in self.rotations:
            signs = (unit - self.centre) @ rotation > 0
            for start in range(0, signs.shape[1] - self.bits + 1, self.bits):
                found.append(signs[:, start : start + self.bits] @ (1 << np.arange(self.bits, dtype=np.int64)))
        return np.stack(found, 1)


def unit_vectors(values) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in values])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_block(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one bucket, or between two blocks of a large one: per vector their number and the group's lowest id.

    A link counts in the first table where its vectors meet.
    """
    rows = rows.sort_values("vec_id", ignore_index=True)
    unit, keys = unit_vectors(rows["embedding"]), np.stack(rows["keys"])
    table = int(rows["tab"].iloc[0])
    near = np.triu(unit @ unit.T >= cosine, 1)
    label, block = rows["label"].to_numpy(), rows["block"].to_numpy()
    near &= label[:, None] == label[None]
    if rows["left"].iloc[0] != rows["right"].iloc[0]:
        near &= block[:, None] != block[None]
    a, b = np.nonzero(near)
    for earlier in range(table):
        new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
    copies = rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = np.arange(len(rows))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    linked = links > 0
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})


def link_vectors(embeddings: DataFrame, cosine: float = MIN_COSINE, sample_size: int = SAMPLE_VECTORS) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``cosine``.

    Columns: ``vec_id, n_links, component_id, kept`` for every input row.
    Vectors that are null, empty, zero or hold null or non-finite values link
    with nothing, nor do those without label or id. All vectors need the same
    length. Equal vectors are compared once and count as often as they occur.
    Buckets beyond one block are split, and their blocks compared pairwise in
    separate tasks.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.select("vec_id", "embedding", "label").where(usable)
    distinct = checkpointed(vectors.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    rows = distinct.count()
    everything = embeddings.select("vec_id")
    if not rows:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toPandas()
    tables = HammingTables.fit(unit_vectors(sample["embedding"]), rows, cosine)

    def index(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(keys=list(tables.keys(unit_vectors(batch["embedding"]))))

    indexed = distinct.mapInPandas(index, f"{distinct._jdf.schema().toDDL()}, keys array<long>")
    placed = indexed.select("*", F.posexplode("keys").alias("tab", "key"))
    large = placed.groupBy("tab", "key").count().where(F.col("count") > BLOCK_VECTORS)
    blocks = checkpointed(large.select("tab", "key", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    split = placed.join(blocks, ["tab", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    found = checkpointed(
        met.groupBy("tab", "key", "left", "right").applyInPandas(lambda rows: link_block(rows, cosine), "vec_id long, links long, root long")
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = distinct.join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    known = known.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = vectors.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = embeddings.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
