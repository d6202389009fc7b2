"""Near-copies of documents: an n-gram Jaccard join with Bayesian pruning.

Documents are sets of five-word shingles. MinHash bands bring similar texts
into shared buckets. There the MinHash values of each two texts are compared a
few at a time, and a pair is dropped as soon as the posterior probability that
it reaches the threshold is negligible. What is left joins texts to candidate
groups, and within those all texts are verified on their shingles.

Both steps work on blocks of bounded size and return a row per text: the lowest
text that it links to, and how many. Pairs stay inside a block's arrays, so a
large family of similar texts, whether just above or just below the threshold,
never becomes as many rows as it has pairs. Buckets that hold the same texts are
compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components, local_roots
from tillwise.llm.words import hash_runs, hash_words, mix, run_starts, slices
from tillwise.sources.workspace import checkpointed

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8
#: Two documents at the threshold share at least one band with a probability of 1 - 3e-6.
BANDS, ROWS = 32, 5
#: MinHash values compared before each decision, and the posterior probability below which a pair is dropped.
STEP_HASHES, TOLERANCE = 32, 1e-6
#: Texts in one block of a bucket, and pairs that are compared at once.
BUCKET_TEXTS, HELD_PAIRS = 1000, 1_000_000
#: Characters that a task hashes at once; temporary arrays take many times their size.
SLICE_CHARS = 500_000
#: Texts and shingles in one block of a class; two blocks are compared at once, for so many shingles at a time.
BLOCK_TEXTS, BLOCK_SHINGLES, COMPARED_SHINGLES = 1000, 1_000_000, 2048
_random = np.random.default_rng(2024)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_hashes(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Shingles of all texts in one array, their number per text, and a digest of each text's words.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = hash_words(texts)
    counts = words.counts()
    shingles = hash_runs(words.hashes, size)[run_starts(words.bounds, size)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(hash_runs(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(counts[i])))[0] for i in short.tolist()]
        before = np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0)
        shingles = np.insert(shingles, before[short], np.array(whole, np.uint64))
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    raw = words.hashes.tobytes()
    digests = [hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)]
    return shingles, sizes, digests


def minhashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of MinHash values per non-empty text."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    if not len(starts):
        return np.zeros((0, len(_FACTORS)), np.uint32)
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(base * a + b, starts) for a, b in zip(_FACTORS, _OFFSETS, strict=True)], 1)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, copy_key, hashes, bands`` of every document with an id and a word.

    ``hashes`` holds one byte of each MinHash value. Two bytes agree whenever
    the values do, and otherwise once in 256 times, so no pair is dropped for it.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, end in slices(texts, SLICE_CHARS):
                shingles, sizes, digests = shingle_hashes(texts[start:end])
                hashes, used = minhashes(shingles, sizes), np.flatnonzero(sizes)
                bands = np.full((len(hashes), BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands + hashes[:, row::ROWS])
                yield pd.DataFrame(
                    {
                        "doc_id": ids[start:end][used],
                        "copy_key": [digests[i] for i in used.tolist()],
                        "hashes": [h.tobytes() for h in mix(hashes.astype(np.uint64)).astype(np.uint8)],
                        "bands": list(bands.view(np.int64)),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text != ''")
    return texts.mapInPandas(sketch, "doc_id long, copy_key binary, hashes binary, bands array<long>")


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m matches is a binomial tail.
    """
    tail, n = 0.0, compared + 1
    for m in range(n):
        tail += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if tail >= tolerance:
            return m
    return compared


def may_reach(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs ``a, b`` of rows in ``hashes`` may reach the threshold by their MinHash values."""
    left = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for n in range(STEP_HASHES, hashes.shape[1] + 1, STEP_HASHES):
        step = hashes[:, n - STEP_HASHES : n]
        matches[left] += (step[a[left]] == step[b[left]]).sum(1)
        left = left[matches[left] >= least_matches(n, threshold, TOLERANCE)]
    return left


def bucket_roots(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``a, b``: texts of some whole buckets and the lowest text that each may belong to, if it is another."""
    group = rows[["bucket", "left", "right"]].to_numpy()
    opens = np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(1)))
    later = np.repeat(np.append(opens[1:], len(rows)), np.diff(np.append(opens, len(rows)))) - np.arange(len(rows)) - 1
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint8).reshape(len(rows), -1)
    block, across = rows["block"].to_numpy(), group[:, 1] != group[:, 2]
    found = []
    for first, last in pair_ranges(later):
        a = np.repeat(np.arange(first, last), later[first:last])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[first:last]) - later[first:last], later[first:last])
        new = ~across[a] | (block[a] != block[b])
        a, b = a[new], b[new]
        kept = may_reach(hashes, a, b, threshold)
        found.append(np.stack([a[kept], b[kept]]))
    root = local_roots(*np.concatenate([np.zeros((2, 0), np.int64), *found], 1), len(rows))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]


def pair_ranges(partners: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that have about ``HELD_PAIRS`` partners together."""
    total, first = np.cumsum(partners), 0
    while first < len(partners):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + HELD_PAIRS, "right")))
        yield first, last
        first = last


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew, so that rows with equal ``keys`` stay together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        if cut or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows with a number of ``blocks`` in their group, once for each two blocks that meet: ``block, left, right``."""
    split = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})


def candidate_groups(sketches: DataFrame, threshold: float) -> DataFrame:
    """``node, component``: texts joined by pairs that may reach the threshold."""
    placed = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    key = F.xxhash64("doc_id")
    texts = placed.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.min("doc_id").alias("lowest"), F.bit_xor(key).alias("mixed"), F.sum(key % 1_000_003).alias("total")
    )
    same = texts.where("texts > 1").groupBy("texts", "lowest", "mixed", "total").agg(F.min("bucket").alias("bucket"))
    compared = same.select("bucket", F.ceil(F.col("texts") / BUCKET_TEXTS).cast("int").alias("blocks"))
    members = checkpointed(placed.join(compared, "bucket"))
    met = in_blocks(members.join(sketches.select("doc_id", "hashes"), "doc_id"))
    keys = ["bucket", "left", "right"]
    dealt = met.select(*keys, "block", "doc_id", "hashes").repartition(*keys).sortWithinPartitions(*keys, "doc_id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            yield bucket_roots(rows, threshold)

    return connected_components(checkpointed(dealt.mapInPandas(compare, "a long, b long").distinct()))


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles`` with the distinct shingles of the ``wanted`` documents."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, end in slices(texts, SLICE_CHARS):
                shingles, sizes, _ = shingle_hashes(texts[start:end])
                sets = [np.unique(own).view(np.int64) for own in np.split(shingles, np.cumsum(sizes)[:-1])]
                yield pd.DataFrame({"doc_id": ids[start:end], "shingles": sets})

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text != ''").join(wanted, "doc_id", "left_semi")
    return texts.mapInPandas(distinct, "doc_id long, shingles array<long>")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets have in common."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, total = np.unique(shingles, return_inverse=True, return_counts=True)
    met = np.flatnonzero(total[column] > 1)
    met = met[np.argsort(column[met], kind="stable")]
    owner, column = owner[met], np.unique(column[met], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COMPARED_SHINGLES):
        low, high = np.searchsorted(column, [start, start + COMPARED_SHINGLES])
        present = np.zeros((len(sets), min(COMPARED_SHINGLES, int(column[-1]) + 1 - start)), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def link_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per text of a block, or of two blocks, that has links: their number and the lowest text that they lead to."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    common, sizes = common_shingles(rows["shingles"].tolist()), rows["shingles"].map(len).to_numpy()
    near = common >= threshold * (sizes[:, None] + sizes - common)
    if rows["left"].iloc[0] != rows["right"].iloc[0]:
        block = rows["block"].to_numpy()
        near &= block[:, None] != block
    # Rows that repeat an id count as one text.
    ids, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
    near = np.logical_or.reduceat(np.logical_or.reduceat(near, first, 0), first, 1)
    np.fill_diagonal(near, False)
    links, root = near.sum(1), local_roots(*np.nonzero(near), len(ids))
    return pd.DataFrame({"doc_id": ids, "links": links, "root": ids[root]})[links > 0]


def link_texts(shingles: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, class_id, n_links`` of every text with links; all texts of a group are compared with each other."""
    texts = shingles.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = texts.groupBy("component").agg(F.count("*").alias("texts"), F.sum(F.size("shingles")).alias("total"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    met = in_blocks(texts.join(checkpointed(sizes.select("component", blocks.alias("blocks"))), "component"))
    met = met.select("component", "left", "right", "block", "doc_id", "shingles")
    found = met.groupBy("component", "left", "right").applyInPandas(lambda rows: link_block(rows, threshold), "doc_id long, links long, root long")
    found = checkpointed(found)
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    return counted.join(classes.select(F.col("node").alias("doc_id"), F.col("component").alias("class_id")), "doc_id")


def find_near_copies(documents: DataFrame, threshold: float = MIN_JACCARD) -> DataFrame:
    """Class and links of every document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the lowest ``doc_id`` that the document reaches over links
    of at least ``threshold``; ``n_copies`` counts documents with the same
    words, itself included, and ``n_links`` the different texts that its text
    links to.
    Case and punctuation do not count. Documents without words, and null ids,
    are classes of their own. Rows that repeat a ``doc_id`` repeat in the result.
    """
    sketched = checkpointed(sketch_documents(documents))
    texts = sketched.groupBy("copy_key").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies"))
    texts = checkpointed(texts)
    sketches = sketched.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
    groups = checkpointed(candidate_groups(sketches, threshold))
    shingles = checkpointed(shingle_sets(documents, groups.select(F.col("node").alias("doc_id"))))
    linked = link_texts(shingles, groups, threshold).withColumnRenamed("doc_id", "text_id")
    known = texts.join(linked, "text_id", "left")
    known = known.select("copy_key", F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    classes = sketched.select("doc_id", "copy_key").join(known, "copy_key").select("doc_id", "class_id", "n_links", "n_copies")
    rest = documents.select(F.col("doc_id").cast("long")).join(sketched.select("doc_id").distinct(), "doc_id", "left_anti")
    alone = rest.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return classes.unionAll(alone)
