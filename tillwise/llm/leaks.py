"""Benchmark decontamination by greedy string tiling.

A document is compared with the benchmark items it shares a seed with (a run of
consecutive words). Running Karp-Rabin matching then marks the longest common
passages first, without overlap, so an item counts as covered even when its
passages were reordered or interrupted. Items mostly covered are leaks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import HashIndex, hash_runs, hash_words, run_starts, slices

#: Words in a seed, which is also the shortest passage that counts.
SEED_WORDS = 5
#: Share of an item's words that a document must cover for the item to be leaked.
LEAK_COVERAGE = 0.5
#: Benchmark text sent to executors at once; a larger benchmark is compared block by block.
BLOCK_CHARS = 20_000_000


@dataclass
class Leak:
    item_id: int
    item_words: int
    covered_words: int
    passages: int


def common_passages(item, text, free_item, free_text, size: int) -> list[tuple[int, int, int]]:
    """Maximal unmarked matches of at least ``size`` words, as (words, start in item, start in text)."""
    places = defaultdict(list)
    for i, h in enumerate(hash_runs(item, size).tolist()):
        if free_item[i : i + size].all():
            places[h].append(i)
    hashes = hash_runs(text, size)
    found = []
    for j in np.flatnonzero(np.isin(hashes, np.fromiter(places, np.uint64, len(places)))).tolist():
        if not free_text[j : j + size].all():
            continue
        for i in places[int(hashes[j])]:
            if i and j and item[i - 1] == text[j - 1] and free_item[i - 1] and free_text[j - 1]:
                continue  # part of the match that starts one word earlier
            most = min(len(item) - i, len(text) - j)
            same = (item[i : i + most] == text[j : j + most]) & free_item[i : i + most] & free_text[j : j + most]
            length = most if same.all() else int(np.argmin(same))
            if length >= size:
                found.append((length, i, j))
    return found


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common passages of two word-hash arrays, longest first.

    Each round looks for matches of the current search length, marks them from
    the longest to the shortest, and halves the length until ``least`` is done.
    Of equally long matches the one earliest in the item goes first.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    size = max(least, min(len(item), len(text)))
    while True:
        while found := common_passages(item, text, free_item, free_text, size):
            for length, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
                if free_item[i : i + length].all() and free_text[j : j + length].all():
                    free_item[i : i + length] = free_text[j : j + length] = False
                    tiles.append((length, i, j))
        if size == least:
            return tiles
        size = max(least, size // 2)


class BenchmarkIndex:
    """Seeds of a block of benchmark items and, per seed, the items that hold it.

    Items with fewer words than a seed never count as leaked: a phrase that
    short also occurs by chance.
    """

    def __init__(self, items: list[tuple[int, str]], seed_words: int = SEED_WORDS, coverage: float = LEAK_COVERAGE):
        self.seed_words, self.coverage = seed_words, coverage
        self.items = [(item_id, hash_words([text]).hashes) for item_id, text in items]
        self.items = [(item_id, words) for item_id, words in self.items if len(words) >= seed_words]
        seeds = [hash_runs(words, seed_words) for _, words in self.items]
        self.index = HashIndex(np.concatenate([*seeds, np.zeros(0, np.uint64)]))
        #: Items that hold a seed, and at how many places.
        self.holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, own in enumerate(seeds):
            for key, places in zip(*np.unique(self.index.find(own)[1], return_counts=True), strict=True):
                self.holders[int(key)].append((k, int(places)))

    def leaks(self, texts: list[str | None]) -> list[list[Leak]]:
        """Leaked items of every text, by item id."""
        found: list[list[Leak]] = [[] for _ in texts]
        for start, end in slices(texts):
            words = hash_words(texts[start:end])
            at, key = self.index.find(hash_runs(words.hashes, self.seed_words))
            inside = run_starts(words.bounds, self.seed_words)[at]
            at, key = at[inside], key[inside]
            owner = np.searchsorted(words.bounds, at, "right") - 1
            for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(owner)) + 1):
                if len(own):
                    found[start + owner[own[0]]] = self._compare(words.hashes, at[own], key[own])
        return found

    def _compare(self, words: np.ndarray, at: np.ndarray, key: np.ndarray) -> list[Leak]:
        shared, places = defaultdict(set), defaultdict(int)
        for k in set(key.tolist()):
            for item, times in self.holders[k]:
                shared[item].add(k)
                places[item] += times
        found = []
        for item, keys in shared.items():
            item_id, item_words = self.items[item]
            need = self.coverage * len(item_words)
            if places[item] * self.seed_words < need:  # even without overlap these seeds cover too little
                continue
            hits = at[np.isin(key, list(keys))]
            near = np.unique(hits[:, None] + np.arange(self.seed_words))
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            tiles = greedy_tiles(item_words, np.insert(words[near], gaps, 0), self.seed_words)
            covered = sum(length for length, _, _ in tiles)
            if covered >= need:
                found.append(Leak(item_id, len(item_words), covered, len(tiles)))
        return sorted(found, key=lambda leak: leak.item_id)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS, **options) -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of bounded size that together hold every item.

    Items without id or text are left out. A benchmark of up to ``block_chars``
    characters is one block.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / block_chars))
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield BenchmarkIndex([tuple(row) for row in block.collect()], **options)


def leaked_items(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document and leaked benchmark item.

    Columns: ``doc_id, item_id, item_words, covered_words, passages, coverage``.
    Null, empty and clean texts have no row; repeated documents or items are
    reported each time; further columns are not read. No shuffle.
    """
    columns = "doc_id bigint, item_id bigint, item_words bigint, covered_words bigint, passages bigint, coverage double"
    found = None
    for index in benchmark_blocks(benchmark, **options):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def compare(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                leaks = shared.value.leaks(batch["text"].tolist())
                rows = [
                    (doc, x.item_id, x.item_words, x.covered_words, x.passages, x.covered_words / x.item_words)
                    for doc, own in zip(batch["doc_id"], leaks, strict=True)
                    for x in own
                ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

        block = documents.select("doc_id", "text").mapInPandas(compare, columns)
        found = block if found is None else found.unionAll(block)
    return found


def is_leaked(text: Column, benchmark: DataFrame, **options) -> Column:
    """Whether ``text`` holds any benchmark item; false for null and empty texts."""
    context = benchmark.sparkSession.sparkContext

    def test(index: BenchmarkIndex) -> Column:
        shared = context.broadcast(index)

        @F.pandas_udf("boolean")
        def has_leak(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([bool(own) for own in shared.value.leaks(batch.tolist())], dtype=bool)

        return has_leak(text)

    leaked = F.lit(False)
    for index in benchmark_blocks(benchmark, **options):
        leaked = leaked | test(index)
    return leaked
