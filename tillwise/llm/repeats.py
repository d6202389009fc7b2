"""Substring deduplication with super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the word with
the lowest hash, and neighbouring windows mostly share it, so they travel
together, packed as one string, to the minimiser's bucket. There all windows
are sorted, and equal ones learn which document has them first. Documents then
lose the words of every window that an earlier document has.

Very frequent words become minimisers only of windows that hold nothing else.
Where a minimiser is still so common that its windows would fill several
buckets, they are divided by their next-lowest words as well. Equal windows
agree on these, and no bucket collects a large part of the corpus. Strings that repeat within a
block of documents are sent once. Blocks also carry their documents' texts to
the last step, which needs no join with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import SPACED_WORDS, hash_runs, hash_words, mix, run_starts, sliding_min, slices

WINDOW_WORDS = 13
#: Characters of the documents that form a block, and words whose windows share a bucket on average.
BLOCK_CHARS = 12_000_000
WORDS_PER_BUCKET = 300_000
#: Buckets that one task sorts, so that tasks stay equally large however large the corpus is.
BUCKETS_PER_TASK = 4
#: A word is frequent if its hash cell holds more than this share of all words.
FREQUENT_SHARE = 1e-4
#: Hash cells with a smaller share of the words are taken to hold this much.
COUNTED_SHARE = 1e-5
#: Windows are divided by further words until a key is expected to have at most this many buckets' worth of them.
BUCKETS_PER_KEY = 4
CELL_SHIFT = np.uint64(44)
#: Longest chain of windows in one string; text that repeats itself is cut into equal strings.
WINDOWS_PER_STRING = 32
NO_ID = np.iinfo(np.int64).min

PACKED = "key long, block long, entries binary, low binary, high binary, texts binary, members binary"


def common_cells(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash cells of common words with their shares of all words, and the number of words in all texts.

    A cell above the share in the corpus is above it in some task, so tasks
    report only such cells.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << (64 - int(CELL_SHIFT)), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in slices(texts):
                words = hash_words([t.encode() if t else b"" for t in texts[start:end]], SPACED_WORDS)
                total += np.bincount((words.hashes >> CELL_SHIFT).astype(np.int64), minlength=len(total))
        high = np.flatnonzero(total > total.sum() * COUNTED_SHARE)
        yield pd.DataFrame({"cell": np.append(high, -1), "n": np.append(total[high], total.sum())})

    counted = documents.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    words = (counted.where("cell = -1").first() or {"n": 0})["n"]
    rows = counted.where((F.col("cell") >= 0) & (F.col("n") > words * COUNTED_SHARE)).collect()
    return np.array([r["cell"] for r in rows], np.int64), np.array([r["n"] for r in rows], float) / max(1, words), words


def window_keys(order: np.ndarray, least: np.ndarray, whole: np.ndarray, size: int, shares: np.ndarray, crowd: float) -> np.ndarray:
    """Key of each whole window: its lowest word, with as many of the next-lowest as keep keys small.

    ``crowd`` is the share of all windows that one key may have; what a key has
    is estimated from the ``shares`` of its words.
    """

    def held(values: np.ndarray) -> np.ndarray:
        return np.minimum(1, size * shares[(values << np.uint64(1) >> CELL_SHIFT).astype(np.int64)])

    keys, none = least.copy(), np.uint64(2**64 - 1)
    at = np.flatnonzero(whole)
    expected = held(least[at])
    at, expected = at[expected > crowd], expected[expected > crowd]
    last = least[at]
    while len(at):
        following = np.full(len(at), none)
        for step in range(size):
            word = order[at + step]
            np.minimum(following, np.where(word > last, word, none), out=following)
        further = following != none
        at, last = at[further], following[further]
        expected = expected[further] * held(last)
        keys[at] = mix(keys[at] + last)
        crowded = expected > crowd
        at, last, expected = at[crowded], last[crowded], expected[crowded]
    return keys


class Block:
    """Super-k-mers of some documents, each distinct string once."""

    def __init__(self, size: int, shares: np.ndarray, buckets: int):
        self.size, self.shares, self.buckets = size, shares, buckets
        self.strings: dict[bytes, int] = {}
        self.texts: list[bytes] = []
        self.ids: list[int] = []
        self.chars = 0
        self.members: list[tuple[np.ndarray, ...]] = []

    def add(self, ids: list[int], texts: list[str | None]) -> None:
        plain = [b" ".join(t.encode().split()) if t else b"" for t in texts]
        words = hash_words(plain, SPACED_WORDS)
        order = words.hashes >> np.uint64(1)
        order[self.shares[(words.hashes >> CELL_SHIFT).astype(np.int64)] > FREQUENT_SHARE] |= np.uint64(1 << 63)
        whole = run_starts(words.bounds, self.size)
        keys = window_keys(order, sliding_min(order, self.size), whole, self.size, self.shares, BUCKETS_PER_KEY / self.buckets)
        opens = whole.copy()
        opens[1:] &= ~whole[:-1] | (keys[1:] != keys[:-1])
        at = np.arange(len(opens))
        since = at - np.maximum.accumulate(np.where(opens, at, 0))
        first = np.flatnonzero(whole & (since % WINDOWS_PER_STRING == 0))
        windows = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
        owner = np.searchsorted(words.bounds, first, "right") - 1
        stops = words.ends[first + windows + self.size - 2]
        cut = [words.data[a:b] for a, b in zip(words.starts[first].tolist(), stops.tolist(), strict=True)]
        entry = np.fromiter((self.strings.setdefault(s, len(self.strings)) for s in cut), np.int32, len(cut))
        bucket = (mix(keys[first]) % np.uint64(self.buckets)).astype(np.int32)
        self.members.append((entry, (owner + len(self.ids)).astype(np.int32), (first - words.bounds[owner]).astype(np.int32), bucket))
        self.ids += ids
        self.texts += plain
        self.chars += sum(map(len, plain)) + len(plain)

    def rows(self, number: int) -> pd.DataFrame:
        """One row per bucket with its strings, and one with the texts and where each string occurs."""
        entry, owner, place, bucket = map(np.concatenate, zip(*self.members, strict=True))
        ids = np.array(self.ids, np.int64)
        low, high = np.full(len(self.strings), np.iinfo(np.int64).max), np.full(len(self.strings), NO_ID)
        np.minimum.at(low, entry, ids[owner])
        np.maximum.at(high, entry, ids[owner])
        target = np.zeros(len(self.strings), np.int32)
        target[entry] = bucket
        strings, pack = list(self.strings), zstandard.ZstdCompressor().compress
        by_bucket = np.argsort(target, kind="stable").astype(np.int32)
        rows = []
        for own in np.split(by_bucket, np.flatnonzero(np.diff(target[by_bucket])) + 1):
            if len(own):
                joined = pack(b"\n".join([strings[i] for i in own.tolist()]))
                rows.append((int(target[own[0]]), number, own.tobytes(), low[own].tobytes(), high[own].tobytes(), joined, None))
        members = pack(np.stack([entry, owner, place]).tobytes())
        rows.append((-1 - number, number, None, ids.tobytes(), None, pack(b"\n".join(self.texts)), members))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")])


def first_holders(strings: list[bytes], low: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``strings``, in order: its string, and the lowest document that has the same words.

    Windows are sorted by hash and compared with the first of their hash; one
    that differs gets another hash and is sorted again.
    """
    words = hash_words(strings, SPACED_WORDS)
    at = np.flatnonzero(run_starts(words.bounds, size))
    keys = hash_runs(words.hashes, size)[at]
    owner = np.searchsorted(words.bounds, at, "right") - 1
    starts, ends = words.starts[at], words.ends[at + size - 1]
    while True:
        order = np.argsort(keys, kind="stable")
        opens = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        sizes = np.diff(opens, append=len(order))
        lead = order[np.repeat(opens, sizes)]
        again = np.flatnonzero(lead != order)
        a, b = order[again], lead[again]
        places = zip(starts[a].tolist(), ends[a].tolist(), starts[b].tolist(), ends[b].tolist(), strict=True)
        differs = np.fromiter((words.data[s:e] != words.data[t:f] for s, e, t, f in places), bool, len(again))
        if not differs.any():
            break
        keys[a[differs]] = mix(keys[a[differs]] + np.uint64(1))
    lowest = np.zeros(len(order), np.int64)
    if len(order):
        lowest[order] = np.repeat(np.minimum.reduceat(low[owner][order], opens), sizes)
    return owner, lowest


def _lines(packed: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(packed).split(b"\n")


def sort_bucket(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Answers for the blocks: which of their strings repeat, and each window's first document."""
    if rows["key"].iloc[0] < 0:
        return rows
    strings = [_lines(t) for t in rows["texts"]]
    low, high = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("low", "high"))
    owner, lowest = first_holders([s for own in strings for s in own], low, size)
    repeats = np.bincount(owner, lowest < high[owner], len(low)) > 0
    bounds = np.searchsorted(owner, np.arange(len(low) + 1))
    answers, start = [], 0
    for block, entries, own in zip(rows["block"], rows["entries"], strings, strict=True):
        chosen = np.flatnonzero(repeats[start : start + len(own)])
        if len(chosen):
            windows = [lowest[bounds[start + i] : bounds[start + i + 1]] for i in chosen.tolist()]
            counts = np.array(list(map(len, windows)), np.int32)
            entry = np.frombuffer(entries, np.int32)[chosen]
            answers.append((0, block, entry.tobytes(), np.concatenate(windows).tobytes(), counts.tobytes(), None, None))
        start += len(own)
    return pd.DataFrame(answers, columns=rows.columns)


def cut_repeats(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """The documents of one block without the words of windows that an earlier document has."""
    own = rows["members"].notna()
    block, answers = rows[own].iloc[0], rows[~own]
    ids, texts = np.frombuffer(block["low"], np.int64), _lines(block["texts"])
    entry, owner, place = np.frombuffer(zstandard.ZstdDecompressor().decompress(block["members"]), np.int32).reshape(3, -1)
    lengths = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
    base = np.cumsum(lengths) - lengths
    covered = np.zeros(int(lengths.sum()) + size + 1, np.int32)
    if len(answers) and len(entry):
        counts = np.frombuffer(b"".join(answers["high"]), np.int32).astype(np.int64)
        lowest = np.frombuffer(b"".join(answers["low"]), np.int64)
        answered = np.zeros((2, int(entry.max()) + 1), np.int64)
        answered[:, np.frombuffer(b"".join(answers["entries"]), np.int32)] = np.cumsum(counts) - counts, counts
        windows = answered[1][entry]
        step = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier = lowest[np.repeat(answered[0][entry], windows) + step] < np.repeat(ids[owner], windows)
        starts = (np.repeat(base[owner] + place, windows) + step)[earlier]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + size, -1)
    removed = np.cumsum(covered) > 0
    out = []
    for doc, text, start, n in zip(ids.tolist(), texts, base.tolist(), lengths.tolist(), strict=True):
        gone = removed[start : start + n]
        if gone.any():
            text = b" ".join([w for w, g in zip(text.split(b" "), gone.tolist(), strict=True) if not g])
        out.append((None if doc == NO_ID else doc, n, int(gone.sum()), text.decode()))
    return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS, words_per_bucket: int = WORDS_PER_BUCKET) -> DataFrame:
    """Every document without passages of at least ``size`` words that a document with a smaller id has.

    Columns: ``doc_id, n_words, n_removed, kept_text`` (the remaining words,
    joined by one space). Words are what stands between ASCII white space.
    Null texts count as empty; a null id comes before all others; rows with
    equal ids do not remove each other's words. Windows are judged on the input.
    """
    cells, shares, words = common_cells(documents)
    shared = documents.sparkSession.sparkContext.broadcast((cells, shares))
    buckets = max(1, words // words_per_bucket)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share_of = np.full(1 << (64 - int(CELL_SHIFT)), COUNTED_SHARE)
        share_of[shared.value[0]] = shared.value[1]
        number = TaskContext.get().partitionId() << 32
        block = Block(size, share_of, buckets)
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for start, end in slices(texts):
                block.add(ids[start:end], texts[start:end])
                if block.chars > block_chars:
                    yield block.rows(number)
                    number, block = number + 1, Block(size, share_of, buckets)
        if block.ids:
            yield block.rows(number)

    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    parts = -(-buckets // BUCKETS_PER_TASK)
    packed = texts.mapInPandas(pack, PACKED).repartition(parts, "key")
    answered = packed.groupBy("key").applyInPandas(lambda rows: sort_bucket(rows, size), PACKED)
    return answered.repartition(parts, "block").groupBy("block").applyInPandas(lambda rows: cut_repeats(rows, size), "doc_id long, n_words long, n_removed long, kept_text string")
