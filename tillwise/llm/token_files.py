"""Token ids of a corpus in compact binary files.

Ids are renumbered by frequency, so the most frequent ones fit one byte. Each
document is stored as control bytes, which hold the byte lengths of four ids
each, and separate data bytes. NumPy decodes them with one table lookup per
control byte. The files are Parquet tables that Spark writes and reads:
``ids/shard=<n>`` in ascending ``doc_id`` order, and ``vocabulary``.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.words import slices

#: Bytes of the four ids behind each control byte, and what to keep of four bytes read at once.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: Pieces of text whose ids a Python worker remembers.
MEMORY_PIECES = 400_000
#: Latin, Greek, Cyrillic, common punctuation, kana, Chinese and Korean: letters that all Unicode versions in use class alike.
COMMON_SCRIPTS = r"\x00-\u02ff\u0391-\u03a9\u03ac-\u03ce\u0400-\u045f\u2010-\u2027\u3000-\u3029\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
TOKENS_PER_SHARD = 8_000_000
#: Ids that are coded at once; a longer document is coded alone.
HELD_IDS = 1_000_000
TOKENS = "doc_id long, ids binary, counts binary"


def encode_ranks(ranks: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document, whose ``sizes`` cut the frequency ranks of all."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    groups = -(-sizes // 4)
    codes = np.zeros(4 * int(groups.sum()), np.uint8)
    codes[places_in_groups(sizes, groups)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ends = np.append(0, np.cumsum(extra + np.int64(1)))[np.cumsum(sizes)]
    return cut(control.tobytes(), np.cumsum(groups)), cut(data.tobytes(), ends)


def decode_ranks(control: list[bytes], data: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The frequency ranks of all documents that ``encode_ranks`` stored, one after another."""
    groups = np.array(list(map(len, control)), np.int64)
    lengths = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].ravel()[places_in_groups(sizes, groups)]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(b"".join([*data, b"\0\0\0\0"]), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, 4)[starts].view("<u4").ravel() & MASKS[lengths]


def places_in_groups(sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Places of all ids if each document starts a new group of four."""
    return np.arange(int(sizes.sum())) + np.repeat(4 * (np.cumsum(groups) - groups) - np.cumsum(sizes) + sizes, sizes)


def cut(joined: bytes, ends: np.ndarray) -> list[bytes]:
    return [joined[a:b] for a, b in pairwise([0, *ends.tolist()])]


def parts(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive documents with about ``HELD_IDS`` ids together."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // HELD_IDS)) + 1
    yield from (slice(a, b) for a, b in pairwise([0, *edges.tolist(), len(sizes)]) if a < b)


class RememberedIds:
    """Ids of strings as little-endian 32-bit numbers; each distinct string goes through the library once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory: dict[str, bytes] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Remember the ids of all strings of all ``texts``."""
        if len(self.memory) > MEMORY_PIECES:  # frequent strings are met early, so the first half stays
            self.memory = dict(islice(self.memory.items(), MEMORY_PIECES // 2))
        new = list(set().union(*texts) - self.memory.keys())
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), "<u4").tobytes()
        ends = list(accumulate((4 * len(e) for e in found), initial=0))
        self.memory.update(zip(new, (ids[a:b] for a, b in pairwise(ends)), strict=True))

    def ids(self, text: list[str]) -> bytes:
        return b"".join(map(self.memory.__getitem__, text))


class PieceTokenizer:
    """Token ids of whole texts for tokenizers that drop white space.

    Such a tokenizer treats what stands between two spaces alike wherever it
    occurs, so texts are encoded piece by piece. Where the tokenizer lower-cases
    texts and cuts them into words with a pattern, texts in common scripts are
    cut first: "Word," and "word" then share one entry.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.pieces = RememberedIds(Tokenizer.from_str(tokenizer_json))
        self.words = RememberedIds(Tokenizer.from_str(tokenizer_json))
        self.words.tokenizer.normalizer = normalizers.Sequence([])
        self.words.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pattern = word_pattern(tokenizer_json)
        specials = [re.escape(t.content) for t in self.pieces.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([f"[^{COMMON_SCRIPTS}]|\u03a3", *specials]))  # a capital sigma depends on its place

    def has_plain_words(self, text: str) -> bool:
        """Whether cutting the lower-cased text with the pattern gives the tokenizer's own words."""
        return bool(self.pattern) and not self.unusual.search(text) and is_normalized("NFC", text)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        for start, end in slices(texts):
            cut = []
            for text in texts[start:end]:
                plain = self.has_plain_words(text or "")
                cut.append((self.words, self.pattern.findall(text.lower())) if text and plain else (self.pieces, (text or "").split(" ")))
            for kind in (self.words, self.pieces):
                kind.learn([own for of, own in cut if of is kind])
            for kind, own in cut:
                yield kind.ids(own)


def word_pattern(tokenizer_json: str) -> re.Pattern | regex.Pattern | None:
    """The pattern that cuts lower-cased texts into words, if that is how the tokenizer prepares them."""
    spec = json.loads(tokenizer_json)
    normal = (spec["normalizer"] or {}).get("normalizers", [])
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in normal] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in cuts] != ["Split", "ByteLevel"]:
        return None
    keeps_matches = cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
    if not keeps_matches or normal[1]["pattern"] != {"Regex": r"\s+"} or normal[1]["content"] != " " or cuts[1]["use_regex"]:
        return None
    # Python's \s also holds four control characters that the tokenizer takes for symbols.
    return in_common_scripts(cuts[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))


def in_common_scripts(pattern: str) -> re.Pattern | regex.Pattern:
    """A pattern for texts in common scripts with its character properties written out, which is twice as fast to match.

    That needs all properties to stand in brackets, as ``[\\p{L}]`` does.
    """
    if r"\p" in regex.sub(r"\[[^\]]*\]", "", pattern):
        return regex.compile(pattern)
    common = re.compile(f"[{COMMON_SCRIPTS}]")
    letters = "".join(c for c in map(chr, range(0xD800)) if common.match(c))

    def ranges(name: regex.Match) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for own in regex.findall(f"{name[0]}+", letters) for run in consecutive(own))

    return re.compile(regex.sub(r"\\p\{\w+\}", ranges, pattern))


def consecutive(characters: str) -> Iterator[str]:
    """Runs of neighbouring code points."""
    edges = np.flatnonzero(np.diff(np.frombuffer(characters.encode("utf-32-le"), np.uint32)) != 1) + 1
    yield from (characters[a:b] for a, b in pairwise([0, *edges.tolist(), len(characters)]))


@lru_cache(maxsize=2)
def worker_tokenizer(tokenizer_json: str) -> PieceTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return PieceTokenizer(tokenizer_json)


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id, ids, counts`` with the ids as little-endian 32-bit numbers, ``end_id`` last; null texts count as empty.

    Each task adds a row without ``ids`` that says how often every id occurred,
    as 64-bit numbers.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = worker_tokenizer(tokenizer_json), np.array([end_id], "<u4").tobytes()
        total = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            ids = [own + end for own in tokenizer.encode(batch["text"].tolist())]
            found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids, "counts": None})
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": [None], "counts": [total.tobytes()]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, TOKENS)


def id_frequencies(tokens: DataFrame) -> tuple[list[int], int]:
    """Ids that occur, the most frequent first, at most as many as the tokenizer has; and how many ids there are in all."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for counts in batch["counts"]:
                total = np.frombuffer(counts, np.int64)
                used = np.flatnonzero(total)
                yield pd.DataFrame({"id": used, "n": total[used]})

    counts = tokens.select("counts").where("counts IS NOT NULL")
    rows = counts.mapInPandas(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return [r["id"] for r in sorted(rows, key=lambda r: (-r["n"], r["id"]))], sum(r["n"] for r in rows)


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1, tokens_per_shard: int = TOKENS_PER_SHARD) -> None:
    """Tokenise every document once and store the ids below ``folder``, which must not exist yet.

    Shards cover ascending ranges of ``doc_id``; rows are sorted within them, a
    null id first, rows with equal ids by their content. ``tokens`` keeps the
    ids in input order until the corpus's frequencies are known.
    """
    spark = documents.sparkSession
    tokenize(documents, tokenizer_json, end_id).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.schema(TOKENS).parquet(f"{folder}/tokens")
    by_rank, size = id_frequencies(tokens)
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id long").coalesce(1).write.parquet(f"{folder}/vocabulary")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    stored = tokens.select("doc_id", "ids").where("ids IS NOT NULL")
    ordered = stored.repartitionByRange(max(1, -(-size // tokens_per_shard)), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch["ids"].map(len).to_numpy(np.int64) // 4
            for part in parts(lengths):
                sizes = lengths[part]
                control, data = encode_ranks(rank_of[np.frombuffer(b"".join(batch["ids"].iloc[part]), "<u4")], sizes)
                out = {"doc_id": batch["doc_id"].iloc[part].astype("Int64"), "offset": before + np.cumsum(sizes) - sizes, "n_tokens": sizes}
                before += int(sizes.sum())
                yield pd.DataFrame(out).assign(control=control, data=data, shard=shard)

    coded = ordered.mapInPandas(encode, "doc_id long, offset long, n_tokens long, control binary, data binary, shard int")
    coded.write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit numbers and ``ids_crc32`` is their CRC-32.
    """
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()], "<u4")
    schema = "doc_id long, offset long, n_tokens long, control binary, data binary, shard int"
    stored = spark.read.schema(schema).parquet(f"{folder}/ids")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in parts(batch["n_tokens"].to_numpy(np.int64)):
                own = batch.iloc[part]
                sizes = own["n_tokens"].to_numpy(np.int64)
                ids = by_rank[decode_ranks(own["control"].tolist(), own["data"].tolist(), sizes)]
                listed = cut(ids.tobytes(), 4 * np.cumsum(sizes))
                out = own[["doc_id", "offset", "n_tokens", "shard"]].astype({"doc_id": "Int64"})
                yield out.assign(ids_crc32=list(map(zlib.crc32, listed)), ids=listed)

    decoded = stored.mapInPandas(decode, "doc_id long, offset long, n_tokens long, shard int, ids_crc32 long, ids binary")
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    starts = totals.select("shard", earlier.alias("before"))
    joined = decoded.join(F.broadcast(starts), "shard")  # one row per shard of millions of tokens
    return joined.select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "ids")
