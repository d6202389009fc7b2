"""Exact token counts of byte-level BPE tokenizers by rank-synchronous merging.

Pre-tokens are held as one ragged array of symbols. In every round each
pre-token applies its own lowest-ranked pair, all pre-tokens at once, until no
pair is left; what counts is the number of symbols that survive. Counts per
white-space piece are remembered within a Python worker, so frequent words are
merged once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import slices

#: How byte-level BPE cuts a text before merging; white space is Unicode's.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces remembered per worker before the memory is emptied.
MEMORY_PIECES = 800_000
NO_RANK = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, special strings included."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.byte_symbols = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.key_ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.key_ranks]
        specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.memory: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], NO_RANK)

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty pre-token once no pair can be merged."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        rank = np.full(len(symbols), NO_RANK, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            counts[word[starts]] = sizes
            live = lowest < NO_RANK
            kept = np.repeat(live, sizes)
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            if not len(symbols):
                break
            merge = rank == np.repeat(lowest[live], sizes[live])
            if (merge[1:] & merge[:-1]).any():  # a run like "aaa": pairs overlap, the leftmost goes first
                at = np.arange(len(merge))
                merge &= (at - np.maximum.accumulate(np.where(merge, -1, at))) % 2 == 1
            left = np.flatnonzero(merge)
            symbols[left] = self.merged[rank[left]]
            stays = np.ones(len(symbols), bool)
            stays[left + 1] = False
            left = (np.cumsum(stays) - 1)[left]
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            beside = np.zeros(len(word) + 1, bool)
            beside[left] = beside[left - 1] = True
            changed = np.flatnonzero(beside[:-1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts

    def _learn(self, pieces: list[str], bytes_at_once: int = 1_000_000) -> None:
        """Remember the token count of each piece.

        Most pieces are one space and what follows it. They are cut as one
        text, in which a token with a leading space opens the next piece.
        """
        plain = [p for p in pieces if p.rfind(" ") == 0 and not p[-1].isspace()]
        other = [p for p in pieces if p.rfind(" ") != 0 or p[-1].isspace()]
        for start, end in slices(plain, bytes_at_once):
            tokens = PRE_TOKENS.findall("".join(plain[start:end]))
            self._remember(plain[start:end], tokens, [i for i, t in enumerate(tokens) if t[0] == " "])
        for start, end in slices(other, bytes_at_once):
            cut = [PRE_TOKENS.findall(p) for p in other[start:end]]
            self._remember(other[start:end], [t for own in cut for t in own], np.cumsum([0, *map(len, cut[:-1])]))

    def _remember(self, pieces: list[str], tokens: list[str], starts) -> None:
        counts = self.count_symbols([t.encode("utf-8", "surrogatepass") for t in tokens])
        self.memory.update(zip(pieces, np.add.reduceat(counts, starts).tolist(), strict=True))

    def _pieces(self, text: str) -> list[str]:
        """Cut a text where white space follows something else; no pre-token reaches over such a place."""
        flat = text.replace("\n", " ")
        if " ".join(flat.split()) != flat:  # white space next to white space, at an end, or of a rare kind
            return regex.findall(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+", text)
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]] if first else []

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; null and empty texts have none."""
        counts: list[int] = []
        for start, end in slices(texts):
            pieces, extra = [], []
            for text in texts[start:end]:
                parts = self.specials.split(text) if text and self.specials else [text or ""]
                extra.append(len(parts) - 1)
                pieces.append([piece for part in parts for piece in self._pieces(part)])
            if len(self.memory) > MEMORY_PIECES:
                self.memory.clear()
            self._learn(list(set().union(*pieces) - self.memory.keys()))
            known = self.memory.__getitem__
            counts += [n + sum(map(known, own)) for n, own in zip(extra, pieces, strict=True)]
        return counts


@lru_cache(maxsize=2)
def worker_counter(tokenizer_json: str) -> TokenCounter:
    """One counter per Python worker and tokenizer, kept between tasks."""
    return TokenCounter(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of ``text``: null and empty texts have 0; no begin, end or padding tokens."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(tokenizer_json)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()), dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row per input row, repeated rows included; null texts count as empty;
    further columns of ``documents`` are not read. There is no shuffle.
    """
    sized = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_json).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
