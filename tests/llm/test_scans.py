"""Prefix trie, periodic runs and licence notices against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import licences, periodic_runs, prefix_trie
from tillwise.llm.words import SPACED_WORDS, hash_words

TURNS = "conv_id long, turn int, role string, text string"
CLASHING = ("node", "block", "key", "words", "start", "lag", "turn_key", "low", "score")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def with_more_columns(df):
    return df.withColumns({name: F.lit(1) for name in CLASHING})


def tree_by_hand(conversations):
    """Node rows from every conversation's list of (role, text), by walking all prefixes."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    rows = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        children = sum(1 for m in members if m and m[:-1] == node)
        parent = members[node[:-1]][0] if node else None
        rows[own[0], len(node)] = (parent, len(own), children, len(childless), saved, sha(ends))
    return rows


@pytest.mark.parametrize("block_size", [4096, 3])
def test_prefix_trie_equals_all_prefixes(spark, monkeypatch, block_size):
    # Made-up chat turns; a few openings are shared by many conversations.
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block_size)
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ua"), "word " * rng.randrange(3)) for _ in range(rng.randrange(5))] for c in range(60)}
    conversations |= {c: [("u", "the same"), ("a", "conversation")] for c in range(100, 140)}
    rows = [(c, t, *turn) for c, own in conversations.items() for t, turn in enumerate(own)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(with_more_columns(spark.createDataFrame(rows, TURNS)), ids)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == tree_by_hand(conversations)


def test_prefix_trie_of_odd_rows(spark):
    # Made-up chat turns: no order, no role, no text, repeated rows and no conversation.
    rows = [(1, None, "u", "first"), (1, 0, None, "b"), (1, 0, None, "b"), (2, 1, "u", "first"), (2, 2, "", "b"), (3, 0, None, None), (None, 0, "u", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(1, 0): (3, 2), (1, 1): (2, 1), (1, 2): (2, 1), (1, 3): (1, 0), (3, 1): (1, 0)}
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def runs_by_hand(words):
    """All runs, by following every lag through the whole text."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        begin = lag
        for i in range(lag, len(words) + 1):
            if i < len(words) and words[i] == words[i - lag]:
                continue
            start, length = begin - lag, i - begin + lag
            if length >= max(12, 2 * lag):
                found.setdefault((start, length), lag)
            begin = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive_words(rng):
    words, letters = [], rng.choice([1, 2, 3, 40])
    while len(words) < rng.choice([5, 60, 250]):
        part = [f"w{rng.randrange(letters)}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33]))]
        words += part * rng.randrange(1, 6)
        if rng.random() < 0.3:
            words += words[rng.randrange(len(words)) :]
    return words[:400]


def test_periodic_runs_equal_following_every_lag():
    rng = random.Random(8)
    texts = [repetitive_words(rng) for _ in range(300)] + [[], ["a"]]
    words = hash_words([" ".join(t).encode() for t in texts], SPACED_WORDS)
    found = [tuple(r) for r in periodic_runs.find_runs(words.hashes, words.bounds).tolist()]
    assert found == [(s + int(first), n, p) for t, first in zip(texts, words.bounds, strict=False) for s, n, p in runs_by_hand(t)]


def test_long_repetitions_take_few_steps():
    words = np.arange(300_000, dtype=np.uint64) % np.uint64(5)
    assert periodic_runs.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 300_000, 5]]


def test_texts_lose_repetitions(spark):
    rng = random.Random(2)
    texts = ["a b c " * 5 + "end", None, "", " \t\n", "no run here", "x " * 11, "x\t" * 12] + [" ".join(repetitive_words(rng)) for _ in range(40)]
    rows = [(i if i != 4 else None, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    found = periodic_runs.find_periodic_runs(with_more_columns(spark.createDataFrame(rows, "doc_id long, text string")))
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = runs_by_hand(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, p, n in sorted((s, p, n) for s, n, p in runs))
        exponent = 1000 * best[1] // best[2] if runs else None
        want.append((doc_id, len(runs), *best, exponent, sha(listed), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert found.where("doc_id = 0").first()["collapsed_text"] == "a b c end"
    assert periodic_runs.find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_naming_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(6)
    pieces = ["under", "the", "MIT", "license", "Apache", "version", "2", "CC", "BY", "NC", "É", "x", "²"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += ["under the MIT License; " * 3, None, "", "Under The Mit License" * 2, "apache license", "version 2"]
    found = licences.find_licences(with_more_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    got = {r.doc_id: (r.n_words, r.n_named, r.first_word, r.last_word, r.named_licences) for r in found.collect()}
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words, places = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered), []
        for phrase, licence in licences.NAMING_PHRASES.items():
            size = len(phrase.split())
            places += [(at, licence) for at in range(len(words)) if words[at : at + size] == phrase.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        assert got[i] == (len(words), len(places), first, last, ",".join(sorted({licence for _, licence in places}))), text


def test_notices_are_found_where_their_words_agree(spark):
    filler = " ".join(f"word{i}" for i in range(50))
    texts = [f"{filler} {text} {filler}" for _, text, _ in licences.NOTICES]
    texts += [
        "# Licensed under the GNU General\n# Public License (see LICENSE), version 3",
        "public general gnu license version the under licensed 3",
        f"gnu {filler} general public license {filler} version 3 under licensed",
        filler,
    ]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {r.doc_id: r.licences for r in found.collect()}
    for i, (licence, _, _) in enumerate(licences.NOTICES):
        assert licence in labels[i].split(","), licence
    n = len(licences.NOTICES)
    assert [labels[n + i] for i in range(4)] == ["gpl-3", "", "", ""]
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
