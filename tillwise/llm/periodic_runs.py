"""Periodic runs in texts: words that repeat with a fixed lag, found on match diagonals.

A word that equals the one ``q`` words earlier continues the diagonal of lag
``q``; a diagonal that has gone on for at least ``q`` words is a run of period
``q``. Following every earlier occurrence of every word would take quadratic
time, so diagonals are sparse. Lags below ``SHORT_LAGS`` are followed
throughout. A longer one opens only where as many words as the largest power of
two within the lag equal earlier ones. Inside text with a shorter period such
matches abound; there only those at the edges of that text can open a new run,
so a few per word are enough and none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import SPACED_WORDS, hash_runs, hash_words, mix, run_starts, slices

#: Fewest words in a run; it also holds its period at least twice.
RUN_WORDS = 12
#: Lags below this power of two are followed at every word.
SHORT_LAGS = 8
#: Characters that a task searches at once; a longer text is searched alone.
SLICE_CHARS = 1_000_000

RESULT = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_text string"
)


def short_diagonals(words: np.ndarray, first: np.ndarray, lag: int) -> np.ndarray:
    """``begin, end, lag`` of the maximal stretches of words that equal the one ``lag`` words earlier in their text."""
    same = np.zeros(len(words) + 1, np.int8)
    same[lag:-1] = (words[lag:] == words[:-lag]) & (first[lag:] == first[:-lag])
    edges = np.flatnonzero(np.diff(same, prepend=0)).reshape(-1, 2)
    return np.column_stack([edges, np.full(len(edges), lag)])


def opened_diagonals(at: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """``lag, begin, end`` where sequences of ``size`` words match earlier ones at lags from ``size`` to below ``2 * size``.

    ``at`` holds the places of repeated sequences and ``keys`` what tells them
    apart, sorted by key and place. A chain is a series of equal sequences at
    most half their size apart, which is text with that shorter period. A match
    within one chain belongs to the shorter period. Of two chains, only pairs
    that include a chain's first member can begin a diagonal; a sequence has at
    most three such partners on either side within reach.
    """
    opens = np.ones(len(at), bool)
    opens[1:] = (keys[1:] != keys[:-1]) | (at[1:] - at[:-1] > size // 2)
    heads, own = np.flatnonzero(opens), np.cumsum(opens) - 1
    found = []
    for step in (-3, -2, -1, 1, 2, 3):
        other = own + step
        here = np.flatnonzero((other >= 0) & (other < len(heads)))
        there = heads[other[here]]
        here, there = here[keys[here] == keys[there]], there[keys[here] == keys[there]]
        lag = np.abs(at[here] - at[there])
        fits = (lag >= size) & (lag < 2 * size)
        found.append((lag << 40 | np.maximum(at[here], at[there]))[fits])
    packed = np.unique(np.concatenate(found))
    if not len(packed):
        return np.zeros((0, 3), np.int64)
    pairs = np.column_stack([packed >> 40, packed & ((1 << 40) - 1)])
    begins = np.ones(len(pairs), bool)
    begins[1:] = (np.diff(pairs[:, 0]) != 0) | (np.diff(pairs[:, 1]) > size)
    ends = np.append(np.flatnonzero(begins)[1:], len(pairs)) - 1
    return np.column_stack([pairs[begins], pairs[ends, 1] + size])


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal leading elements of two arrays of one length."""
    start, step = 0, 64
    while start < len(left):
        differs = left[start : start + step] != right[start : start + step]
        if differs.any():
            return start + int(np.argmax(differs))
        start, step = start + step, 2 * step
    return len(left)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in the texts ``words[bounds[i]:bounds[i + 1]]``, sorted.

    A run is a longest stretch with its smallest period that has at least
    ``RUN_WORDS`` words and its period twice.
    """
    first = np.repeat(bounds[:-1], np.diff(bounds))
    diagonals = [short_diagonals(words, first, lag) for lag in range(1, min(SHORT_LAGS, len(words)))]
    size, at = SHORT_LAGS, None
    while True:
        hashes, whole = hash_runs(words, size), run_starts(bounds, size)
        at = np.flatnonzero(whole) if at is None else at[at < len(whole)]
        at = at[whole[at]]
        keys = mix(hashes[at] + first[at].astype(np.uint64))
        ordered = np.sort(keys)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            break
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        held = repeated[place] == keys
        at, place = at[held], place[held]
        order = np.argsort(place, kind="stable")
        reached = (0, 0)
        for lag, begin, end in opened_diagonals(at[order], place[order], size).tolist():
            if reached[0] == lag and end <= reached[1]:
                continue
            low = int(first[begin])
            high = int(bounds[np.searchsorted(bounds, begin, "right")])
            begin -= matching(words[low + lag : begin][::-1], words[low : begin - lag][::-1])
            # The opening matches may leave gaps, so the diagonal is followed from its first word.
            while begin < end:
                stop = begin + matching(words[begin:high], words[begin - lag : high - lag])
                diagonals.append(np.array([[begin, stop, lag]]))
                reached = (lag, stop)
                begin = stop + 1
                while begin < end and words[begin] != words[begin - lag]:
                    begin += 1
        size *= 2
    if not diagonals:
        return np.zeros((0, 3), np.int64)
    begin, end, lag = np.concatenate(diagonals).T
    start, length = begin - lag, end - begin + lag
    enough = (end - begin >= lag) & (length >= RUN_WORDS)
    runs = np.unique(np.column_stack([start, length, lag])[enough], axis=0)
    # A run also matches at multiples of its period; the smallest comes first.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs


def describe_text(text: bytes, runs: np.ndarray) -> tuple:
    """Number of runs, the longest one, a digest of all, and the text without repetitions."""
    if not len(runs):
        return 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), b" ".join(text.split()).decode()
    words = text.split()
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()])
    ordered = runs[np.lexsort([runs[:, 2], runs[:, 0]])].tolist()
    start, length, period = min(ordered, key=lambda run: (-run[1], run[0], run[2]))
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in ordered)
    return len(runs), start, length, period, 1000 * length // period, hashlib.sha256(listed.encode()).hexdigest(), kept.decode()


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document, and its text with each run cut to one period.

    Columns: ``doc_id, n_runs``; ``start`` (word number from 0), ``length``,
    ``period`` and ``exponent_milli`` (1000 times length by period) of the
    longest run, null without runs; ``runs_sha256`` (digest of the lines
    ``start,length,period`` of all runs by start and period); and
    ``collapsed_text``, the words that repeat nothing, joined by one space.

    Words are what stands between ASCII white space, compared as they are. Null
    texts count as empty. Repeated rows and null ids are kept, further columns
    are not read. No shuffle.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() if t else b"" for t in batch["text"].tolist()]
            rows = []
            for start, end in slices(texts, SLICE_CHARS):
                words = hash_words(texts[start:end], SPACED_WORDS)
                runs = find_runs(words.hashes, words.bounds)
                edges = np.searchsorted(runs[:, 0], words.bounds)
                for i, text in enumerate(texts[start:end]):
                    own = runs[edges[i] : edges[i + 1]]
                    rows.append(describe_text(text, own - [words.bounds[i], 0, 0] if len(own) else own))
            found = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")][1:])
            found = found.astype(dict.fromkeys(["start", "length", "period", "exponent_milli"], "Int64"))
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield found.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, RESULT)
