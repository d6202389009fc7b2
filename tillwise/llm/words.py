"""Words of many texts at once, as 64-bit hashes in flat NumPy arrays.

A task turns a slice of texts into one byte buffer, finds all words with a
byte-class table and hashes them from prefix sums of a polynomial, so no
Python object is made per word. Hashes depend only on the word's bytes, never
on the task, the process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SPACE_BYTES = b" \t\n\x0b\x0c\r"
#: Odd 64-bit multiplier of the polynomial, and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _separators(extra_ascii_symbols: bool) -> np.ndarray:
    table = np.zeros(256, bool)
    if extra_ascii_symbols:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    table[list(SPACE_BYTES)] = True
    table[0] = True
    return table


#: Words as runs of letters and digits, and words as anything between white space.
PLAIN_WORDS = _separators(True)
SPACED_WORDS = _separators(False)


@dataclass
class Words:
    """Words of a slice of texts; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _BACK)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def hash_words(texts: Sequence[str | bytes | None], separators: np.ndarray = PLAIN_WORDS) -> Words:
    """All words of ``texts`` (null: no words) with their hashes and byte positions.

    Strings are lower-cased; bytes are taken as they are, as UTF-8.
    """
    encoded = [(t if isinstance(t, bytes) else t.lower().encode("utf-8", "surrogatepass")) if t else b"" for t in texts]
    data = b"\0".join(encoded) + b"\0"
    raw = np.frombuffer(data, np.uint8)
    inside = ~separators[raw]
    if separators is SPACED_WORDS:  # a NUL inside a text belongs to a word, one between texts does not
        inside |= raw == 0
        inside[np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64) - 1] = False
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_up_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=text_starts[1:])
    return Words(hashes, np.searchsorted(starts, text_starts), starts, ends, data)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of the ``size`` consecutive words that start at each position where so many are left."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers_up_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def run_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Mask over the positions of ``hash_runs``: true where all ``size`` words lie in one text."""
    n = int(bounds[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    inside = np.zeros(n + size, np.int32)
    long_enough = np.diff(bounds) >= size
    np.add.at(inside, bounds[:-1][long_enough], 1)
    np.add.at(inside, bounds[1:][long_enough] - size + 1, -1)
    return np.cumsum(inside[:n]) > 0


def slices(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters each; a longer text is a range of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > chars:
            yield start, i
            start, held = i, 0
        held += size + 1
    if start < len(texts):
        yield start, len(texts)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least value of each run of ``size`` neighbours."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :])


class HashIndex:
    """Finds which of many hashes are among a fixed set of keys.

    A bit table answers for most hashes; only its hits are searched.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, np.uint64))
        self.shift = np.uint64(64 - max(12, int(len(self.keys)).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and the number of that key in ``keys``."""
        maybe = np.flatnonzero(self.seen[hashes >> self.shift])
        if not len(maybe) or not len(self.keys):
            return maybe[:0], maybe[:0]
        found = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        real = self.keys[found] == hashes[maybe]
        return maybe[real], found[real]
