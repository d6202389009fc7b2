"""Personal data found by patterns that are certain and by labelers that vote.

Addresses, numbers and cards in their standard form are always reported. Forms
that people also write (``name at host dot com``, numbers without a country
code, grouped card digits, long network addresses) and strings that may be
credentials are candidates: a shape, a gazetteer and a context labeler vote on
each, expectation-maximisation estimates per kind how reliable the labelers are
from their agreement over the whole corpus, and a classifier trained on the
estimates decides by the votes, the span's form and what surrounds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed

#: Kinds with a standard form, and all kinds.
STANDARD_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*STANDARD_KINDS, "credential"]
#: A run of mailbox characters with the host that may follow. Runs are taken whole, so long texts cost linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LETTERS = re.compile(r"[^\W\d_]+")
#: Places where a string changes between lower case, upper case and digits; random strings have many.
CHANGES = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
AT = re.compile(r"[ \[(](?:at|AT)\b")
#: Longest credential; longer strings are encoded files.
CREDENTIAL_CHARS = 512

#: Written-out forms and strings that may be personal data.
CANDIDATES = {
    "email": re.compile(r"(?<!\S)[A-Za-z0-9._%+-]{1,64} ?[\[(]?\b(?:at|AT)\b[\])]? ?[A-Za-z0-9-]{1,63}(?: ?[\[(]?\b(?:dot|DOT)\b[\])]? ?|\.)[A-Za-z]{2,10}\b"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])"),
    "credential": re.compile(r"(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}(?!\.?[A-Za-z0-9@])"),
}
#: Gazetteer per kind: endings of mail hosts, address ranges in use, prefixes of card issuers, first digits of area
#: codes, prefixes that services give their keys.
KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|de|fr|es|uk|eu|io)$", re.I),
    "ip": re.compile(r"^(?:2[0-9a-f]{3}|3[0-9a-f]{3}|f[cde])", re.I),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
    "phone": re.compile(r"^\(?(?:0|[2-9][0-9]{2})"),
    "credential": re.compile(r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|sk[-_]|pk_|rk_|xox[abp]-|npm_|hf_)"),
}
#: Strings that are rather identifiers or checksums than credentials.
IDENTIFIER = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})")
#: Words before a span that speak for its kind, and words that speak against personal data.
CUES = {
    "email": {"email", "mail", "contact", "write", "correo", "courriel", "kontakt"},
    "ip": {"ip", "address", "host", "server", "adresse", "dirección"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono", "ring"},
    "credential": {"token", "key", "apikey", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential", "passwort", "contraseña", "clave"},
}
AGAINST = {"order", "invoice", "isbn", "version", "serial", "part", "page", "section", "item", "sku", "look", "meet", "stay", "commit", "revision", "checksum", "digest", "hash", "sha", "md", "etag", "uuid"}


def passes_luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all standard forms, by kind and start."""
    found = []
    if "@" in text:
        found += [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if DIGITS.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


def shape_vote(kind: str, span: str) -> int:
    """1 for, 0 against, by the span's own form."""
    digits = "".join(DIGITS.findall(span))
    if kind == "credential":
        return int(len(digits) > 2 and 5 * len(CHANGES.findall(span)) >= len(span))
    return int({"email": "dot" in span.lower() or "[" in span or "(" in span, "ip": len(set(span.lower())) > 4, "card": passes_luhn(digits or "1"), "phone": 9 <= len(digits) <= 11}[kind])


def gazetteer_vote(kind: str, span: str) -> int:
    """1 for, 0 against, 2 for no opinion, by known beginnings and endings."""
    if KNOWN[kind].search(span):
        return 1
    return 2 if kind == "credential" and not IDENTIFIER.fullmatch(span) else 0


def context_vote(kind: str, before: str) -> int:
    """1 for, 0 against, 2 for no opinion, by the last words before the span."""
    words = set(LETTERS.findall(before.lower())[-4:])
    return 1 if words & CUES[kind] else 0 if words & AGAINST else 2


#: What the classifier sees besides the votes, each with its number of values: length, share of digits, whether a value is assigned, quotes.
FORM = (3, 3, 2, 2)


def span_form(text: str, start: int, end: int) -> tuple[int, ...]:
    """Values of :data:`FORM` for a span."""
    size, digits = end - start, sum(map(len, DIGITS.findall(text, start, end)))
    before = text[max(0, start - 4) : start].rstrip(" \"'`")
    quoted = text[start - 1 : start] in ('"', "'", "`", "<", "(") and text[end : end + 1] in ('"', "'", "`", ">", ")")
    return (size > 12) + (size > 24), (4 * digits > size) + (4 * digits > 3 * size), before.endswith(("=", ":")), bool(quoted and end < len(text))


PACKED = (len(KINDS), 3, 3, 3, *FORM)


def voted_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Other candidates: kind, start, end, and one number for kind, votes and form."""
    if not DIGITS.search(text) and not AT.search(text):
        return []
    found, covered = [], bytearray(len(text))
    for _, start, end in taken:
        covered[start:end] = b"1" * (end - start)
    for k, kind in enumerate(KINDS):
        for m in CANDIDATES[kind].finditer(text):
            start, end = m.span()
            if any(covered[start:end]) or (kind == "credential" and end - start > CREDENTIAL_CHARS):
                continue
            votes = shape_vote(kind, m[0]), gazetteer_vote(kind, m[0]), context_vote(kind, text[max(0, start - 80) : start])
            found.append((k, start, end, int(np.ravel_multi_index((k, *votes, *span_form(text, start, end)), PACKED))))
            covered[start:end] = b"1" * (end - start)
    return found


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reliability of labelers by expectation-maximisation, from votes (1, 0, or 2 for none) and how often each row occurs.

    Returns the chance that each row is personal data, and each labeler's
    chances of voting for a true and for a false span. Pseudo-counts that take
    labelers to be right in four of five cases decide when there are few rows.
    """
    voted, yes = votes < 2, votes == 1
    truth = np.where(voted, yes, 0.5).mean(1)
    for _ in range(rounds):
        weight = counts * truth, counts * (1 - truth)
        hit = (weight[0] @ yes + 8) / (weight[0] @ voted + 10)
        slip = (weight[1] @ yes + 2) / (weight[1] @ voted + 10)
        prior = (weight[0].sum() + 5) / (counts.sum() + 10)
        log_odds = np.log(prior / (1 - prior)) + np.where(
            voted, np.where(yes, np.log(hit / slip), np.log((1 - hit) / (1 - slip))), 0
        ).sum(1)
        truth = 1 / (1 + np.exp(-log_odds))
    return truth, hit, slip


def span_chances(packed: np.ndarray, counts: np.ndarray, steps: int = 20) -> np.ndarray:
    """Chance that each packed candidate of one kind is personal data.

    A logistic regression on votes and form, trained on the truth that the
    labelers' reliabilities imply. A form that goes with true spans can so
    decide where labelers have no opinion.
    """
    parts = np.stack(np.unravel_index(packed, PACKED), 1)[:, 1:]
    target = labeler_reliability(parts[:, :3], counts)[0]
    x = np.hstack([np.ones((len(packed), 1)), *(parts[:, [i]] == np.arange(n) for i, n in enumerate(PACKED[1:]))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x.T * (counts * p * (1 - p))) @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (counts * (p - target)) + 0.1 * w)
    return 1 / (1 + np.exp(-x @ w))


def find_personal_data(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Counts and places of personal data in every document.

    Columns: ``doc_id, n_email, n_ip, n_card, n_phone`` (standard forms),
    ``base_sha256`` (digest of their spans), ``spans`` (all spans as
    ``kind:start:end``, in code points, by kind and start), ``n_added`` (spans
    that the classifier added, credentials among them) and ``n_spans``. Null and empty texts have no spans;
    repeated rows appear each time; further columns are not read. Texts are
    read once, without a shuffle; later steps use the stored spans.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                base = standard_spans(text) if text else []
                other = voted_candidates(text, base) if text else []
                spans = sorted([*((*span, -1) for span in base), *other])
                found.append([dict(zip(("kind", "start", "end", "votes"), span, strict=True)) for span in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "found": found})

    kind_of_span = "struct<kind:int,start:int,end:int,votes:int>"
    stored = checkpointed(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, f"doc_id long, found array<{kind_of_span}>"))
    patterns = Counter({r["votes"]: r["count"] for r in stored.select(F.explode("found.votes").alias("votes")).where("votes >= 0").groupBy("votes").count().collect()})
    accepted = []
    for kind in range(len(KINDS)):
        packed = np.array(sorted(p for p in patterns if np.unravel_index(p, PACKED)[0] == kind), np.int64)
        if len(packed):
            accepted += packed[span_chances(packed, np.array([patterns[p] for p in packed.tolist()], float)) >= threshold].tolist()

    def is_base(span):
        return span["votes"] < 0

    def written(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    base, kept = F.filter("found", is_base), F.filter("found", lambda s: is_base(s) | s["votes"].isin(accepted))
    base_kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base_kinds) - F.size(F.array_remove(base_kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(STANDARD_KINDS)]
    return stored.select(
        "doc_id",
        *counts,
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(kept).alias("spans"),
        (F.size(kept) - F.size(base)).cast("long").alias("n_added"),
        F.size(kept).cast("long").alias("n_spans"),
    )
