"""Language identification from character n-grams.

Texts become TF-IDF weights of hashed n-grams. A multinomial logistic
regression learns from them by follow-the-regularised-leader with elastic-net
penalties, which leaves most weights at exactly zero, and a temperature fitted
on texts it has not seen makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.holdout import bounded_sample, is_held_out

LONGEST_GRAM = 3
GRAM_BITS = 16
#: Labelled documents that the classifier is fitted on at most; gram frequencies come from all of them.
TRAINING_DOCUMENTS = 6_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Scales relative frequencies so that a typical text has weights near one.
FREQUENCY_SCALE = 50.0


def gram_hashes(text: str) -> np.ndarray:
    """Hashed character n-grams of a lower-cased text, one for each position and length."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, rolling = [], np.zeros(len(chars), np.uint32)
    for size in range(1, LONGEST_GRAM + 1):
        n = len(chars) - size + 1
        if n <= 0:
            break
        rolling = rolling[:n] * np.uint32(0x01000193) + chars[size - 1 :]
        grams.append((rolling + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS))
    return np.concatenate(grams)


@dataclass
class LanguageModel:
    """``weights`` hold one row per used gram and one column per language, inverse frequencies included."""

    languages: list[str]
    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        grams = gram_hashes(text)
        counts = np.bincount(self.rows[grams], minlength=len(self.weights))
        return (counts @ self.weights) * (FREQUENCY_SCALE / len(grams)) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 for texts without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        return self.languages[int(np.argmax(p))], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def gram_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each gram occurs, over all of ``labelled``, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, total, present = 0, np.zeros(1 << GRAM_BITS, np.int64), np.zeros(1 << GRAM_BITS, bool)
        for batch in batches:
            for text in batch["text"]:
                present[:] = False
                present[gram_hashes(text)] = True
                total += present
                texts += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"gram": np.append(used, -1), "texts": np.append(total[used], texts)})

    rows = labelled.select("text").mapInPandas(count, "gram int, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).collect()
    found = {r["gram"]: r["texts"] for r in rows}
    frequencies = np.zeros(1 << GRAM_BITS)
    for gram, texts in found.items():
        if gram >= 0:
            frequencies[gram] = texts
    return frequencies, found.get(-1, 0)


def fit_ftrl(rows, targets, classes: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1, epochs: int = 3):
    """Weights and bias after online steps over ``rows`` of (gram, value) pairs.

    Each weight follows from its accumulated gradients: it stays zero until
    they outgrow ``l1``. The last gram stands for the bias.
    """
    z = np.zeros(((1 << GRAM_BITS) + 1, classes))
    n = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            grams, values = rows[k]
            w = weights(grams)
            error = softmax(values @ w)
            error[targets[k]] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(n[grams] + slope**2) - np.sqrt(n[grams])) / alpha
            z[grams] += slope - step * w
            n[grams] += slope**2
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature with the least log loss on texts kept out of training."""
    if not len(targets):
        return 1.0
    options = np.geomspace(0.1, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train_language(documents: DataFrame, size: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from texts with a known language outside the held-out fold.

    Gram frequencies cover all of these texts; the classifier sees at most
    ``size`` of them and keeps every fifth for the temperature.
    """
    labelled = documents.select("doc_id", "text", "lang").where("text != '' AND lang IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    frequencies, texts = gram_frequencies(labelled)
    ids = bounded_sample(labelled.select("doc_id"), size)

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [np.unique(gram_hashes(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang": batch["lang"],
                    "grams": [g.astype(np.uint32).tobytes() for g, _ in grams],
                    "counts": [c.astype(np.uint32).tobytes() for _, c in grams],
                }
            )

    chosen = labelled.join(F.broadcast(ids), "doc_id", "left_semi")
    seen = chosen.mapInPandas(featurise, "doc_id long, lang string, grams binary, counts binary").collect()
    seen.sort(key=lambda r: (r["doc_id"], r["lang"]))
    languages = sorted({r["lang"] for r in seen})
    inverse = np.log((1 + texts) / (1 + frequencies)) + 1
    rows = []
    for r in seen:
        grams, counts = np.frombuffer(r["grams"], np.uint32), np.frombuffer(r["counts"], np.uint32)
        values = counts / counts.sum() * FREQUENCY_SCALE * inverse[grams]
        rows.append((np.append(grams, 1 << GRAM_BITS), np.append(values, 1.0)))
    targets = np.array([languages.index(r["lang"]) for r in seen], int)
    kept_back = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~kept_back)
    weights, bias = fit_ftrl([rows[i] for i in train], targets[train], max(1, len(languages)))
    logits = np.array([v[:-1] @ weights[g[:-1]] + bias for (g, v), kept in zip(rows, kept_back, strict=True) if kept])
    used = np.flatnonzero(np.abs(weights).sum(1))
    place = np.zeros(1 << GRAM_BITS, np.int32)
    place[used] = np.arange(1, len(used) + 1)
    table = np.vstack([np.zeros((1, weights.shape[1])), weights[used] * inverse[used, None]])
    return LanguageModel(languages, place, table, bias, fit_temperature(logits, targets[kept_back]))


def identify_languages(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``documents``.

    Texts that are null or have no letter get ``und`` with score 0. Repeated
    rows appear each time; only the text decides a prediction.
    """
    model = model or train_language(documents)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    held_out: Column = is_held_out(F.col("doc_id")).alias("held_out")
    return documents.select("doc_id", held_out, predict("text").alias("found")).select("doc_id", "held_out", "found.*")
