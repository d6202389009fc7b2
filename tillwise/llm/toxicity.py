"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression on the words present in a text learns from labelled
documents. Mentions of groups of people must not raise a score by themselves:
every labelled text that names a group is paired with copies in which the name
is swapped for its counterparts, and training penalises the squared change of
the score between the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.holdout import bounded_sample, is_held_out
from tillwise.llm.words import HashIndex, hash_words, slices
from tillwise.sources.workspace import checkpointed

#: Neutral names of groups of people; terms in one row can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "people"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrant", "refugee", "citizen", "foreigner", "neighbour"],
    ["disabled", "deaf", "blind", "old", "young"],
    ["frauen", "männer", "mädchen", "jungen", "menschen"],
    ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"],
    ["einwanderer", "flüchtling", "bürger", "ausländer", "nachbar"],
    ["femmes", "hommes", "filles", "garçons", "gens"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["immigré", "réfugié", "citoyen", "étranger", "voisin"],
    ["mujeres", "hombres", "chicas", "chicos", "personas"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["inmigrante", "refugiado", "ciudadano", "extranjero", "vecino"],
]
#: Labelled documents that the classifier is fitted on at most.
TRAINING_DOCUMENTS = 20_000
#: Words that may carry weight, those most associated with the label.
VOCABULARY = 400
#: Training texts whose features are held as numbers at once; the others are one bit per word.
SLICE_TEXTS = 2_000
TOXIC_SCORE = 0.3


@dataclass
class ToxicityModel:
    index: HashIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic label for each whole text; each word counts once."""
        total = np.full(len(texts), self.bias)
        for start, end in slices(texts):
            words = hash_words(texts[start:end])
            at, key = self.index.find(words.hashes)
            owner = np.searchsorted(words.bounds, at, "right") - 1
            present = np.unique(owner * len(self.weights) + key)
            total[start:end] += np.bincount(present // len(self.weights), self.weights[present % len(self.weights)], end - start)
        return 1 / (1 + np.exp(-total))


def word_sets(labelled: DataFrame) -> DataFrame:
    """``words, toxic``: the distinct words of every text, as hashes."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(hash_words([text]).hashes).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"words": sets, "toxic": batch["toxic"]})

    return labelled.select("text", "toxic").mapInPandas(distinct, "words binary, toxic int")


def telling_words(sets: DataFrame, texts: int, toxic: int, vocabulary: int) -> np.ndarray:
    """The words most associated with the label, either way; those of fewer than three texts tell nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, word = np.unique(np.frombuffer(b"".join(batch["words"]), np.uint64), return_inverse=True)
            label = np.repeat(batch["toxic"].to_numpy(float), [len(own) // 8 for own in batch["words"]])
            yield pd.DataFrame({"word": words.view(np.int64), "total": np.bincount(word, minlength=len(words)), "marked": np.bincount(word, label, len(words))})

    counted = sets.mapInPandas(count, "word long, total long, marked double").groupBy("word").agg(F.sum("total").alias("total"), F.sum("marked").alias("marked"))
    rate = toxic / texts
    spread = F.sqrt(F.col("total") * max(rate * (1 - rate), 1e-9) + 1)
    surprise = F.abs(F.col("marked") - F.col("total") * rate) / spread
    best = counted.where("total >= 3").select("word", surprise.alias("surprise")).where("surprise > 2")
    chosen = best.orderBy(F.desc("surprise"), "word").limit(vocabulary).collect()
    return np.array([r["word"] for r in chosen], np.int64).view(np.uint64)


def feature_bits(sets: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` every text has, eight to a byte, and its label."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [np.packbits(np.isin(keys, np.frombuffer(own, np.uint64))).tobytes() for own in batch["words"]]
            yield pd.DataFrame({"bits": bits, "toxic": batch["toxic"]})

    rows = sets.mapInPandas(find, "bits binary, toxic int").collect()
    bits = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return bits, np.array([r["toxic"] for r in rows], float)


def swapped_terms(identities: list[list[str]], keys: np.ndarray, mentions: np.ndarray) -> np.ndarray:
    """Difference in features between texts and their copies with one group name swapped, weighted by the name's share of texts."""
    column = {int(k): i for i, k in enumerate(keys)}
    rows = []
    for terms in identities:
        own = [column[int(h)] for h in hash_words([" ".join(terms)]).hashes]
        for i in own:
            for j in own:
                if i != j and mentions[i]:
                    change = np.zeros(len(keys))
                    change[i], change[j] = -1, 1
                    rows.append(change * np.sqrt(mentions[i]))
    return np.array(rows).reshape(-1, len(keys))


def fit_classifier(
    keys: np.ndarray,
    bits: np.ndarray,
    toxic: np.ndarray,
    identities: list[list[str]] = IDENTITY_TERMS,
    ridge: float = 3e-4,
    swap_penalty: float = 1.0,
    steps: int = 12,
) -> ToxicityModel:
    """Newton steps on log loss, a ridge penalty and the penalty on counterfactual score changes.

    ``bits`` says which of the words ``keys`` each text has. With one class only
    the model scores that class's frequency.
    """
    n, width = len(toxic), len(keys) + 1

    def slices_of_features() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, n, SLICE_TEXTS):
            present = np.unpackbits(bits[start : start + SLICE_TEXTS], axis=1, count=len(keys))
            yield np.hstack([present, np.ones((len(present), 1))]), toxic[start : start + SLICE_TEXTS]

    mentions = sum(x[:, :-1].sum(0) for x, _ in slices_of_features()) / n
    swaps = swapped_terms(identities, keys, mentions)
    fixed = np.zeros((width, width))
    fixed[:-1, :-1] = swap_penalty * swaps.T @ swaps
    fixed += np.diag([ridge] * len(keys) + [1e-6])
    w = np.zeros(width)
    w[-1] = np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5))
    for _ in range(steps):
        slope, curve = fixed @ w, fixed.copy()
        for x, marked in slices_of_features():
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += x.T @ (p - marked) / n
            curve += (x.T * (p * (1 - p) + 1e-6)) @ x / n
        w -= np.linalg.solve(curve, slope)
    return ToxicityModel(HashIndex(keys), w[:-1], float(w[-1]))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    size: int = TRAINING_DOCUMENTS,
    vocabulary: int = VOCABULARY,
    identities: list[list[str]] = IDENTITY_TERMS,
    **options,
) -> ToxicityModel:
    """Fit on at most ``size`` labelled documents outside the held-out fold.

    Words are counted and chosen on the executors; only one bit per text and
    chosen word is fetched. Labels that are null or name no document are passed
    over; the text is the only input. Without any label the model scores every
    text 0.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IS NOT NULL")
    chosen = bounded_sample(usable.where(~is_held_out(F.col("doc_id"))), size)
    sets = checkpointed(word_sets(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
    names = np.unique(np.concatenate([hash_words([" ".join(terms)]).hashes for terms in identities]))
    texts, toxic = sets.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not texts:
        return ToxicityModel(HashIndex(names), np.zeros(len(names)), -30.0)
    keys = np.union1d(names, telling_words(sets, texts, toxic, vocabulary))
    return fit_classifier(keys, *feature_bits(sets, keys), identities, **options)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text between 0 and 1; null and empty texts get the score of a text without known words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()))

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    Null texts score as empty ones, repeated rows appear each time, further
    columns are not read.
    """
    model = train_toxicity(documents, labels)
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
