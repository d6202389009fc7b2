"""Licence notices in texts, found by their rarest words and relative positions.

Every known notice is indexed under its rarest words, as counted over the whole
corpus, with each word's position in the notice. A text's rare licence words
then vote for the place where a notice would have to start. Where enough of
them agree within a few words, the notice's key phrases must follow literally.
Three short phrases that name a licence beyond doubt count by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import HashIndex, Words, hash_words, slices

#: Phrases that name a licence wherever they stand.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence, the wording of a notice, and phrases that must stand in it.
NOTICES = [
    ("mit", "The MIT License (MIT)", ["mit license"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ["permission is hereby granted free of charge", "without restriction"],
    ),
    ("apache-2", "Licensed under the Apache License 2.0", ["apache license 2 0"]),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0", ["license identifier apache 2 0"]),
    ("gpl-2", "Licensed under the GNU General Public License, version 2", ["gnu general public license", "version 2"]),
    ("gpl-3", "Licensed under the GNU General Public License, version 3", ["gnu general public license", "version 3"]),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        ["gnu general public license", "free software foundation", "version 3"],
    ),
    ("lgpl", "Licensed under the GNU Lesser General Public License", ["gnu lesser general public license"]),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3", ["gnu affero general public license"]),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license", "2 0"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ["redistribution and use in source and binary forms", "conditions are met"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ["for any purpose with or without fee is hereby granted"],
    ),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    (
        "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ["creative commons attribution sharealike"],
    ),
    (
        "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ["creative commons attribution noncommercial"],
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication", ["cc0 1 0"]),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["free and unencumbered software"],
    ),
]
#: Share of a notice's distinct words that are indexed, the rarest ones, and share of those that must agree on its place.
INDEXED_SHARE, AGREEING_SHARE = 0.5, 0.6
#: Words by which places may differ because words were inserted or left out.
SLACK = 4

RESULT = (
    "doc_id long, n_words long, n_named long, first_word long, last_word long, "
    "named_licences string, licences string, score double"
)


def ascii_lower(text: str | None) -> bytes:
    """The text as UTF-8 with A to Z in lower case; other letters stay."""
    return text.encode().lower() if text else b""


def word_hashes(text: str) -> np.ndarray:
    return hash_words([ascii_lower(text)]).hashes


@dataclass
class Notice:
    licence: str
    words: np.ndarray
    phrases: list[np.ndarray]
    indexed: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def phrase_places(words: Words, at: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Those of the word positions ``at`` where ``phrase`` starts and ends within one text."""
    at = at[at + len(phrase) <= len(words.hashes)]
    for step, word in enumerate(phrase):
        at = at[words.hashes[at + step] == word]
    return at[np.searchsorted(words.bounds, at, "right") == np.searchsorted(words.bounds, at + len(phrase) - 1, "right")]


class NoticeIndex:
    """Positions of rare words in notices.

    ``rarity`` gives the weight of every word (its inverse document frequency);
    words it does not know are the rarest.
    """

    def __init__(self, rarity: dict[int, float], notices: list[tuple[str, str, list[str]]] = NOTICES, phrases: dict[str, str] = NAMING_PHRASES):
        self.naming = [(word_hashes(p), licence) for p, licence in phrases.items()]
        self.notices = [Notice(licence, word_hashes(text), [word_hashes(p) for p in required]) for licence, text, required in notices]
        most = max(rarity.values(), default=1.0)
        self.words = HashIndex(np.concatenate([*(p for p, _ in self.naming), *(n.words for n in self.notices), *(p for n in self.notices for p in n.phrases)]))
        self.weights = np.array([rarity.get(int(w), most) for w in self.words.keys])
        postings = []
        for number, notice in enumerate(self.notices):
            keys, places = np.unique(notice.words, return_index=True)
            rarest = np.lexsort([places, -self.weights[np.searchsorted(self.words.keys, keys)]])
            notice.indexed = np.sort(places[rarest[: max(2, round(INDEXED_SHARE * len(keys)))]])
            # A rare word that the notice repeats is looked up at each of its positions.
            rare = np.flatnonzero(np.isin(notice.words, notice.words[notice.indexed]))
            postings += [(int(np.searchsorted(self.words.keys, notice.words[i])), number, i) for i in rare.tolist()]
        postings = np.array(sorted(postings), np.int64).reshape(-1, 3)
        self.first = np.searchsorted(postings[:, 0], np.arange(len(self.words.keys) + 1))
        self.postings = postings[:, 1:]

    def scan(self, texts: list[str | None]) -> pd.DataFrame:
        """Licences of some texts, without their ids."""
        words = hash_words([ascii_lower(t) for t in texts])
        at, key = self.words.find(words.hashes)
        named = [(phrase_places(words, at, phrase), licence) for phrase, licence in self.naming]
        places = np.concatenate([p for p, _ in named])
        owner = np.searchsorted(words.bounds, places, "right") - 1
        within = places - words.bounds[owner]
        first = np.full(len(texts), np.iinfo(np.int64).max)
        last = np.full(len(texts), -1)
        np.minimum.at(first, owner, within)
        np.maximum.at(last, owner, within)
        count = np.bincount(owner, minlength=len(texts))
        labels = [set() for _ in texts]
        for found, licence in named:
            for i in np.unique(np.searchsorted(words.bounds, found, "right") - 1).tolist():
                labels[i].add(licence)
        everything, score = [set(own) for own in labels], (count > 0).astype(float)
        for i, licence, share in self.noticed(words, at, key):
            everything[i].add(licence)
            score[i] = max(score[i], share)
        some = pd.array(np.where(count > 0, first, 0), "Int64"), pd.array(np.where(count > 0, last, 0), "Int64")
        for column in some:
            column[count == 0] = pd.NA
        return pd.DataFrame(
            {
                "n_words": words.counts(),
                "n_named": count,
                "first_word": some[0],
                "last_word": some[1],
                "named_licences": [",".join(sorted(own)) for own in labels],
                "licences": [",".join(sorted(own)) for own in everything],
                "score": score,
            }
        )

    def noticed(self, words: Words, at: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Text, licence and share of the notice's weight for every notice whose rare words agree and whose phrases stand there."""
        sizes = self.first[key + 1] - self.first[key]
        entry = np.repeat(self.first[key] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        place = np.repeat(at, sizes)
        notice, position = self.postings[entry].T
        owner = np.searchsorted(words.bounds, place, "right") - 1
        start = place - position
        order = np.lexsort([start, notice, owner])
        owner, notice, start, position = owner[order], notice[order], start[order], position[order]
        opens = np.ones(len(order), bool)
        opens[1:] = (np.diff(owner) != 0) | (np.diff(notice) != 0) | (np.diff(start) > SLACK)
        edges = np.append(np.flatnonzero(opens), len(order))
        needed = np.array([max(2, AGREEING_SHARE * len(n.indexed)) for n in self.notices])
        for group in np.flatnonzero(np.diff(edges) >= needed[notice[edges[:-1]]]).tolist():
            own = slice(edges[group], edges[group + 1])
            known, i = self.notices[notice[edges[group]]], int(owner[edges[group]])
            if len(np.unique(known.words[position[own]])) < max(2, AGREEING_SHARE * len(known.indexed)):
                continue
            low = max(int(words.bounds[i]), int(start[own].min()) - SLACK)
            high = min(int(words.bounds[i + 1]), int(start[own].max()) + len(known.words) + SLACK)
            near = slice(*np.searchsorted(at, [low, high]))
            if all(len(phrase_places(words, at[near], p)) for p in known.phrases):
                wanted = np.searchsorted(self.words.keys, np.unique(known.words))
                present = np.isin(wanted, key[near])
                yield i, known.licence, float(self.weights[wanted[present]].sum() / self.weights[wanted].sum())


def word_rarity(documents: DataFrame) -> dict[int, float]:
    """Inverse document frequency, over all texts, of every word that notices use."""
    index = HashIndex(np.concatenate([word_hashes(text) for _, text, _ in NOTICES]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts_seen = np.zeros(len(index.keys), np.int64), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in slices(texts):
                words = hash_words([ascii_lower(t) for t in texts[start:end]])
                at, key = index.find(words.hashes)
                owner = np.searchsorted(words.bounds, at, "right") - 1
                total += np.bincount(np.unique(owner * len(index.keys) + key) % len(index.keys), minlength=len(index.keys))
            texts_seen += len(texts)
        yield pd.DataFrame({"word": np.arange(-1, len(total)), "n": np.append(texts_seen, total)})

    counted = documents.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    holders = {r["word"]: r["n"] for r in counted.collect()}
    size = holders.pop(-1, 0)
    return {int(index.keys[word]): float(np.log((size + 1) / (n + 0.5))) for word, n in holders.items()}


def find_licences(documents: DataFrame) -> DataFrame:
    """Licences that every document names or quotes.

    Columns: ``doc_id, n_words``; ``n_named``, the places of naming phrases, with
    the ``first_word`` and ``last_word`` where one starts (from 0, null without
    any); ``named_licences`` by those phrases alone and ``licences`` by notices
    too, both distinct, sorted and joined by commas; and ``score``, 1 for a
    naming phrase, otherwise the share of the best notice's weight found.

    Words are runs of ASCII letters and digits and of all other characters from
    U+0080 on; only A to Z are lower-cased. Null texts count as empty. Repeated
    rows and null ids are kept, further columns are not read. No shuffle of texts.
    """
    index = NoticeIndex(word_rarity(documents))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            ids = pd.array(batch["doc_id"].astype("Int64"), "Int64")
            for start, end in slices(texts):
                found = index.scan(texts[start:end])
                found.insert(0, "doc_id", ids[start:end])
                yield found

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, RESULT)
