"""Finds licence notices and phrases in texts through a positional index of rare words.

Words of the licence templates are ranked by how few documents hold them.  Of
each template a text is looked up by the rarest template words that it has;
their postings give positions in the template, and a notice is where enough of
them agree on where the template would begin.  A notice counts once the
template's key phrases stand there word for word.

Null and empty texts have no notice.  Words are runs of letters, digits and
characters beyond ASCII; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.llm.words import PLAIN, Piece, Words, pieces, words


class Template(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...] = ()   # must stand in the notice; a template without any is itself its phrase


# Phrases that name a licence, wherever they stand.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
# Names and notices as the licences' own texts tell users to give them.
NOTICES = (
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
             "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
             "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
             "OR CONDITIONS OF ANY KIND, either express or implied.",
             ("apache org licenses license 2 0",)),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
             "(at your option) any later version.",
             ("gnu general public license", "published by the free software foundation")),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met: Redistributions of source code must retain the above "
             "copyright notice, this list of conditions and the following disclaimer.",
             ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
)
RAREST = 16      # template words by which a text is looked up
AGREE = 0.6      # share of their weight that must agree on a beginning
SLACK = 16       # words by which beginnings may differ, for names and edits inside a notice
MATCH = pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("score", pa.float64())])


def _hashed(text: str) -> np.ndarray:
    return words(next(pieces(pa.array([text]))), PLAIN).hashes


class LicenceIndex:
    """Postings of the templates' words, and how rare each of them is."""

    def __init__(self, templates: tuple[Template, ...]):
        self.templates = templates
        texts = [_hashed(t.text) for t in templates]
        phrases = [[_hashed(p) for p in t.phrases] or [text] for t, text in zip(templates, texts, strict=True)]
        self.words = np.unique(np.concatenate([*texts, *(p for ps in phrases for p in ps), np.empty(0, np.uint64)]))
        self.texts = [np.searchsorted(self.words, t) for t in texts]
        self.phrases = [[np.searchsorted(self.words, p) for p in ps] for ps in phrases]
        self.rarity = np.ones(len(self.words))

    def learn_rarity(self, n_documents: int, held: np.ndarray) -> None:
        """Weigh words by the number of documents that hold each."""
        self.rarity = np.log((n_documents + 1) / (held + 0.5))

    def hits(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, place among all words, template word) wherever a text has a template word."""
        at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[at] == found.hashes)
        return np.searchsorted(found.bounds, places, "right") - 1, places, at[places]

    def phrase_places(self, phrase: np.ndarray, found: Words, hits) -> np.ndarray:
        """Where a phrase begins: looked up by its rarest word, then compared word for word."""
        document, places, word = hits
        rarest = int(np.argmax(self.rarity[phrase]))
        chosen = word == phrase[rarest]
        starts, document = places[chosen] - rarest, document[chosen]
        inside = (starts >= found.bounds[document]) & (starts + len(phrase) <= found.bounds[document + 1])
        starts = starts[inside]
        for j, expected in enumerate(self.words[phrase]):
            starts = starts[found.hashes[starts + j] == expected]
        return starts

    def notices(self, number: int, found: Words, hits, held: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(document, first word, score) of the best place of a long template in each text."""
        text = self.texts[number]
        ranked = np.unique(text)
        ranked = ranked[np.argsort(-self.rarity[ranked], kind="stable")]
        chosen = held[:, ranked]
        chosen &= np.cumsum(chosen, 1) <= RAREST
        enough = AGREE * self.rarity[ranked[:RAREST]].sum()
        likely = chosen @ self.rarity[ranked] >= enough
        if not likely.any():
            return
        document, places, word = hits
        rank = np.full(len(self.words), -1)
        rank[ranked] = np.arange(len(ranked))
        use = likely[document] & (rank[word] >= 0)
        use[use] = chosen[document[use], rank[word[use]]]
        document, places, word = document[use], places[use], word[use]
        # Every place of a word, less each of its positions in the template, is a possible beginning.
        positions = np.argsort(text, kind="stable")
        first, last = (np.searchsorted(text[positions], word, side) for side in ("left", "right"))
        hit = np.repeat(np.arange(len(word)), last - first)
        inner = np.arange(len(hit)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        begins = places[hit] - positions[first[hit] + inner]
        required = [np.sort(self.phrase_places(p, found, hits)) for p in self.phrases[number]]
        best: dict[int, tuple[float, int]] = {}
        # Two grids of cells: beginnings within SLACK of each other share a cell of one of them.
        for shift in (0, SLACK):
            cell = (begins + shift + len(text)) // (2 * SLACK)
            votes = np.unique(np.stack([document[hit], cell, word[hit]], 1), axis=0)
            keys, which = np.unique(votes[:, :2], axis=0, return_inverse=True)
            weight = np.bincount(which.ravel(), self.rarity[votes[:, 2]])
            for (doc, at), sum_ in zip(keys[weight >= enough].tolist(), weight[weight >= enough].tolist(), strict=True):
                low = at * 2 * SLACK - shift - len(text)
                low, high = max(low - SLACK, found.bounds[doc]), min(low + len(text) + 3 * SLACK, found.bounds[doc + 1])
                if all(np.searchsorted(p, high) > np.searchsorted(p, low) for p in required):
                    start = int(begins[(document[hit] == doc) & (cell == at)].min())
                    score = min(1.0, sum_ / enough * AGREE)
                    best[doc] = max(best.get(doc, (0.0, 0)), (score, -max(start, int(found.bounds[doc]))))
        for doc, (score, start) in best.items():
            yield doc, -start, score

    def scan(self, piece: Piece) -> tuple[np.ndarray, list[tuple[int, int, int, float]]]:
        """Word counts of a piece's texts, and (document, template, first word, score) of what is found."""
        found = words(piece, PLAIN)
        hits = self.hits(found)
        held = np.zeros((len(found.bounds) - 1, len(self.words)), bool)
        held[hits[0], hits[2]] = True
        rows = []
        for number, template in enumerate(self.templates):
            if template.phrases:
                rows += [(doc, number, start - found.bounds[doc], score)
                         for doc, start, score in self.notices(number, found, hits, held)]
            else:
                starts = self.phrase_places(self.phrases[number][0], found, hits)
                document = np.searchsorted(found.bounds, starts, "right") - 1
                rows += [(doc, number, start, 1.0)
                         for doc, start in zip(document.tolist(), (starts - found.bounds[document]).tolist(), strict=True)]
        return np.diff(found.bounds), sorted(rows)

    def matches(self, texts: pa.Array) -> pa.Array:
        """For each text its number of words and all that was found in it."""
        counts, rows = [np.empty(0, int)], []
        for piece in pieces(texts):
            n, found = self.scan(piece)
            counts.append(n)
            rows += [(piece.first + doc, *rest) for doc, *rest in found]
        document, template, start, score = zip(*rows, strict=True) if rows else ((), (), (), ())
        bounds = np.searchsorted(np.array(document, int), np.arange(len(texts) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays(
            [pa.array(template, pa.int32()), pa.array([self.templates[t].label for t in template], pa.string()),
             pa.array(start, pa.int64()), pa.array(score, pa.float64())], fields=list(MATCH))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(bounds, found)],
                                          ["n_words", "matches"])


def licence_index(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> LicenceIndex:
    """Index the templates, their words weighed by how many of all ``docs`` (column ``text``) hold them."""
    index = LicenceIndex(templates)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(index.words), np.int64), 0
        for batch in batches:
            for piece in pieces(batch.column(0)):
                found = words(piece, PLAIN)
                document, _, word = index.hits(found)
                pairs = np.unique(document * len(index.words) + word)
                total += np.bincount(pairs % len(index.words), minlength=len(index.words))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(total)), -1]), pa.array([*total.tolist(), n])], ["word", "n"])

    # One row for each word of the templates, and one for the number of documents.
    counts = {row.word: row.n for row in docs.select("text").mapInArrow(held, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index.learn_rarity(counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(index.words))]))
    return index


def find_licences(docs: DataFrame, index: LicenceIndex, licences: str = "licences") -> DataFrame:
    """``docs`` with a struct of the words in its column ``text`` and of all licence phrases and notices found.

    ``licences.matches`` lists (template, label, first_word, score): each place of
    a phrase, and the best place of each notice, ordered by template and word.  A
    column of the name ``licences`` is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("n_words long, matches array<struct<template: int, label: string, first_word: long, score: double>>")
    def found(texts: pa.Array) -> pa.Array:
        return shared.value.matches(texts)

    return docs.withColumn(licences, found("text"))
