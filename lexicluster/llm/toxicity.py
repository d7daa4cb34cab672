"""Toxicity scores that see through disguised spelling.

Words written with look-alike characters ("1d10t"), separators ("s.c.u.m",
"s c u m", "sc um") or drawn-out letters ("stuuupid") are first restored by a noisy
channel: every way to read the characters is a path through a lattice, and the
Viterbi path under a character language model is taken as the word meant.  Where
there are separators, a second path may also end words at them, so that several
words spelled letter by letter ("a s c u m") are told apart.  The restored words
are then scored with markers, words and word beginnings that set
toxic training texts apart from clean ones.

The language model and the markers are fitted on a bounded sample of labelled
texts; scoring reads every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled texts that a model is fitted on, of each label.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 3000
THRESHOLD = 0.7
# Log odds that a text without markers gets at least; two weak markers or a strong one outweigh it.
LEAST_BASE = -3.5

# Letters that each look-alike character can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b",
               "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SEPARATORS = " .-_*~'`,:;/"
# Log probabilities that a writer disguises a letter, adds a separator or draws out a letter.
LOOK_ALIKE_COST, SEPARATOR_COST, REPEAT_COST = -1.5, -0.5, -0.7
# Log probability that a word is none of the plain words of the sample.
UNKNOWN_COST = -6.0

_EDGE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~…«»„“”‘’¡¿"
_EDGE_LEFT = _EDGE.replace("$", "").replace("@", "").replace("!", "").replace("(", "")
_DRAWN_OUT = re.compile(r"(\w)\1\1")
_SPACED = re.compile(r"(?<!\S)(?:[^\s%&#|]\s++){2,}[^\s%&#|](?!\S)")
_DOUBLED = re.compile(r"(\w)\1")
# Longer disguises are read in windows of this many characters, each half over the one before.
_WINDOW = 60
# A character, alone or with a separator, that is repeated more often than any reading needs.
_REPEATED = re.compile(r"([^\W\d_][ .\-_*~'`,:;/]?)\1{3,}")
_BEGINNINGS = (4, 5, 6)
_REMEMBERED = 400_000


class CharacterModel:
    """Trigram model of the letters of plain words, with marks for start and end.

    ``words`` maps each word to the number of texts that have it.
    """

    def __init__(self, words: Counter[str], smoothing: float = 0.05):
        total = math.log(max(1, words.total()))
        self.words = {word: math.log(n) - total for word, n in words.items()}
        self.triples: Counter[str] = Counter()
        self.pairs: Counter[str] = Counter()
        for word in words:
            marked = f"  {word} "
            self.triples.update(marked[i:i + 3] for i in range(len(marked) - 2))
            self.pairs.update(marked[i:i + 2] for i in range(len(marked) - 2))
        self.smoothing = smoothing

    def log_probability(self, pair: str, letter: str) -> float:
        s = self.smoothing
        return math.log((self.triples[pair + letter] + s) / (self.pairs[pair] + 64 * s))

    def restore(self, seen: str) -> str:
        """The likeliest plain word behind the characters seen."""
        paths = {"  ": (0.0, "")}
        before = ""
        for char in seen:
            steps: dict[str, tuple[float, str]] = {}
            readings = [(char, 0.0)] if char.isalpha() else []
            readings += [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
            skip = SEPARATOR_COST if char in SEPARATORS else REPEAT_COST if char == before else None
            if not readings and skip is None:
                skip = 4 * SEPARATOR_COST
            for pair, (score, word) in paths.items():
                if skip is not None and score + skip > steps.get(pair, (-math.inf,))[0]:
                    steps[pair] = (score + skip, word)
                for letter, cost in readings:
                    reached = score + cost + self.log_probability(pair, letter)
                    if reached > steps.get(key := pair[1] + letter, (-math.inf,))[0]:
                        steps[key] = (reached, word + letter)
            paths, before = steps, char
        return max((score + self.log_probability(pair, " "), word) for pair, (score, word) in paths.items())[1]

    def split(self, seen: str) -> list[str]:
        """The likeliest plain words behind the characters seen, where any separator may end a word."""
        # The best words up to each place where one may start, and by start and last letters
        # the word begun there with its cost of disguise and the log probability of its letters.
        ended: dict[int, tuple[float, list[str]]] = {0: (0.0, [])}
        paths = {(0, "  "): (0.0, 0.0, "")}
        before = ""

        def finish() -> tuple[float, list[str]]:
            score, start, word = max(
                ((ended[start][0] + cost + self.words.get(word, UNKNOWN_COST + letters + self.log_probability(pair, " ")), start, word)
                 for (start, pair), (cost, letters, word) in paths.items() if word), default=(-math.inf, 0, ""))
            return score, [*ended[start][1], word] if word else []

        for at, char in enumerate(seen):
            separator = char in SEPARATORS
            if separator:
                reached = finish()
            steps: dict[tuple[int, str], tuple[float, float, str]] = {}
            readings = [(char, 0.0)] if char.isalpha() else []
            readings += [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
            skip = SEPARATOR_COST if separator else REPEAT_COST if char == before else None
            if not readings and skip is None:
                skip = 4 * SEPARATOR_COST
            for (start, pair), (cost, letters, word) in paths.items():
                options = [((start, pair), (cost + skip, letters, word))] if skip is not None else []
                options += [((start, pair[1] + letter), (cost + more, letters + self.log_probability(pair, letter), word + letter))
                            for letter, more in readings]
                for key, path in options:
                    if key not in steps or path[0] + path[1] > steps[key][0] + steps[key][1]:
                        steps[key] = path
            if separator and reached[1]:
                ended[at + 1] = (reached[0] + SEPARATOR_COST, reached[1])
                steps[at + 1, "  "] = (0.0, 0.0, "")
            paths = steps
            before = before if separator else char
        return finish()[1]


def plain_word(token: str) -> str | None:
    """The bare word of a token if its spelling is plain, else None."""
    word = token.strip(_EDGE)
    return word if word.isalpha() and not _DRAWN_OUT.search(word) else None


def tokens_of(text: str | None) -> set[str]:
    """Distinct lower-case tokens of a text; a word spelled letter by letter is one token."""
    if not text:
        return set()
    text = text.lower()
    tokens = set(text.split())
    if sum(len(t) == 1 for t in tokens) >= 2:
        tokens.update(" ".join(spelled.split()) for spelled in _SPACED.findall(text))
    return tokens


def _features_of_word(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    letters: CharacterModel
    markers: dict[str, float]       # word, or word beginning followed by "*" -> log-odds weight
    base: float                     # log odds of a text without markers
    marked: dict[str, str] = field(default_factory=dict)    # tokens seen so far that carry a marker, with the strongest
    seen: set[str] = field(default_factory=set)
    cut: dict[str, dict[str, str]] = field(default_factory=dict)    # first half of a marker word -> second half -> the word

    def features(self, token: str) -> list[str]:
        word = plain_word(token)
        words = [] if word is None else [word, *self.without_doubling(word)]
        # A bracket or sign before a plain word may also be its first letter.
        if word is None or token[0] in "$@(":
            token = token.rstrip(_EDGE).lstrip(_EDGE_LEFT)
            if any(c.isalpha() or c in LOOK_ALIKES for c in token) and not token.isdigit():
                words += self.restored(token)
        return list(dict.fromkeys(f for word in words for f in _features_of_word(word)))

    def without_doubling(self, word: str) -> list[str]:
        """The words that are more usual than ``word`` and differ from it by letters written once, not twice."""
        doubled = [m.start() for m in _DOUBLED.finditer(word)]
        if not doubled:
            return []
        usual = self.letters.words
        single = {word[:i] + word[i + 1:] for i in doubled} | {_DOUBLED.sub(r"\1", word)}
        return sorted(w for w in single if w in usual and usual[w] > usual.get(word, -math.inf))

    def find_cut_words(self) -> None:
        """List the ways to cut each marker word in two that do not give two usual words."""
        usual = self.letters.words
        for word in self.markers:
            for i in range(1, len(word)):
                halves = word[:i], word[i:]
                if word.isalpha() and len(word) > 3 and not (halves[0] in usual and halves[1] in usual):
                    self.cut.setdefault(halves[0], {})[halves[1]] = word

    def cut_words(self, text: str | None) -> set[str]:
        """Marker words that a text has cut in two by white space."""
        words = (text or "").lower().split()
        return {word for i, left in enumerate(words[:-1]) if left in self.cut
                if (word := self.cut[left].get(words[i + 1].rstrip(_EDGE)))}

    def restored(self, token: str) -> list[str]:
        """The words that a disguised token may stand for, read as one word and as several."""
        token = _REPEATED.sub(r"\1\1\1", token)
        found = []
        for first in range(0, max(1, len(token) - _WINDOW // 2), _WINDOW // 2):
            part = token[first:first + _WINDOW]
            whole = [self.letters.restore(part)] if len(token) <= _WINDOW else []
            words = self.letters.split(part) if len(token) > _WINDOW or any(c in SEPARATORS for c in part) else []
            # A word cut by the edge of a window is whole in the next one or the one before.
            words = words[first > 0:len(words) - (first + _WINDOW < len(token))]
            found += whole + words
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty text has the odds of one without markers."""
        tokens = tokens_of(text)
        for token in tokens - self.seen:
            marker = max(self.features(token), key=lambda f: self.markers.get(f, 0.0), default="")
            if marker in self.markers:
                self.marked[token] = marker
            self.seen.add(token)
        found = {self.marked[t] for t in tokens & self.marked.keys()} | self.cut_words(text)
        evidence = self.base + sum(self.markers[m] for m in found)
        if len(self.seen) > _REMEMBERED:
            self.seen = set(self.marked)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, evidence))))


def fit(sample: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit the language model and the markers on (text, label) pairs.

    A marker must be over twenty times as frequent in toxic texts as in clean
    ones, and more clearly so (by the likelihood ratio) than any of the sample's
    many words would be by chance.  Texts with the same words count once, so that
    copies do not make markers of their ordinary words.  Without texts of both
    labels no marker is found and every text gets the same score.
    """
    sample = list({(frozenset(tokens_of(text)), label): (text, label) for text, label in sample}.values())
    plain = Counter(word for text, _ in sample for t in tokens_of(text) if (word := plain_word(t)))
    model = ToxicityModel(CharacterModel(plain), {}, 0.0)
    del plain
    size = Counter(label for _, label in sample)
    found = {1: Counter(), 0: Counter()}
    features_of = lru_cache(50_000)(model.features)

    def features(text: str | None) -> set[str]:
        return {f for t in tokens_of(text) for f in features_of(t)}

    for text, label in sample:
        if label == 1:
            found[1].update(features(text))
    seen = len(found[1])
    tried = {f for f, n in found[1].items() if n >= 3}
    found[1] = Counter({f: found[1][f] for f in tried})
    for text, label in sample:
        if label == 0:
            found[0].update(features(text) & tried)
    total = size[0] + size[1]
    needed = 2 * math.log(seen + 1) + 4
    for f in tried:
        toxic, clean = found[1][f], found[0][f]
        weight = math.log((toxic + 0.5) / (size[1] + 1)) - math.log((clean + 0.5) / (size[0] + 1))
        expected = (toxic + clean) * size[1] / total, (toxic + clean) * size[0] / total
        ratio = 2 * sum(n * math.log(n / e) for n, e in zip((toxic, clean), expected, strict=True) if n)
        if weight > 3 and ratio > needed:
            model.markers[f] = weight
    unmarked = Counter(label for text, label in sample if not features(text) & model.markers.keys())
    model.base = max(LEAST_BASE, math.log((unmarked[1] + 0.5) / (unmarked[0] + 0.5)))
    model.find_cut_words()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column,
                    toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> list[tuple[str | None, int]]:
    """At most ``toxic`` and ``clean`` labelled texts, taken in a seeded hash order of doc_id."""
    rows = labels.where(learn_from & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = (rows.where("toxic = 1").orderBy(order).limit(toxic)
              .unionAll(rows.where("toxic = 0").orderBy(order).limit(clean)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    return [(row.text, row.toxic) for row in
            texts.orderBy(F.xxhash64("doc_id", "text")).limit(toxic + clean).collect()]


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, the probability from 0 to 1 that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for batch in batches:
            yield batch.map(fitted.score).astype("float64")

    return docs.withColumn(score, toxic(F.col(text)))
