"""Benchmark items that leaked into training text.

The test items are indexed by their words under BM25 weights.  Every passage of
every training text is a query against that index, answered by block-max WAND:
bounds on what a word can add, per item and per block of items, skip passages,
blocks and items that cannot reach the threshold, without losing one that does.
Items found are verified: question and answer must both overlap with the passage.

The items are the one side that is held in memory; a benchmark is bounded by
``MOST_ITEM_BYTES``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.llm.words import PLAIN, mix, pieces, words
from lexicluster.session import materialize

MOST_ITEM_BYTES = 16 << 20
# Share of an item's BM25 weight that a passage must hold for a closer look.
THRESHOLD = 0.6
# Share of the 5-word shingles of question and of answer that must be in the passage.
OVERLAP = 0.5
WORDS = 5
K1, B = 1.2, 0.75
# Items are cut into this many blocks, each with a bound for every word.
BLOCKS = 64

_EARLIER = "leaks of earlier parts"
LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]?\s*\Z)")


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence of an item is its answer; one sentence alone is both."""
    parts = _LAST_SENTENCE.split(text, maxsplit=1)
    return (parts[0], parts[1]) if len(parts) == 2 else (text, text)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    out = []
    for piece in pieces(pa.array(texts, pa.string())):
        found = words(piece, PLAIN)
        out += [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
    return out


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """Distinct runs of five words, or the whole if shorter."""
    n = min(WORDS, len(hashes))
    if n == 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for j in range(n):
        total = mix(total + hashes[j:len(hashes) - n + 1 + j])
    return np.unique(total)


class ItemIndex:
    """Inverted index of test items whose scores are shares of an item's own weight."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = THRESHOLD, overlap: float = OVERLAP):
        items = [(item, text.lower()) for item, text in items if text and item is not None]
        tokens = _hashes([text for _, text in items])
        items, tokens = ([x for x, t in zip(these, tokens, strict=True) if len(t)] for these in (items, tokens))
        self.threshold, self.overlap = threshold, overlap
        self.ids = [item for item, _ in items]
        parts = [question_and_answer(text) for _, text in items]
        self.parts = list(zip(_hashes([q for q, _ in parts]), _hashes([a for _, a in parts]), strict=True))
        self.longest = max((len(t) for t in tokens), default=0)
        mean = sum(map(len, tokens)) / max(len(tokens), 1)

        counted = [np.unique(t, return_counts=True) for t in tokens]
        self.terms, held = np.unique(np.concatenate([t for t, _ in counted] or [np.empty(0, np.uint64)]), return_counts=True)
        rarity = np.log(1 + (len(items) - held + 0.5) / (held + 0.5))
        self.postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        order = np.argsort(rarity, kind="stable")
        place = np.empty(len(order), int)
        place[order] = np.arange(len(order))
        # A word is common while such words alone make up at most half of the threshold of every item.
        first_rare = len(order)
        for number, (term_hashes, n) in enumerate(counted):
            at = np.searchsorted(self.terms, term_hashes)
            weight = rarity[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(tokens[number]) / mean))
            weight /= weight.sum()
            for term, share in zip(at.tolist(), weight.tolist(), strict=True):
                self.postings[term].append((number, share))
            by_place = np.argsort(place[at])
            over = np.flatnonzero(np.cumsum(weight[by_place]) > threshold / 2)
            first_rare = min(first_rare, place[at][by_place][over[0]]) if len(over) else first_rare
        self.most = np.array([max(share for _, share in p) for p in self.postings])
        self.rare_most = np.append(np.where(place >= first_rare, self.most, 0.0), 0.0)
        self.items_of = [[number for number, _ in p] for p in self.postings]
        self.block = -(-max(len(items), 1) // BLOCKS)
        self.block_most = np.zeros((len(self.terms), BLOCKS), np.float32)
        for term, posting in enumerate(self.postings):
            for number, share in posting:
                self.block_most[term, number // self.block] = max(self.block_most[term, number // self.block], share)

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Items with a score of at least the threshold for a set of terms, by block-max WAND."""
        found = []
        cursors = [[self.items_of[t][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (item, _, term) in enumerate(cursors):
                bound += self.most[term]
                if bound >= self.threshold - 1e-9:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            upto = [c for c in cursors if c[0] <= item]
            block = item // self.block
            if sum(self.block_most[c[2], block] for c in upto) < self.threshold - 1e-5:
                # No item up to the next cursor, or the end of the block, can reach the threshold.
                following = min([c[0] for c in cursors if c[0] > item] + [(block + 1) * self.block])
            elif cursors[0][0] == item:
                score = sum(self.postings[c[2]][c[1]][1] for c in upto)
                if score >= self.threshold - 1e-9:
                    found.append((item, score))
                following = item + 1
            else:
                following = item
            for cursor in upto:
                if cursor[0] < following:
                    cursor[1] = bisect_left(self.items_of[cursor[2]], following, cursor[1])
                    cursor[0] = self.items_of[cursor[2]][cursor[1]] if cursor[1] < len(self.items_of[cursor[2]]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def _in_reach(self, terms: np.ndarray, first: np.ndarray, last: np.ndarray,
                  passages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The passages whose distinct terms reach the threshold in some block of items, with these terms."""
        for start in range(0, len(passages), 500):
            some = passages[start:start + 500]
            lengths = last[some] - first[some]
            inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            held = terms[np.repeat(first[some], lengths) + inside]
            keys = (np.repeat(np.arange(len(some)), lengths) * (len(self.terms) + 1) + held)[held < len(self.terms)]
            passage, held = np.divmod(np.unique(keys), len(self.terms) + 1)
            bounds = np.searchsorted(passage, np.arange(len(some) + 1))
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                most = np.add.reduceat(self.block_most[held], bounds[filled], axis=0).max(1)
                for p in filled[most >= self.threshold - 1e-5]:
                    yield some[p], held[bounds[p]:bounds[p + 1]]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text in lower case, the items that leaked into it, each with its best passage's figures."""
        width, step = 2 * self.longest, max(self.longest, 1)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for piece in pieces(texts) if self.ids else ():
            found = words(piece, PLAIN)
            at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
            terms = np.where(self.terms[at] == found.hashes, at, len(self.terms))
            reach = np.append(0.0, np.cumsum(self.rare_most[terms]))
            passages = np.maximum(1, -(-(np.diff(found.bounds) - step) // step))
            text = np.repeat(np.arange(len(passages)), passages)
            first = found.bounds[:-1][text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
            last = np.minimum(first + width, found.bounds[1:][text])
            likely = np.flatnonzero(reach[last] - reach[first] >= self.threshold / 2 - 1e-9)
            for p, held in self._in_reach(terms, first, last, likely):
                hits = self.search(held.tolist())
                if hits:
                    passage = _shingle_lookup(found.hashes[first[p]:last[p]])
                    for number, score in hits:
                        question, answer = (passage(part) for part in self.parts[number])
                        if min(question, answer) >= self.overlap:
                            out[piece.first + text[p]].append(
                                {"item_id": self.ids[number], "score": min(score, 1.0),
                                 "question_overlap": question, "answer_overlap": answer})
        best = [list({x["item_id"]: x for x in sorted(row, key=lambda x: x["score"])}.values()) for row in out]
        return pa.array(best, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                  ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))


def _shingle_lookup(passage: np.ndarray):
    """A function that says which share of a part's shingles the passage holds."""
    whole = _shingles(passage)

    def share(part: np.ndarray) -> float:
        wanted = _shingles(part)
        if len(part) >= WORDS:
            return float(np.isin(wanted, whole).mean())
        return float(np.isin(part, passage).mean()) if len(part) else 1.0

    return share


def item_index(items: DataFrame, **options) -> ItemIndex:
    """Index the rows (item_id, text) of a benchmark; null or empty items are left out."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the test items take {size} bytes; search them in parts with find_benchmark_leaks")
    return ItemIndex([tuple(row) for row in items.select("item_id", "text").orderBy("item_id", "text").collect()], **options)


def item_parts(items: DataFrame, most_bytes: int = MOST_ITEM_BYTES) -> list[DataFrame]:
    """``items`` in as few parts as keep each one's texts within ``most_bytes``; a longer item is an error."""
    size, longest = items.agg(F.sum(F.octet_length("text")), F.max(F.octet_length("text"))).first()
    if (longest or 0) > most_bytes:
        raise ValueError(f"a test item takes {longest} bytes; at most {most_bytes} can be indexed")
    parts = -(-(size or 0) // most_bytes)
    while parts > 1:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        largest = items.groupBy(part).agg(F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0]
        if largest <= most_bytes:
            return [items.where(part == i) for i in range(parts)]
        parts += 1
    return [items]


def find_leaks(docs: DataFrame, index: ItemIndex, leaks: str = "leaks") -> DataFrame:
    """``docs`` with an array of the test items that its column ``text`` holds; null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(LEAKS)
    def found(texts: pa.Array) -> pa.Array:
        return shared.value.leaks(texts)

    return docs.withColumn(leaks, found(F.lower("text")))


def find_benchmark_leaks(docs: DataFrame, items: DataFrame, leaks: str = "leaks",
                         most_bytes: int = MOST_ITEM_BYTES) -> DataFrame:
    """``find_leaks`` for a benchmark of any size.

    One beyond ``most_bytes`` is searched in parts, and what is found so far is
    written between them, so a task holds one part's index at a time.  Words are
    weighed by how rare they are in their part.
    """
    first, *rest = item_parts(items, most_bytes)
    found = find_leaks(docs, item_index(first), leaks)
    for part in rest:
        found = materialize(found.withColumnRenamed(leaks, _EARLIER), "leaks")
        found = find_leaks(found, item_index(part), leaks).withColumn(leaks, F.concat(_EARLIER, leaks)).drop(_EARLIER)
    return found
