"""A Katz back-off bigram model of a corpus, and the scores it gives to texts.

A word's probability after a context is its Good-Turing discounted count there;
the probability that discounting frees goes to words not seen there, in
proportion to their unigram probability, so every context sums to exactly one.
Every word of the training texts is a context, and so is the start of a text;
after a word that they do not have the unigram probability holds.

Counts are kept in tables partitioned by context.  Texts are scored where the
counts are: each partition gets the pairs whose context it holds and returns one
sum per document.  ``EDGE`` stands before and after every text, so each token is
a context exactly as often as it is predicted, and the partition of a word knows
its unigram count too.  Words are 64-bit hashes in packed arrays; on their way the
most frequent ones of a sample are written as 16-bit numbers, all others in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicluster.llm.words import mix, pieces, words
from lexicluster.session import materialize

SMOOTHING = 0.1
PART_BYTES, PIECE_BYTES = 12 << 20, 6 << 20
DISCOUNTED = 5            # counts up to this one are discounted
EDGE = np.uint64(1)
SAMPLE_BYTES, NUMBERED = 32 << 20, 65_534
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, word and document of every token, sorted by context and word."""
    found = words(piece)
    sizes = np.diff(found.bounds) + 1
    last = np.cumsum(sizes) - 1
    tokens = np.full(int(sizes.sum()), EDGE)
    inner = np.ones(len(tokens), bool)
    inner[last] = False
    tokens[inner] = found.hashes
    before = np.roll(tokens, 1)
    order = np.lexsort((tokens, before))
    return before[order], tokens[order], np.repeat(np.arange(len(sizes)), sizes)[order]


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows starts, and its length."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(changed)
    return starts, np.diff(np.append(starts, len(changed)))


def _edges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where the hashes of each part begin in a sorted array, and its end; a part is a range of hashes."""
    return np.append(np.searchsorted(hashes, np.array([(i << 64) // parts for i in range(parts)], np.uint64)), len(hashes))


def _find(values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The place of each asked value in a sorted array, or the array's length."""
    if not len(values):
        return np.zeros(len(asked), int)
    at = np.searchsorted(values, asked)
    return np.where(values[np.minimum(at, len(values) - 1)] == asked, at, len(values))


def _squeeze(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the first bytes of all values first; its size comes before."""
    plain = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(plain).to_bytes(8, "little") + (pa.compress(plain, "zstd", asbytes=True) if plain else b"")


def _expand(data: bytes, kind) -> np.ndarray:
    if not (size := int.from_bytes(data[:8], "little")):
        return np.empty(0, kind)
    plain = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(plain.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blob(values: np.ndarray) -> pa.Array:
    return pa.array([_squeeze(values)], pa.binary())


def _read(table, column: str, kind) -> np.ndarray:
    blobs = [_expand(x.as_py(), kind) for x in table[column] if x.is_valid]
    return np.concatenate(blobs) if blobs else np.empty(0, kind)


class _Numbers:
    """Writes frequent words as 16-bit numbers and all others in full."""

    def __init__(self, frequent: np.ndarray):
        self.frequent, self.order = frequent, np.argsort(frequent)

    def blob(self, hashes: np.ndarray) -> pa.Array:
        at = _find(self.frequent[self.order], hashes)
        numbers = _squeeze(np.append(self.order, len(self.order))[at].astype(np.uint16))
        return pa.array([len(numbers).to_bytes(8, "little") + numbers + _squeeze(hashes[at == len(self.order)])], pa.binary())

    def read(self, table, column: str) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for data in (x.as_py() for x in table[column] if x.is_valid):
            end = 8 + int.from_bytes(data[:8], "little")
            numbers = _expand(data[8:end], np.uint16)
            hashes = np.append(self.frequent, EDGE)[numbers]
            hashes[numbers == len(self.frequent)] = _expand(data[end:], np.uint64)
            found.append(hashes)
        return np.concatenate(found)


def _numbers(docs: DataFrame, size: int) -> _Numbers:
    """Numbers for the words most frequent in a sample of the texts, which have ``size`` bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], PIECE_BYTES):
                found, n = np.unique(words(piece).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    rows = (docs.select("text").sample(min(1.0, SAMPLE_BYTES / max(size, 1)), 0).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(NUMBERED).collect())
    return _Numbers(np.append(EDGE, np.array([row.word for row in rows], np.int64).view(np.uint64)))


def _packed(numbers: _Numbers, contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """Distinct sorted pairs as blobs: contexts, number of words after each, the words and their counts."""
    starts, spans = _runs(contexts)
    return [numbers.blob(contexts[starts]), _blob(spans.astype(np.uint32)), numbers.blob(tokens), _blob(counts)]


def _count_table(docs: DataFrame, parts: int, numbers: _Numbers) -> DataFrame:
    """How often each word follows each context: one row per part, sorted by context and word.

    ``totals`` has the count of every context, ``tallies`` how many pairs have
    each of the counts that the discounts depend on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], PIECE_BYTES):
                before, tokens, _ = _tokens(piece)
                starts, counts = _runs(before, tokens)
                before, tokens, counts = before[starts], tokens[starts], counts.astype(np.uint32)
                edges = _edges(before, parts)
                for part in np.flatnonzero(np.diff(edges)):
                    rows = slice(edges[part], edges[part + 1])
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *_packed(numbers, before[rows], tokens[rows], counts[rows])],
                                                     ["part", "contexts", "spans", "words", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        before = np.repeat(numbers.read(table, "contexts"), _read(table, "spans", "u4"))
        tokens, counts = numbers.read(table, "words"), _read(table, "counts", "u4")
        order = np.lexsort((tokens, before))
        before, tokens = before[order], tokens[order]
        starts, _ = _runs(before, tokens)
        counts = np.add.reduceat(counts[order].astype(np.int64), starts)
        before, tokens = before[starts], tokens[starts]
        totals = np.add.reduceat(counts, _runs(before)[0])
        tallies = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:DISCOUNTED + 2]
        return pa.table([table["part"][:1], *_packed(numbers, before, tokens, counts), _blob(totals), pa.array([int(totals.sum())]),
                         pa.array([len(totals)]), pa.array([tallies.tolist()], pa.list_(pa.int64()))],
                        names=["part", "contexts", "spans", "words", "counts", "totals", "tokens", "types", "tallies"])

    packed = "part int, contexts binary, spans binary, words binary, counts binary"
    return materialize(docs.select("text").mapInArrow(count, packed).groupBy("part").applyInArrow(
        merge, f"{packed}, totals binary, tokens long, types long, tallies array<long>"), "bigrams")


def _discounts(n: list[int]) -> np.ndarray:
    """Good-Turing factors of the counts 1 to 5; 1 minus 0.5/r where the counts of counts cannot give one."""
    factors = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


def _unigrams(pairs: DataFrame, parts: int, numbers: _Numbers) -> DataFrame:
    """Rows (part, sender, singles): the unigram counts of the distinct words of each part, in order.

    Each part asks the parts that hold its words as contexts; ``sender`` is the one that answers.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                wanted = np.unique(numbers.read(batch.slice(row, 1), "words"))
                edges = _edges(wanted, parts)
                for part in np.flatnonzero(np.diff(edges)):
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), batch["part"].slice(row, 1),
                                                      _blob(wanted[edges[part]:edges[part + 1]])], ["part", "asker", "words"])

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        contexts, totals = numbers.read(table, "contexts"), _read(table, "totals", "i8")
        singles = [_squeeze(totals[np.searchsorted(contexts, _expand(x.as_py(), "u8"))]) for x in asked["words"]]
        return pa.table([asked["asker"], asked["part"], pa.array(singles, pa.binary())], names=["part", "sender", "singles"])

    return (pairs.select("part", "words").mapInArrow(ask, "part int, asker int, words binary").groupBy("part")
            .cogroup(pairs.select("part", "contexts", "totals").groupBy("part"))
            .applyInArrow(answer, "part int, sender int, singles binary"))


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every text with a model of the texts of the rows where ``learn_from`` holds.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty).  Returns one row per
    row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` (log10 probability by smoothed unigrams)
    and ``score`` (by the model).  Without training texts all tokens are unknown.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    numbers = _numbers(docs, size)
    pairs = _count_table(docs.where(learn_from), parts, numbers)
    total, types, *tallies = (int(x or 0) for x in pairs.agg(
        F.sum("tokens"), F.sum("types"), *[F.sum(F.col("tallies")[r]) for r in range(DISCOUNTED + 2)]).first())
    discounts = _discounts(tallies)
    floor = total + SMOOTHING * (types + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], PIECE_BYTES):
                before, tokens, documents = _tokens(piece)
                sizes = _blob(np.bincount(documents).astype(np.uint32))
                starts, repeats = _runs(before, tokens)
                edges, ends = _edges(before[starts], parts), np.append(starts, len(tokens))
                ids = pa.array([batch["doc_id"].slice(piece.first, piece.last - piece.first).to_pylist()], pa.list_(pa.int64()))
                first = batch["row"].slice(piece.first, 1)
                there = np.flatnonzero(np.diff(edges))
                # One of the parts, not always the same, passes on the ids and sizes of the documents.
                bearer = there[int(mix(first.to_numpy().astype(np.uint64))[0] % np.uint64(len(there)))]
                for part in there:
                    rows = slice(edges[part], edges[part + 1])
                    at = starts[rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), first, *_packed(numbers, before[at], tokens[at], repeats[rows].astype(np.uint32)),
                         _blob(documents[at[0]:ends[edges[part + 1]]].astype(np.uint16)),
                         *([ids, sizes] if part == bearer else [pa.nulls(1, ids.type), pa.nulls(1, pa.binary())])],
                        ["part", "piece", "contexts", "spans", "words", "repeats", "documents", "ids", "sizes"])

    sent = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        send, "part int, piece long, contexts binary, spans binary, words binary, repeats binary, documents binary, "
              "ids array<long>, sizes binary")

    def score(asked: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("sender")
        contexts, tokens = numbers.read(table, "contexts"), numbers.read(table, "words")
        spans, counts, singles = (_read(table, c, k) for c, k in (("spans", "u4"), ("counts", "i8"), ("singles", "i8")))
        lower = (singles[np.unique(tokens, return_inverse=True)[1]] + SMOOTHING) / floor
        starts = np.cumsum(spans, dtype=np.int64) - spans
        add = lambda x: np.add.reduceat(x, starts) if len(starts) else np.empty(0)
        count, kept = add(counts), counts * discounts[np.minimum(counts, DISCOUNTED + 1)]
        # One more than the count, so that some probability is always left for words not seen.
        backoff = np.log10((1 - add(kept) / (count + 1)) / np.maximum(1 - add(lower), 1e-12))
        # What a pair adds to the unigram score of its word.
        gain = np.log10(kept / np.repeat(count + 1, spans) / lower)
        keys = np.repeat(contexts, spans) * _PAIR + tokens
        order = np.argsort(keys)
        keys, gain = keys[order], np.append(gain[order], 0.0)
        count, backoff = np.append(count, 0), np.append(backoff, 0.0)
        base = np.log10((count + SMOOTHING) / floor)
        there, sums = [], []
        for row in range(len(asked)):
            one = asked.slice(row, 1)
            contexts_asked, words_asked = numbers.read(one, "contexts"), numbers.read(one, "words")
            spans_asked, repeats, documents = (_read(one, c, k) for c, k in (("spans", "u4"), ("repeats", "u4"), ("documents", "u2")))
            context = np.repeat(_find(contexts, contexts_asked), spans_asked)
            pair = _find(keys, np.repeat(contexts_asked, spans_asked) * _PAIR + words_asked)
            added = np.where(pair < len(keys), gain[pair], backoff[context])
            found = np.stack([np.bincount(documents, np.repeat(x, repeats))
                              for x in (count[context] > 0, base[context], base[context] + added)])
            present = np.unique(documents)
            there.append(_squeeze(present))
            sums.append(_squeeze(found[:, present].ravel()))
        return pa.table([asked["piece"], asked["ids"], asked["sizes"], pa.array(there, pa.binary()), pa.array(sums, pa.binary())],
                        names=["piece", "ids", "sizes", "there", "sums"])

    def add_up(piece: pa.Table) -> pa.Table:
        """One row per document of a piece from the sums that each part has returned."""
        ids = next(x.values for x in piece["ids"] if x.is_valid)
        totals = np.zeros((3, len(ids)))
        for there, sums in zip(piece["there"].to_pylist(), piece["sums"].to_pylist(), strict=True):
            totals[:, _expand(there, np.uint16)] += _expand(sums, np.float64).reshape(3, -1)
        return pa.table([ids, pa.array(_read(piece, "sizes", "u4").astype(np.int64)), pa.array(totals[0].astype(np.int64)),
                         pa.array(totals[1]), pa.array(totals[2])],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    model = pairs.select("part", "contexts", "spans", "words", "counts").unionByName(_unigrams(pairs, parts, numbers), allowMissingColumns=True)
    return (sent.groupBy("part").cogroup(model.groupBy("part"))
            .applyInArrow(score, "piece long, ids array<long>, sizes binary, there binary, sums binary")
            .groupBy("piece").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(total).cast("long")))
