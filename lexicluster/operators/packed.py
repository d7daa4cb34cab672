"""Passes over packed documents, the inner step of every clustering loop.

A packed document is one row with the ids and weights of its terms.  A pass
compares every document with the columns of a model (centroids, tree nodes or
mixture components), shares the document out among them, and adds up its terms
for each column, all on whole batches of documents at once.

A model holds one number per term and column.  Terms are numbered by the documents
that hold them, most first.  The figures of the first terms, as many as fit into
``MAX_MODEL_BYTES``, are sent to every task.  Those of the others stay a table, which
is joined to the few entries that documents have of such rare terms; neither it nor
its sums ever come together in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicluster.operators.vocab import index_vocabulary
from lexicluster.session import materialize

# Largest vocabulary that is broadcast to give the terms of documents their ids.
MAX_BROADCAST_TERMS = 2_000_000
MAX_MODEL_BYTES = 128 << 20
MODEL_COLUMNS = 40    # columns that MAX_MODEL_BYTES has room for
# Terms that tasks look words up in.
MAX_LOOKUP_TERMS = 1_000_000
BLOCK_ENTRIES = 1 << 15    # terms of documents that are worked on at once, few enough for a processor's cache
OUTPUT_ROWS = 1 << 16
# Rows of a table of sums that hold no term: documents and squared errors of each column.
SIZES, ERRORS = -1, -2


# Comes between the words of a text that is sent to tasks whole, since lists of words take longer to write and to send.
SEPARATOR = "\0"


class Packed(NamedTuple):
    docs: DataFrame     # doc_id, terms array<int>, weights array<double>; persisted
    vocab: DataFrame    # term, term_id; the terms of most documents come first
    n_terms: int
    idf: DataFrame | None = None    # term, df, idf, where these were worked out on the way


def pack(features: DataFrame, other_terms: DataFrame | None = None) -> Packed:
    """Pack (doc_id, term, weight); a document whose weights are all 0 keeps a row without terms.

    ``other_terms`` get ids too.  Release ``docs`` with ``unpersist`` after use.
    """
    terms = features.select("term")
    terms = terms if other_terms is None else terms.unionByName(other_terms.select("term")).where("term IS NOT NULL")
    vocab = materialize(index_vocabulary(terms.groupBy("term").agg(F.count("*").alias("n")), F.desc("n"), "term"), "vocabulary")
    n_terms = vocab.count()
    entry = F.when(F.col("weight") != 0, F.struct("term_id", "weight"))
    docs = (features.join(F.broadcast(vocab) if n_terms <= MAX_BROADCAST_TERMS else vocab, "term")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(entry)).alias("e"))
            .select("doc_id", F.col("e.term_id").alias("terms"), F.col("e.weight").alias("weights")))
    docs = docs if n_terms == sent_terms(n_terms) else _by_document(docs)
    return Packed(docs.persist(StorageLevel.MEMORY_AND_DISK), vocab, n_terms)


def _owner() -> Column:
    """The document's id as a key that equals itself even if it is null."""
    return F.struct(F.col("doc_id").alias("id"))


def _by_document(rows: DataFrame) -> DataFrame:
    """Rows dealt out as joins by ``_owner`` deal them, so that these do not move persisted ones."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _owner())


def words_joined(tokens: DataFrame) -> DataFrame:
    """(doc_id, words) of (doc_id, tokens): the words as one string, null if there are none.  No word may hold the ``SEPARATOR``."""
    return tokens.select("doc_id", F.when(F.size("tokens") > 0, F.array_join("tokens", SEPARATOR)).alias("words"))


def _counted(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """How often each row holds each of its words: rows, all different words, places among them, counts, and each row's largest."""
    lists = pc.split_pattern(texts, SEPARATOR)
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten().dictionary_encode()
    width = max(len(words.dictionary), 1)
    held, counts = np.unique(rows * width + words.indices.to_numpy(), return_counts=True)
    largest = np.zeros(len(lists))
    np.maximum.at(largest, held // width, counts)
    return held // width, words.dictionary, held % width, counts.astype(float), largest


def documents_of_terms(texts: DataFrame) -> DataFrame:
    """(term, df) of (doc_id, words): the number of documents that hold each word, added up where the texts are read first."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words, places, _, _ = _counted(batch.column("words"))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(places, minlength=len(words)))], ["term", "df"])

    parts = texts.where("words IS NOT NULL").select("words").mapInArrow(held, "term string, df long")
    return parts.groupBy("term").agg(F.sum("df").alias("df"))


def frequencies_in_place(tokens: DataFrame) -> DataFrame:
    """(doc_id, term, weight), weight = count / the document's largest count, worked out where each row of ``tokens`` is."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, places, counts, largest = _counted(batch.column("words"))
            for first in range(0, len(rows), OUTPUT_ROWS):
                some = slice(first, first + OUTPUT_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[some])), words.take(pa.array(places[some])),
                     pa.array(counts[some] / largest[rows[some]])], ["doc_id", "term", "weight"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return words_joined(tokens).where("words IS NOT NULL").mapInArrow(counted, f"doc_id {kind}, term string, weight double")


def weigh_in_place(texts: DataFrame, terms: DataFrame, scaled: bool = True, unit: bool = False,
                   max_lookup_terms: int = MAX_LOOKUP_TERMS) -> Packed:
    """Pack (doc_id, words) of ``words_joined``, one row per document, where the rows are; ``terms`` are (term, idf).

    Weights are word counts or, if ``scaled``, count / the document's largest count x
    idf; ``unit`` makes documents unit length.  Words not among the terms, or
    without an idf, weigh nothing but may have the largest count.  Documents
    without words are left out, as in the long form.  ``docs`` also has ``known``, the
    number of different words of a document that are terms.

    The ``max_lookup_terms`` most frequent terms are collected and sent to the tasks.
    Only words that are not among these are joined to the other terms.
    """
    spark = texts.sparkSession
    texts = texts.where("words IS NOT NULL")
    terms = terms.select("term", F.col("idf").cast("double").alias("idf"))
    n_terms = terms.count()
    if n_terms > max_lookup_terms:
        vocab = materialize(index_vocabulary(terms, F.asc_nulls_last("idf"), "term", keep=("idf",)), "vocabulary")
        table = vocab.where(F.col("term_id") < max_lookup_terms).toArrow().sort_by("term_id")
    else:
        table = terms.toArrow().sort_by([("idf", "ascending"), ("term", "ascending")])
        vocab = spark.createDataFrame(pa.table({"term": table["term"], "term_id": pa.array(np.arange(n_terms, dtype=np.int32))}))
    names = table.combine_chunks().column("term").cast(pa.string()).combine_chunks()
    sent = spark.sparkContext.broadcast((names, np.nan_to_num(table.column("idf").to_numpy())))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, idf = sent.value
        for batch in batches:
            rows, words, places, weights, largest = _counted(batch.column("words"))
            ids = pc.fill_null(pc.index_in(words, value_set=names), -1).to_numpy(zero_copy_only=False)[places]
            known = np.bincount(rows[ids >= 0], minlength=batch.num_rows)
            if scaled:
                weights = weights / largest[rows] * np.where(ids >= 0, idf[ids], 0.0) if len(idf) else weights * 0
            keep = (ids >= 0) & (weights != 0)
            rows, ids, weights = rows[keep], ids[keep], weights[keep]
            bounds = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(weights)), pa.array(known.astype(np.int32))],
                ["doc_id", "terms", "weights", "known"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, places, weights, largest = _counted(batch.column("words"))
            unknown = pc.is_null(pc.index_in(words, value_set=sent.value[0])).to_numpy(zero_copy_only=False)[places]
            rows, places, weights = rows[unknown], places[unknown], weights[unknown]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), words.take(pa.array(places)),
                 pa.array(weights / largest[rows] if scaled else weights)], ["doc_id", "term", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    docs = texts.mapInArrow(packed, f"doc_id {kind}, terms array<int>, weights array<double>, known int")
    if n_terms > max_lookup_terms:
        weight = F.col("weight") * F.coalesce("idf", F.lit(0.0)) if scaled else F.col("weight")
        rare = (texts.mapInArrow(others, f"doc_id {kind}, term string, weight double")
                .join(vocab.where(F.col("term_id") >= max_lookup_terms), "term")
                .select("doc_id", F.struct("term_id", weight.alias("weight")).alias("entry"))
                .groupBy(_owner().alias("owner")).agg(F.collect_list("entry").alias("rare")))
        held = F.coalesce(F.filter("rare", lambda e: e["weight"] != 0), F.array().cast(rare.schema["rare"].dataType))
        docs = (_by_document(docs).join(rare.hint("shuffle_hash"), _owner() == F.col("owner"), "left")
                .select("doc_id", F.concat("terms", held["term_id"]).alias("terms"), F.concat("weights", held["weight"]).alias("weights"),
                        (F.col("known") + F.coalesce(F.size("rare"), F.lit(0))).alias("known")))
    elif n_terms > sent_terms(n_terms):
        docs = _by_document(docs)
    if unit:
        norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
        docs = docs.withColumn("norm", norm).withColumn("weights", F.transform("weights", lambda w: w / F.col("norm"))).drop("norm")
    return Packed(docs.persist(StorageLevel.MEMORY_AND_DISK), vocab.select("term", "term_id"), n_terms)


def sent_terms(n_terms: int, max_bytes: int = MAX_MODEL_BYTES) -> int:
    """How many terms, the most frequent ones, have their figures sent to every task."""
    return min(n_terms, max_bytes // (8 * MODEL_COLUMNS))


class Figures(NamedTuple):
    """A number for every term and column: columns x first terms in memory, and a table (term_id, s0, s1, ...) of any others."""
    columns: int
    memory: np.ndarray
    table: DataFrame | None

    def transform(self, change: Callable, columns: int) -> tuple[Figures, np.ndarray]:
        """``change`` turns a block of terms (columns x terms) into a new one and constants that add up over blocks.

        There may be one constant more than there are new columns.
        """
        first, first_constants = change(self.memory)
        if self.table is None:
            return Figures(columns, first, None), first_constants

        def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, constants = change(np.stack([c.to_numpy() for c in batch.columns[1:]]))
                ids = np.append(batch.column(0).to_numpy(), SIZES).astype(np.int32)
                values = np.concatenate([values, np.zeros((1, values.shape[1]))])
                yield _record(ids, np.column_stack([values, _padded(constants, columns + 1)]))

        table = materialize(self.table.where("term_id >= 0").mapInArrow(changed, _schema(columns + 1)), "model")
        totals = table.where("term_id < 0").agg(*[F.sum(f"s{i}") for i in range(len(first_constants))]).first()
        return Figures(columns, first, table.drop(f"s{columns}")), first_constants + np.array([t or 0.0 for t in totals])


def side_by_side(*parts: Figures) -> Figures:
    """The columns of several models over the same terms, one after the other."""
    columns = sum(part.columns for part in parts)
    memory = np.concatenate([part.memory for part in parts])
    if all(part.table is None for part in parts):
        return Figures(columns, memory, None)
    joined, at = None, 0
    for part in parts:
        table = part.table.where("term_id >= 0").toDF("term_id", *[f"s{at + i}" for i in range(part.columns)])
        joined, at = table if joined is None else joined.join(table, "term_id", "full_outer"), at + part.columns
    return Figures(columns, memory, joined.na.fill(0.0))


def _schema(columns: int) -> str:
    return ", ".join(["term_id int", *(f"s{i} double" for i in range(columns))])


def _padded(values: np.ndarray, columns: int) -> np.ndarray:
    return np.append(values, np.zeros(columns - len(values)))


def _record(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), *(pa.array(np.ascontiguousarray(v)) for v in values)],
                                      ["term_id", *(f"s{i}" for i in range(len(values)))])


def gather(table: DataFrame, columns: int, n_terms: int, max_bytes: int = MAX_MODEL_BYTES) -> tuple[Figures, np.ndarray, np.ndarray]:
    """Figures, sizes and errors of a table of sums, of which only the ``sent_terms`` are collected."""
    first, others = sent_terms(n_terms, max_bytes), None
    if first < n_terms:
        table = materialize(table, "sums")
        table, others = table.where(F.col("term_id") < first), table.where(F.col("term_id") >= first)
    rows = table.toArrow()
    # The two rows without a term land in the last two places.
    values = np.zeros((columns, first + 2))
    for i in range(columns):
        values[i, rows.column(0).to_numpy()] = rows.column(i + 1).to_numpy()
    return Figures(columns, np.ascontiguousarray(values[:, :first]), others), values[:, SIZES].copy(), values[:, ERRORS].copy()


class Block(NamedTuple):
    """Consecutive documents of a batch, their terms one after the other."""
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    dots: np.ndarray | None

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up a value per term over each document."""
        out, full = np.zeros(len(self.bounds) - 1), np.flatnonzero(np.diff(self.bounds))
        if len(full):
            out[full] = np.add.reduceat(values, self.bounds[:-1][full])
        return out


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    lists = batch.column("terms")
    bounds = lists.offsets.to_numpy()
    terms, weights = lists.values.to_numpy(), batch.column("weights").values.to_numpy()
    # Both lists of a row are equally long, but may begin at different places of their buffers.
    shift = batch.column("weights").offsets[0].as_py() - bounds[0]
    dots = batch.column("dots").to_pylist() if "dots" in batch.schema.names else None
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_ENTRIES, "right")) - 1)
        low, high = bounds[first], bounds[last]
        yield Block(bounds[first:last + 1] - low, terms[low:high], weights[low + shift:high + shift],
                    None if dots is None else dots[first:last])
        first = last


def _rare_entries(first: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, term, weight) of the terms from number ``first`` on."""
    for batch in batches:
        terms = batch.column("terms")
        rare = np.flatnonzero(terms.flatten().to_numpy() >= first)
        rows = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())[rare]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), terms.flatten().take(pa.array(rare)),
                                          batch.column("weights").flatten().take(pa.array(rare))], ["doc_id", "terms", "weights"])


class Model(NamedTuple):
    """What a pass compares documents with.

    Column i of the figures is multiplied with the weights of a document, or with
    their squares where ``powers[i]`` is 2, and added up.  ``share`` takes these sums
    (documents x columns) and the documents' squared norms, and returns the
    documents' shares in each target (documents x targets) and their error.
    """
    figures: Figures
    powers: tuple[int, ...]
    share: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _compared(docs: DataFrame, model: Model) -> tuple[DataFrame, Callable[[Block], tuple[np.ndarray, np.ndarray]]]:
    """The documents, and a function that shares a block of them out."""
    powers, share, first = model.powers, model.share, model.figures.memory.shape[1]
    if model.figures.table is not None:
        weights = {1: F.col("weights"), 2: F.col("weights") * F.col("weights")}
        kind = docs.schema["doc_id"].dataType.simpleString()
        sums = (docs.select("doc_id", "terms", "weights").mapInArrow(partial(_rare_entries, first), f"doc_id {kind}, terms int, weights double")
                .join(model.figures.table.where("term_id >= 0").hint("shuffle_hash"), F.col("terms") == F.col("term_id"))
                .groupBy(_owner().alias("owner"))
                .agg(F.array(*[F.sum(weights[p] * F.col(f"s{i}")) for i, p in enumerate(powers)]).alias("dots")))
        docs = (docs.join(sums.hint("shuffle_hash"), _owner() == F.col("owner"), "left").drop("owner")
                .withColumn("dots", F.coalesce("dots", F.array(*[F.lit(0.0)] * len(powers)))))
    # Terms beyond the first ones share a last place, which holds 0.
    shared = docs.sparkSession.sparkContext.broadcast(np.pad(model.figures.memory, ((0, 0), (0, 1))))

    def compare(block: Block) -> tuple[np.ndarray, np.ndarray]:
        squares, places = block.weights ** 2, np.minimum(block.terms, first)
        dots = np.stack([block.sums((block.weights if p == 1 else squares) * values[places])
                         for p, values in zip(powers, shared.value, strict=True)], 1)
        return share(dots if block.dots is None else dots + np.array(block.dots), block.sums(squares))

    return docs, compare


def shared_sums(packed: Packed, model: Model, targets: int, powers: tuple[int, ...] = (1,)) -> DataFrame:
    """Weights (and their powers) of all terms, added up by the documents' shares in each target.

    Returns (term_id, s0, s1, ...), the targets of each power one after the other,
    and the rows SIZES and ERRORS.  Every task adds up its own documents first.
    """
    docs, compare = _compared(packed.docs, model)
    columns, first = targets * len(powers), model.figures.memory.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sums = np.zeros((2, targets)), np.zeros((columns, first + 1))
        for batch in batches:
            for block in _blocks(batch):
                shares, errors = compare(block)
                totals += shares.sum(0), errors @ shares
                rows, target = np.nonzero(shares)
                lengths = np.diff(block.bounds)[rows]
                terms, weights = block.terms, block.weights
                if len(rows) != len(shares):    # documents with a share in several targets
                    entry = np.arange(lengths.sum()) + np.repeat(block.bounds[rows] - np.cumsum(lengths) + lengths, lengths)
                    terms, weights = terms[entry], weights[entry]
                part, target = np.repeat(shares[rows, target], lengths), np.repeat(target, lengths)
                rare = np.flatnonzero(terms >= first)
                ids, places = np.unique(terms[rare], return_inverse=True)
                others = np.zeros((columns, len(ids)))
                # Rare terms share the last place of the sums of the first ones.
                places_in_sums = target * (first + 1) + np.minimum(terms, first)
                for i, power in enumerate(powers):
                    added, these = part * weights ** power, slice(i * targets, (i + 1) * targets)
                    np.add.at(sums[these].reshape(-1), places_in_sums, added)
                    np.add.at(others[these].reshape(-1), target[rare] * len(ids) + places, added[rare])
                if len(ids):
                    yield _record(ids, others)
        held = np.flatnonzero(sums[:, :first].any(0))
        for i in range(0, len(held), OUTPUT_ROWS):
            some = held[i:i + OUTPUT_ROWS]
            yield _record(some, sums[:, some])
        yield _record(np.array([SIZES, ERRORS]), np.stack([_padded(t, columns) for t in totals], 1))

    return (docs.drop("doc_id").mapInArrow(summed, _schema(columns))
            .groupBy("term_id").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(columns)]))


def labels(packed: Packed, model: Model, ids: list[int], keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, cluster_id, sq_dist, shares): the target with a document's largest share, and its error.

    Columns of the packed documents named in ``keep`` follow.
    """
    docs, compare = _compared(packed.docs, model)
    kind = packed.docs.schema["doc_id"].dataType.simpleString()
    names = np.array(ids, np.int32)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shares, errors = (np.concatenate(x) for x in zip(*map(compare, _blocks(batch)), strict=True))
                bounds = np.arange(0, shares.size + 1, shares.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names[shares.argmax(1)]), pa.array(errors),
                     pa.ListArray.from_arrays(bounds, pa.array(shares.ravel())), *(batch.column(c) for c in keep)],
                    ["doc_id", "cluster_id", "sq_dist", "shares", *keep])

    kept = "".join(f", {c} {packed.docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.mapInArrow(labelled, f"doc_id {kind}, cluster_id int, sq_dist double, shares array<double>{kept}")


def from_entries(entries: DataFrame, ids: list[int]) -> DataFrame:
    """Centroids (cluster_id, term_id, weight) as a table of sums, each of one document."""
    columns = [F.sum(F.when(F.col("cluster_id") == c, F.col("weight")).otherwise(0.0)).alias(f"s{i}") for i, c in enumerate(ids)]
    sizes = entries.sparkSession.createDataFrame([(SIZES, *[1.0] * len(ids))], _schema(len(ids)))
    return entries.groupBy("term_id").agg(*columns).unionByName(sizes)


def to_entries(packed: Packed, figures: Figures, ids: list[int]) -> DataFrame:
    """(cluster_id, term, weight) of all weights but zeros; a column of zeros has one row with a null term."""
    spark = packed.docs.sparkSession
    column, term = np.nonzero(figures.memory)
    rows = spark.createDataFrame(pa.table({
        "cluster_id": pa.array(np.array(ids, np.int32)[column]), "term_id": pa.array(term.astype(np.int32)),
        "weight": pa.array(figures.memory[column, term])}))
    if figures.table is not None:
        pairs = F.array(*[F.struct(F.lit(c).alias("cluster_id"), F.col(f"s{i}").alias("weight")) for i, c in enumerate(ids)])
        rows = rows.unionByName(figures.table.where("term_id >= 0").select("term_id", F.inline(pairs)).where("weight != 0")
                                .select("cluster_id", "term_id", "weight"))
    named = rows.join(packed.vocab, "term_id").select("cluster_id", "term", "weight")
    all_ids = spark.createDataFrame([(c,) for c in ids], "cluster_id int")
    empty = all_ids.join(rows.select("cluster_id").distinct(), "cluster_id", "left_anti")
    return named.unionByName(empty.select("cluster_id", F.lit(None).cast("string").alias("term"), F.lit(0.0).alias("weight")))
