"""Near-duplicate documents found by bottom-k sketches of one hash function.

Every document keeps the ``SKETCH`` smallest hashes of its word shingles.
Inverted lists of the kept hashes bring together documents that share some;
the bottom-k sketch of two documents' union estimates their Jaccard similarity;
pairs that pass are compared on their full shingle sets.

Equal sets are one class from the start, so exact copies make no pairs.  Each
class enters only the lists of its rarest hashes: two sets with a similarity of
0.8 share at least ``SHARED`` of the 24 kept hashes (but for one such pair in a
million), so they meet in a list even without the most common ones.

Sets that may be alike, directly or over others, form a neighbourhood.  A
neighbourhood's full sets meet once, and the links found there are reported as
a forest: n linked documents make n - 1 links, not all their pairs.  Long lists
and large neighbourhoods are cut into blocks that meet two by two in separate
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicluster.llm.graph import components
from lexicluster.llm.words import mix, pieces, shingle_sets
from lexicluster.session import materialize

SKETCH = 24
SHARED = 9
# Most members of a block, most shingles in it (on average), and rows handled by one call.
BLOCK, BLOCK_SHINGLES, CALL_ROWS = 2000, 1_000_000, 20_000
SHORT_LIST = 24
WORDS, SIMILARITY = 5, 80     # shingle length, and percent of the union that must be shared


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int64)))


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, digest_a, digest_b, sketch) of each row of ``docs`` (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                documents, hashes = shingle_sets(piece, n)
                rows = piece.last - piece.first
                bounds = np.searchsorted(documents, np.arange(rows + 1))
                rank = np.arange(len(hashes)) - bounds[documents]
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                sums[0, 1:] = np.cumsum(mix(hashes))
                sums[1, 1:] = np.cumsum(mix(hashes ^ np.uint64(0x5555555555555)))
                digests = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).view(np.int64)
                kept = np.minimum(np.diff(bounds), SKETCH)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(piece.first, rows), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(digests[0]), pa.array(digests[1]),
                     _lists(hashes[rank < SKETCH], np.append(0, np.cumsum(kept)))],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>")


def _full_sets(docs: DataFrame, n: int) -> DataFrame:
    """(id, shingles) of each row of ``docs`` (doc_id, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                documents, hashes = shingle_sets(piece, n)
                rows = piece.last - piece.first
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(piece.first, rows),
                     _lists(hashes, np.searchsorted(documents, np.arange(rows + 1)))], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "id long, shingles array<long>")


def union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of rows, from the bottom-k sketch of each union.

    Rows are sketches filled up to ``SKETCH`` with -1.
    """
    both = np.sort(np.concatenate([a, b], axis=1).astype(np.uint64), axis=1)
    used = both != np.uint64(2**64 - 1)
    shared = np.zeros_like(used)
    shared[:, 1:] = (both[:, 1:] == both[:, :-1]) & used[:, 1:]
    distinct = np.cumsum(used & ~shared, axis=1)
    inside = distinct <= SKETCH
    return (shared & inside).sum(1) / np.maximum((used & ~shared & inside).sum(1), 1)


def _padded(lists: pa.ListArray) -> np.ndarray:
    """Sketches as the rows of a table, filled up with -1."""
    table = np.full((len(lists), SKETCH), -1, np.int64)
    table[np.arange(SKETCH) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return table


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    joined = column.combine_chunks()
    return joined if isinstance(joined, pa.Array) else pa.concat_arrays(joined.chunks)


def shared_counts(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of n sets share; the sets are given as (row, value) entries."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    several = counts[codes] > 1
    rows, codes = rows[several], np.unique(codes[several], return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    total = np.zeros((n, n), np.float32)
    width = 2048
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [first, first + width]))
        incidence = np.zeros((n, width), np.float32)
        incidence[rows[part], codes[part] - first] = 1
        total += incidence @ incidence.T
    return total


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the graph whose links are the true cells of a symmetric table."""
    fresh = np.ones(len(linked), bool)
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for root in range(len(linked)):
        waiting = [root] if fresh[root] else []
        fresh[root] = False
        while waiting:
            node = waiting.pop()
            reached = np.flatnonzero(linked[node] & fresh)
            fresh[reached] = False
            left.append(np.full(len(reached), node))
            right.append(reached)
            waiting.extend(reached.tolist())
    return np.concatenate(left), np.concatenate(right)


def _likely(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the estimate of each pair leaves a similarity of 0.8 possible."""
    near = [union_estimate(sketches[a[i:i + 50_000]], sketches[b[i:i + 50_000]]) * SKETCH >= SHARED - 0.5
            for i in range(0, len(a), 50_000)]
    return np.concatenate(near) if near else np.empty(0, bool)


def _pairs_in_lists(table: pa.Table, similarity: int) -> pa.Table:
    """Pairs that may be alike, from many lists at once; a forest of them from each long list."""
    table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
    ids, sizes, cells = (table[c].to_numpy() for c in ("id", "n_shingles", "cell"))
    sketches = _padded(_one_array(table["sketch"]))
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1 if cells[0] > -2**63 else 0))
    lengths = np.diff(np.append(starts, len(ids)))
    pairs = []
    for n in np.unique(lengths[(lengths > 1) & (lengths <= SHORT_LIST)]):
        one, two = np.triu_indices(n, 1)
        these = starts[lengths == n][:, None]
        pairs.append(((these + one).ravel(), (these + two).ravel()))
    a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, int)]) for i in (0, 1))
    a, b = _alike_sizes(a, b, sizes, similarity)
    a, b = a[near := _likely(sketches, a, b)], b[near]
    found = [(a, b)]
    for start, n in zip(starts[lengths > SHORT_LIST], lengths[lengths > SHORT_LIST], strict=True):
        part = sketches[start:start + n]
        rows, places = np.nonzero(part >= 0)
        shared = shared_counts(rows, part[rows, places], n)
        small, large = (f(sizes[start:start + n, None], sizes[start:start + n]) for f in (np.minimum, np.maximum))
        a, b = np.nonzero(np.triu((shared >= np.minimum(SHARED, large * similarity / 100)) & (small * 100 >= large * similarity), 1))
        near = _likely(part, a, b)
        linked = np.zeros((n, n), bool)
        linked[a[near], b[near]] = linked[b[near], a[near]] = True
        a, b = forest(linked)
        found.append((a + start, b + start))
    a, b = (ids[np.concatenate([p[i] for p in found])] for i in (0, 1))
    different = a != b
    return pa.table({"a": np.minimum(a, b)[different], "b": np.maximum(a, b)[different]}).group_by(["a", "b"]).aggregate([])


def _alike_sizes(a, b, sizes, similarity):
    """The pairs whose sizes alone do not rule the similarity out."""
    able = np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * similarity
    return a[able], b[able]


def _links_in_block(table: pa.Table, similarity: int) -> pa.Table:
    """A forest of the links between the full sets of one block."""
    ids, sets = table["id"].to_numpy(), _one_array(table["shingles"])
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shared = shared_counts(np.repeat(np.arange(len(ids)), sizes), sets.flatten().to_numpy(), len(ids)).astype(np.int64)
    a, b = forest(shared * 100 >= (sizes[:, None] + sizes - shared) * similarity)
    return pa.table({"a": ids[a], "b": ids[b]})


def _in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Add ``cell``: members of a key meet in the cells of each two of its blocks."""
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (members.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other")))
            .drop("mine", "other"))


def near_duplicates(docs: DataFrame, n: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs`` (doc_id, text).

    Documents are linked when their sets of n-word shingles share ``similarity``
    percent (80 or more) of the union; ``component_id`` is the smallest doc_id
    that links lead to, and that document is the one kept.  A document without
    words is linked with nothing.  Rows with the same doc_id count as one
    document.  A row without doc_id stays alone, with a null component, and is kept.
    """
    docs = docs.select("doc_id", "text")
    profile = materialize(sketches(docs, n), "sketches")
    classes = materialize(
        profile.where("n_shingles > 0 and doc_id is not null").groupBy("digest_a", "digest_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "classes")

    entries = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("holders"))
    rarity = F.row_number().over(Window.partitionBy("id").orderBy("holders", "value"))
    must_share = F.when(F.col("n_shingles") * 100 <= SKETCH * similarity,
                        F.ceil(F.col("n_shingles") * similarity / 100)).otherwise(F.lit(SHARED))
    lists = (entries.join(common, "value").withColumn("rarity", rarity)
             .where((F.col("holders") > 1)
                    & (F.col("rarity") <= F.least("n_shingles", F.lit(SKETCH)) - must_share + 1))
             .select("value", "id", "holders"))
    lists = materialize(_in_blocks(lists, "value", F.ceil(F.col("holders") / BLOCK).cast("int")), "lists")
    calls = lists.count() // CALL_ROWS + 1
    likely = materialize(
        lists.select("cell", "id").join(classes.select("id", "n_shingles", "sketch"), "id")
        .withColumn("call", F.pmod("cell", F.lit(calls))).groupBy("call")
        .applyInArrow(lambda table: _pairs_in_lists(table, similarity), "a long, b long"), "pairs")

    near = components(likely).select("id", F.col("component").alias("near"))
    near = near.unionAll(near.select(F.col("near").alias("id"), "near")).distinct()
    extent = (near.join(classes, "id").groupBy("near")
              .agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
                   .cast("int").alias("blocks")))
    near = near.join(extent, "near")
    sets = _full_sets(docs.join(near.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), n)
    links = (_in_blocks(near.join(sets.dropDuplicates(["id"]), "id"), "near", F.col("blocks"))
             .groupBy("cell").applyInArrow(lambda table: _links_in_block(table, similarity), "a long, b long"))
    groups = components(links)

    labels = (classes.join(groups, "id", "left")
              .select("digest_a", "digest_b", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (profile.drop("sketch").join(labels, ["digest_a", "digest_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
