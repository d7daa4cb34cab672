"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots.  Vectors that are
close see the pivots in nearly the same order, so the footrule distance of two
orders (the sum of differences in rank) stands in for their true distance.  The
index posts every vector, with the pivot's rank, in the inverted files of its
``PREFIX`` nearest pivots.  A query adds up the footrule distance from the files
of its own pivots, and the nearest share is ranked again by exact cosine.

The index is cut into blocks of vectors, each with its own inverted files, and
queries are taken in blocks as well; each pair of blocks is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicluster.session import materialize

PIVOTS, PREFIX = 256, 64
# Part of each index block that is ranked by exact cosine, and the fewest vectors.
SHARE, LEAST = 0.15, 400
INDEX_BLOCK, QUERY_BLOCK = 4096, 512


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that have a direction.

    Leaves out null ids and vectors, and vectors that are zero or hold null or
    non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    near = (vectors / np.sqrt((vectors * vectors).sum(1))[:, None]) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :PREFIX].astype(np.int16)


def _pack(part: pa.RecordBatch | pa.Table, pivots: np.ndarray) -> list[pa.Array]:
    """One row of three byte strings: ids, vectors and the nearest pivots of each."""
    column = part["embedding"]
    x = _matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return [pa.array([a.tobytes()], pa.binary())
            for a in (part["vec_id"].to_numpy().astype(np.int64), x, nearest_pivots(x, pivots))]


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every vector with its nearest pivots, packed in rows of up to ``INDEX_BLOCK`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), INDEX_BLOCK):
                yield pa.RecordBatch.from_arrays(_pack(batch.slice(first, INDEX_BLOCK), pivots),
                                                 ["ids", "vectors", "pivots"])

    return materialize(vectors.mapInArrow(pack, "ids binary, vectors binary, pivots binary"), "vector-index")


def _search_block(ids, vectors, seen, query_ids, queries, query_seen, k: int):
    """The k nearest vectors of one index block for each query, as (query, vec_id, score)."""
    n, m = seen.shape
    order = np.argsort(seen, axis=None, kind="stable")
    posted, ranks = (order // m), (order % m).astype(np.float32)
    files = np.searchsorted(seen.ravel()[order], np.arange(PIVOTS + 1))
    lengths = np.sqrt((vectors * vectors).sum(1))
    query_lengths = np.sqrt((queries * queries).sum(1))
    keep = min(n, max(LEAST, int(np.ceil(SHARE * n))))
    for q, query in enumerate(queries):
        # Against a distance at which no pivot is shared, each shared one saves this much.
        saved = np.zeros(n, np.float32)
        for rank, pivot in enumerate(query_seen[q].tolist()):
            part = slice(files[pivot], files[pivot + 1])
            saved[posted[part]] += 2 * (m - np.maximum(ranks[part], rank))
        near = np.flatnonzero(saved >= np.partition(saved, n - keep)[n - keep])
        near = near[ids[near] != query_ids[q]]
        score = (vectors[near] * query).sum(1) / (lengths[near] * query_lengths[q])
        best = np.lexsort((ids[near], -score))[:k]
        yield np.full(len(best), query_ids[q]), ids[near][best], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``; a row is no neighbour of the
    query with its own vec_id.  Ties go to the smaller vec_id.  Vectors without
    a direction, or not as long as most distinct ones, take no part on either side.
    """
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    # Pivots come from distinct vectors, so that copies of one do not fill the sample.
    hashed = vectors.select(F.xxhash64("embedding").alias("hash"), "embedding")
    lowest = hashed.select("hash").distinct().orderBy("hash").limit(4 * PIVOTS)
    sample = hashed.join(F.broadcast(lowest), "hash").dropDuplicates(["hash"]).orderBy("hash").collect()
    sizes = [len(row.embedding) for row in sample]
    size = max(set(sizes), key=sizes.count, default=0)
    pivots = np.unique(np.array([r.embedding for r in sample if len(r.embedding) == size] or np.zeros((0, 1))), axis=0)
    pivots = np.random.default_rng(0).permutation(pivots)[:PIVOTS]
    pivots /= np.sqrt((pivots * pivots).sum(1))[:, None]
    right_size = F.size("embedding") == size

    index = build_index(vectors.where(right_size), pivots)
    queries = queries.where(right_size)
    blocks = queries.count() // QUERY_BLOCK + 1

    def pack_queries(table: pa.Table) -> pa.Table:
        return pa.table([table["block"][:1], *_pack(table, pivots)], names=["block", "query_ids", "queries", "query_pivots"])

    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .groupBy("block").applyInArrow(pack_queries,
                                            "block int, query_ids binary, queries binary, query_pivots binary"))
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, query_ids = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("ids", "query_ids"))
                x, q = (np.frombuffer(batch[c][row].as_py()).reshape(-1, size) for c in ("vectors", "queries"))
                seen, query_seen = (np.frombuffer(batch[c][row].as_py(), np.int16).reshape(n, -1)
                                    for c, n in (("pivots", len(ids)), ("query_pivots", len(query_ids))))
                found = zip(*_search_block(ids, x, seen, query_ids, q, query_seen, k), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in found],
                                                 ["query_id", "vec_id", "score"])

    found = work.drop("block").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
