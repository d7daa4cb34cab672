"""Sparse k-means as DataFrame joins and aggregations.

Documents are long-form features (doc_id, term, weight); centroids are
(cluster_id, term, weight) with absent terms weighing 0, and a centroid whose
mean is all zero is one row with a null term and weight 0.

Distances avoid pairing every document with every centroid row.  The
centroid table is regrouped by term into a map of at most k weights per term
and joined to the features on term; one aggregation per document then sums,
for each of the k cluster ids, the dot product (or the L1 correction) over
the shared terms, and the squared norms give the rest:

    |x - c|^2 = |x|^2 + |c|^2 - 2 x.c          (clamped at 0)
    |x - c|_1 = |x|_1 + |c|_1 + sum_shared(|x - c| - |x| - |c|)

When the regrouped centroid table is small (its row count is checked) it is
broadcast, the features never move, and the per-document aggregation runs on
the doc_id partitioning of the features without a shuffle.  Otherwise the
join shuffles on term and adaptive execution splits hot terms.

The Lloyd loop works on packed documents instead (see ``packed``): each round is
one pass over them, and a lost executor costs at most one round.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.functions.text import seed_order_key
from lexicluster.operators.packed import (MAX_BROADCAST_TERMS, MAX_MODEL_BYTES, Figures, Model, Packed, from_entries,
                                          gather, labels, pack, sent_terms, shared_sums, to_entries)
from lexicluster.session import materialize

# Seed of the hash order that picks the starting documents.
DEFAULT_SEED = 20181031

# Distances are compared after rounding to this many decimal places; among
# equal rounded distances the lowest cluster id wins.
TIE_DECIMALS = 6

CENTROID_SCHEMA = "cluster_id int, term string, weight double"

# Layout of the per-round state the loop writes; part of every restart key,
# so state written in another layout is never resumed.
STATE_FORMAT = "packed-sums-2"

METRICS = ("sqeuclidean", "euclidean", "manhattan")


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


# --------------------------------------------------------------------------
# Seeds


def seed_doc_ids(doc_ids: DataFrame, k: int, seed: int = DEFAULT_SEED) -> list[int]:
    """The first k documents in seeded MD5 order, ties by doc_id.

    The order depends only on the ids, never on partitioning.  The top k are
    found per partition and merged (no global sort).  k < 1 or k > N raises.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    rows = (doc_ids.select("doc_id")
            .orderBy(seed_order_key(seed, F.col("doc_id")), "doc_id")
            .limit(k).collect())
    if len(rows) < k:
        raise ValueError(f"k={k} exceeds the number of documents ({len(rows)})")
    return [r.doc_id for r in rows]


def centroids_from_docs(features: DataFrame, chosen: list[int]) -> DataFrame:
    """Centroid i is a copy of document chosen[i]: (cluster_id, doc_id, term, weight)."""
    spark = _spark(features)
    id_type = features.schema["doc_id"].dataType.simpleString()
    picks = spark.createDataFrame(list(enumerate(chosen)), f"cluster_id int, doc_id {id_type}")
    rows = (features.where(F.col("doc_id").isin(chosen) & (F.col("weight") != 0))
            .join(F.broadcast(picks), "doc_id")
            .select("cluster_id", "doc_id", "term", "weight"))
    empty = (picks.join(rows.select("doc_id").distinct(), "doc_id", "left_anti")
             .select("cluster_id", "doc_id", F.lit(None).cast("string").alias("term"),
                     F.lit(0.0).alias("weight")))
    return rows.unionByName(empty)


def seed_centroids(features: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """k seeds by seeded hash order, copied from the features."""
    doc_ids = features.select("doc_id").distinct()
    return centroids_from_docs(features, seed_doc_ids(doc_ids, k, seed))


# --------------------------------------------------------------------------
# Distances and assignment


@dataclasses.dataclass(frozen=True)
class CentroidSummary:
    """Per-cluster norms, collected to the driver: k rows at most."""

    ids: list[int]
    sq_norms: dict[int, float]
    l1_norms: dict[int, float]
    n_rows: int


def summarize_centroids(centroids: DataFrame) -> CentroidSummary:
    rows = (centroids.groupBy("cluster_id")
            .agg(F.sum(F.col("weight") * F.col("weight")).alias("sq"),
                 F.sum(F.abs("weight")).alias("l1"),
                 F.count("term").alias("terms"))
            .collect())
    rows = sorted(rows, key=lambda r: r.cluster_id)
    return CentroidSummary(
        ids=[r.cluster_id for r in rows],
        sq_norms={r.cluster_id: float(r.sq or 0.0) for r in rows},
        l1_norms={r.cluster_id: float(r.l1 or 0.0) for r in rows},
        n_rows=sum(r.terms for r in rows))


def _by_term(centroids: DataFrame, summary: CentroidSummary,
             max_broadcast_terms: int) -> DataFrame:
    by_term = (centroids.where(F.col("term").isNotNull())
               .groupBy("term")
               .agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "weight")))
                    .alias("cw")))
    # Distinct terms <= centroid rows; broadcast only below the bound.
    return F.broadcast(by_term) if summary.n_rows <= max_broadcast_terms else by_term


def _cluster_distances(features: DataFrame, centroids: DataFrame, metric: str,
                       summary: CentroidSummary | None = None,
                       max_broadcast_terms: int = MAX_BROADCAST_TERMS):
    """(doc_id, d_<id> ...) with one distance column per cluster id."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    summary = summary or summarize_centroids(centroids)
    if not summary.ids:
        raise ValueError("no centroids")
    joined = features.join(_by_term(centroids, summary, max_broadcast_terms), "term", "left")
    w = F.col("weight")
    aggs = [F.sum(w * w).alias("x2"), F.sum(F.abs(w)).alias("x1")]
    for c in summary.ids:
        cw = F.coalesce(F.try_element_at(F.col("cw"), F.lit(c)), F.lit(0.0))
        if metric == "manhattan":
            aggs.append(F.sum(F.abs(w - cw) - F.abs(w) - F.abs(cw)).alias(f"s{c}"))
        else:
            aggs.append(F.sum(w * cw).alias(f"s{c}"))
    per_doc = joined.groupBy("doc_id").agg(*aggs)
    dist = {}
    for c in summary.ids:
        if metric == "manhattan":
            d = F.col("x1") + F.lit(summary.l1_norms[c]) + F.col(f"s{c}")
        else:
            d = F.col("x2") + F.lit(summary.sq_norms[c]) - F.lit(2.0) * F.col(f"s{c}")
        d = F.greatest(d, F.lit(0.0))
        dist[c] = F.sqrt(d) if metric == "euclidean" else d
    return per_doc, dist


def distances(features: DataFrame, centroids: DataFrame, metric: str = "sqeuclidean",
              max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Distance from every document to every centroid: (doc_id, cluster_id, dist)."""
    per_doc, dist = _cluster_distances(features, centroids, metric,
                                       max_broadcast_terms=max_broadcast_terms)
    pairs = F.array(*[F.struct(F.lit(c).alias("cluster_id"), d.alias("dist"))
                      for c, d in dist.items()])
    return per_doc.select("doc_id", F.inline(pairs))


def labelled_distances(features: DataFrame, labels: DataFrame, centroids: DataFrame,
                       max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """(doc_id, cluster_id, sq_dist): squared distance to the centroid each document is labelled with."""
    per_doc, dist = _cluster_distances(features, centroids, "sqeuclidean",
                                       max_broadcast_terms=max_broadcast_terms)
    own = F.coalesce(*[F.when(F.col("cluster_id") == c, d) for c, d in dist.items()])
    return (per_doc.join(labels.select("doc_id", "cluster_id"), "doc_id")
            .select("doc_id", "cluster_id", own.alias("sq_dist")))


def assign(features: DataFrame, centroids: DataFrame, metric: str = "sqeuclidean",
           summary: CentroidSummary | None = None, dist_col: str | None = None,
           max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Nearest centroid of every document: (doc_id, cluster_id, <dist_col>).

    Distances are compared rounded to 6 decimals, ties to the lowest id; the
    returned distance is unrounded.  There is no sentinel for far documents.
    """
    per_doc, dist = _cluster_distances(features, centroids, metric, summary,
                                       max_broadcast_terms)
    dist_col = dist_col or {"manhattan": "l1_dist", "euclidean": "dist"}.get(metric, "sq_dist")
    candidates = F.array(*[
        F.struct(F.round(d, TIE_DECIMALS).alias("r"), F.lit(c).alias("cluster_id"),
                 d.alias("d"))
        for c, d in dist.items()])
    best = F.array_min(candidates)
    return per_doc.select("doc_id", best["cluster_id"].cast("int").alias("cluster_id"),
                          best["d"].alias(dist_col))


# --------------------------------------------------------------------------
# Update


def update_centroids(features: DataFrame, assigned: DataFrame) -> DataFrame:
    """Mean vector of each cluster's members, absent terms counting 0.

    sum(weight) per (cluster_id, term) divided by the cluster size, not the
    mean over the members holding the term.  Partial aggregation runs before
    the shuffle on (cluster_id, term), so a hot cluster or term reaches the
    reducers as one row per map task.  Clusters without members vanish; the
    others keep their ids.
    """
    members = features.join(assigned.select("doc_id", "cluster_id"), "doc_id")
    # k rows at most: bounded by the parameter, safe to broadcast.
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").alias("size"))
    sums = members.groupBy("cluster_id", "term").agg(F.sum("weight").alias("total"))
    nonzero = (sums.join(F.broadcast(sizes), "cluster_id")
               .select("cluster_id", "term", (F.col("total") / F.col("size")).alias("weight"))
               .where(F.col("weight") != 0))
    zero = (sizes.join(nonzero.select("cluster_id").distinct(), "cluster_id", "left_anti")
            .select("cluster_id", F.lit(None).cast("string").alias("term"),
                    F.lit(0.0).alias("weight")))
    return nonzero.unionByName(zero)


def lloyd_step(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """One round: assign to the nearest centroid, then move centroids to the means."""
    return update_centroids(features, assign(features, centroids))


# --------------------------------------------------------------------------
# The loop
#
# Inside the loop documents are packed (one row each, terms as integers) and a
# round is one pass over them: the nearest centroid of every document, and the
# sums of the terms of each centroid's documents.  A round's table of sums holds
# all there is to know of the next centroids; it is what a restart begins from.


@dataclasses.dataclass
class RoundStats:
    """Squared error and clusters in play after ``round`` updates."""

    round: int
    n_clusters: int
    wsse: float


@dataclasses.dataclass
class KMeansResult:
    centroids: DataFrame   # final centroids (cluster_id, term, weight)
    assigned: DataFrame    # final assignment (doc_id, cluster_id, sq_dist)
    trace: list[RoundStats]
    rounds_run: int        # updates actually computed (a fixed point stops early)


def share_nearest(sq_norms: np.ndarray, dots: np.ndarray, squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document goes whole to its nearest centroid, ties to the first."""
    distances = np.maximum(squared[:, None] + sq_norms - 2 * dots, 0)
    best = np.round(distances, TIE_DECIMALS).argmin(1)
    return np.eye(len(sq_norms))[best], distances[np.arange(len(best)), best]


def share_nearest_of_each(run_of: np.ndarray, sq_norms: np.ndarray, dots: np.ndarray,
                          squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document goes whole to its nearest centroid of every run; errors are left at 0."""
    shares = [share_nearest(sq_norms[run_of == run], dots[:, run_of == run], squared)[0] for run in np.unique(run_of)]
    return np.concatenate(shares, 1), np.zeros(len(dots))


def means_of(live: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and their squared norms, from the sums of those columns that have documents."""
    means = sums[live] / sizes[live, None]
    return means, (means * means).sum(1)


@dataclasses.dataclass
class _Round:
    """Centroids in play: their ids, sizes, weights and squared norms, and the squared error that led to them."""

    ids: list[int]
    sizes: np.ndarray
    figures: Figures
    sq_norms: np.ndarray
    wsse: float

    def model(self) -> Model:
        return Model(self.figures, (1,) * len(self.ids), partial(share_nearest, self.sq_norms))


def next_round(sums: DataFrame, ids: list[int], n_terms: int, max_bytes: int) -> _Round:
    """The centroids of a table of sums; those without documents are dropped."""
    figures, sizes, errors = gather(sums, len(ids), n_terms, max_bytes)
    live = np.flatnonzero(sizes > 0)
    if not len(live):
        raise RuntimeError("a round of k-means holds no cluster sizes")
    means, sq_norms = figures.transform(partial(means_of, live, sizes), len(live))
    return _Round([ids[i] for i in live], sizes[live], means, sq_norms, float(errors.sum()))


def _round_path(state_path: str, r: int) -> str:
    return os.path.join(state_path, f"round={r:05d}")


def _saved(sums: DataFrame, ids: list[int], state_path: str | None, r: int) -> DataFrame:
    """Write a round's sums, columns named by cluster id, where a restart will look for them."""
    if state_path is None:
        return sums
    path = _round_path(state_path, r)
    named = sums.toDF("term_id", *[f"s{c}" for c in ids])
    named.write.mode("overwrite").parquet(path)
    return _spark(sums).read.schema(named.schema).parquet(path)


def _last_saved_round(spark: SparkSession, state_path: str):
    """(round, table of sums, cluster ids) of the last fully written round, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("round=") and fs.exists(marker):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        return None
    r = max(done)
    table = spark.read.parquet(_round_path(state_path, r))
    if table.columns[0] != "term_id":
        raise ValueError(f"{state_path} holds rounds of another layout; use a new state path")
    return r, table, [int(name[1:]) for name in table.columns[1:]]


# Two centroid weights are the same when they differ by at most this much,
# relative to the larger of 1 and the earlier weight.
SAME_WEIGHT = 1e-12


def _same_centroids(new: _Round, old: _Round) -> bool:
    """Whether two rounds hold the same centroids, up to the order of sums."""
    if new.ids != old.ids or (new.sizes != old.sizes).any():
        return False
    a, b = new.figures.memory, old.figures.memory
    same = bool((np.abs(a - b) <= SAME_WEIGHT * np.maximum(1.0, np.abs(b))).all())
    if not same or new.figures.table is None:
        return same
    columns = range(len(new.ids))
    before = old.figures.table.toDF("term_id", *[f"o{i}" for i in columns])
    differs = F.lit(False)
    for i in columns:
        a, b = (F.coalesce(F.col(f"{side}{i}"), F.lit(0.0)) for side in "so")
        differs = differs | (F.abs(a - b) > F.lit(SAME_WEIGHT) * F.greatest(F.lit(1.0), F.abs(b)))
    return new.figures.table.join(before, "term_id", "full_outer").where(F.col("term_id") >= 0).where(differs).isEmpty()


def assignment_stats(assigned: DataFrame) -> tuple[int, float]:
    row = assigned.agg(F.countDistinct("cluster_id").alias("n"),
                       F.sum("sq_dist").alias("wsse")).first()
    return int(row.n), float(row.wsse or 0.0)


def _start(packed: Packed, k: int | None, seed: int, init: DataFrame | None) -> tuple[DataFrame, list[int]]:
    """The starting centroids as a table of sums, and their ids."""
    if init is not None:
        ids = sorted(row.cluster_id for row in init.select("cluster_id").distinct().collect())
        return from_entries(init.join(packed.vocab, "term").select("cluster_id", "term_id", "weight"), ids), ids
    return _copies(packed, seed_doc_ids(packed.docs, k, seed))


def _copies(packed: Packed, chosen: list) -> tuple[DataFrame, list[int]]:
    """Centroid i as a copy of document chosen[i]."""
    ids = list(range(len(chosen)))
    kind = packed.docs.schema["doc_id"].dataType.simpleString()
    picks = _spark(packed.docs).createDataFrame(list(enumerate(chosen)), f"cluster_id int, doc_id {kind}")
    entries = packed.docs.join(F.broadcast(picks), "doc_id").select("cluster_id", F.inline(F.arrays_zip("terms", "weights")))
    return from_entries(entries.toDF("cluster_id", "term_id", "weight"), ids), ids


def kmeans(features: DataFrame | Packed, k: int | None = None, iterations: int = 20,
           seed: int = DEFAULT_SEED, init: DataFrame | None = None,
           state_path: str | None = None, stop_at_fixed_point: bool = True,
           trace: bool = False, stop_after: int | None = None,
           max_model_bytes: int = MAX_MODEL_BYTES) -> KMeansResult:
    """Fixed-iteration Lloyd k-means on long-form features, or on packed ones (with the terms of ``init``).

    Exactly ``iterations`` updates (assign, then mean), then one final
    assignment to the last centroids.  There is no tolerance test: the loop
    only stops early at a fixed point, where an update reproduces the
    centroids it started from (to within 1e-12 relative, i.e. up to the
    order of floating-point sums); since an assignment depends only on the
    centroids, every later round would reproduce them again.

    ``init`` gives starting centroids (cluster_id, term, weight) instead of
    seeding k documents.  With ``state_path`` the centroids and the round
    number are saved after every round, and a later call with the same path
    resumes after the last saved round.  ``stop_after`` ends the call after
    that many rounds (the state stays resumable).  With ``trace`` the result
    lists, for every round r, the squared error of assigning the documents
    to the centroids after r updates.  Of centroids with
    many terms, only the figures of the most frequent ones are collected, as many
    as ``max_model_bytes`` allow (see ``packed``).
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    packed = features if isinstance(features, Packed) else pack(features, init)
    try:
        return lloyd(packed, partial(_start, packed, k, seed, init), iterations, state_path, stop_at_fixed_point, trace,
                     stop_after, max_model_bytes)
    finally:
        if packed is not features:
            packed.docs.unpersist()


def nearest(packed: Packed, centroids: DataFrame, keep: tuple[str, ...] = (), max_bytes: int = MAX_MODEL_BYTES) -> DataFrame:
    """What ``assign`` gives for squared distances, in one pass over packed documents (with the terms of the centroids).

    Columns of the packed documents named in ``keep`` follow.
    """
    sums, ids = _start(packed, None, DEFAULT_SEED, centroids)
    return labels(packed, next_round(sums, ids, packed.n_terms, max_bytes).model(), ids, keep).drop("shares")


def kmeans_side_by_side(packed: Packed, runs: list[tuple[int, int]], iterations: int = 20,
                        max_bytes: int = MAX_MODEL_BYTES) -> list[DataFrame]:
    """The assignments of several runs (k, seed) of ``kmeans``, whose rounds share their passes over the documents.

    Runs whose centroids take more than ``max_bytes`` together go one after the other.
    """
    if sum(k for k, _ in runs) * packed.n_terms * 8 > max_bytes or sent_terms(packed.n_terms, max_bytes) < packed.n_terms:
        return [kmeans(packed, k, iterations, seed, max_model_bytes=max_bytes).assigned for k, seed in runs]
    chosen = [doc_id for k, seed in runs for doc_id in seed_doc_ids(packed.docs, k, seed)]
    rnd = next_round(*_copies(packed, chosen), packed.n_terms, max_bytes)
    run_of = np.repeat(np.arange(len(runs)), [k for k, _ in runs])
    for _ in range(iterations):
        share = partial(share_nearest_of_each, run_of[rnd.ids], rnd.sq_norms)
        sums = shared_sums(packed, Model(rnd.figures, (1,) * len(rnd.ids), share), len(rnd.ids))
        before, rnd = rnd, next_round(sums, rnd.ids, packed.n_terms, max_bytes)
        if _same_centroids(rnd, before):
            break
    assigned = []
    for run in range(len(runs)):
        own = np.flatnonzero(run_of[rnd.ids] == run)
        figures = Figures(len(own), rnd.figures.memory[own], None)
        first = int(np.argmax(run_of == run))
        model = Model(figures, (1,) * len(own), partial(share_nearest, rnd.sq_norms[own]))
        assigned.append(materialize(labels(packed, model, [rnd.ids[i] - first for i in own]).drop("shares"), "assigned"))
    return assigned


def lloyd(packed: Packed, start: Callable[[], tuple[DataFrame, list[int]]], iterations: int, state_path: str | None = None,
          stop_at_fixed_point: bool = True, trace: bool = False, stop_after: int | None = None,
          max_bytes: int = MAX_MODEL_BYTES) -> KMeansResult:
    """The loop of ``kmeans`` on packed documents; ``start`` gives the first table of sums and its cluster ids."""
    saved = None if state_path is None else _last_saved_round(_spark(packed.docs), state_path)
    if saved is None:
        start_round = 0
        sums, ids = start()
        sums = _saved(sums, ids, state_path, 0)
    else:
        start_round, sums, ids = saved
    rnd = next_round(sums.toDF("term_id", *[f"s{i}" for i in range(len(ids))]), ids, packed.n_terms, max_bytes)

    history: list[RoundStats] = []
    r, fixed = start_round, False
    while r < iterations and not fixed:
        if stop_after is not None and r - start_round >= stop_after:
            break
        sums = _saved(shared_sums(packed, rnd.model(), len(rnd.ids)), rnd.ids, state_path, r + 1)
        nxt = next_round(sums.toDF("term_id", *[f"s{i}" for i in range(len(rnd.ids))]), rnd.ids, packed.n_terms, max_bytes)
        history.append(RoundStats(r, len(rnd.ids), nxt.wsse))
        # At a fixed point every remaining round would reproduce this one.
        fixed = stop_at_fixed_point and _same_centroids(nxt, rnd)
        rnd, r = nxt, r + 1
    fixed = fixed and r < iterations
    if fixed:
        _saved(sums, rnd.ids, state_path, iterations)

    final = materialize(labels(packed, rnd.model(), rnd.ids).drop("shares"), "assigned")
    centroids = materialize(to_entries(packed, rnd.figures, rnd.ids), "centroids")
    if trace:
        _, wsse = assignment_stats(final)
        last = iterations if fixed else r
        history += [RoundStats(later, len(rnd.ids), wsse) for later in range(r, last + 1)]
    return KMeansResult(centroids=centroids, assigned=final,
                        trace=history if trace else [], rounds_run=r - start_round)
