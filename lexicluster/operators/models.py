"""Clustering models on sparse features: a k-means|| start, bisecting k-means, a Gaussian mixture.

All of them work in passes over packed documents (see ``packed``), so the Spark
driver never needs to hold a model that is as wide as the vocabulary, and nothing
is done document by document in Python.  Random choices come from seeded hashes of the document
ids: the same documents give the same model, however they are partitioned.
"""

from __future__ import annotations

import dataclasses
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicluster.operators import kmeans as km
from lexicluster.operators.kmeans import TIE_DECIMALS
from lexicluster.operators.packed import (MAX_MODEL_BYTES, Figures, Model, Packed, from_entries, gather, labels, sent_terms,
                                          shared_sums, side_by_side)
from lexicluster.session import materialize

OVERSAMPLING, START_ROUNDS = 2, 2    # a start samples 2k documents in each of two rounds
CANDIDATE_ROUNDS = 30
# A component's variances lean on those of all documents as if so many documents more had them.
PRIOR_DOCUMENTS = 10.0
LEAST_VARIANCE = 1e-6


def _uniform(*parts: Column | str | int) -> Column:
    """A number from 0 (exclusive) to 1 for each row, from a hash of ``parts``."""
    hashed = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return (F.shiftrightunsigned(hashed, 11) + 1) / F.lit(2.0 ** 53)


def _documents(packed: Packed, chosen: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms and weights of a few documents, in the order of their ids."""
    rows = packed.docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").orderBy("doc_id").toArrow()
    return [(np.array(terms.as_py(), np.int64), np.array(weights.as_py(), float))
            for terms, weights in zip(rows["terms"], rows["weights"], strict=True)]


def _entries(packed: Packed, documents: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(cluster_id, term_id, weight) of documents numbered from 0."""
    lengths = [len(terms) for terms, _ in documents]
    return packed.docs.sparkSession.createDataFrame(pa.table({
        "cluster_id": pa.array(np.repeat(np.arange(len(documents), dtype=np.int32), lengths)),
        "term_id": pa.array(np.concatenate([t for t, _ in documents] + [np.empty(0, int)]).astype(np.int32)),
        "weight": pa.array(np.concatenate([w for _, w in documents] + [np.empty(0)]))}))


def _centred_on(packed: Packed, documents: list[tuple[np.ndarray, np.ndarray]], max_bytes: int) -> Model:
    """A model that finds the nearest of a few documents."""
    n = len(documents)
    if sent_terms(packed.n_terms, max_bytes) < packed.n_terms:
        figures, _, _ = gather(from_entries(_entries(packed, documents), list(range(n))), n, packed.n_terms, max_bytes)
    else:
        figures = Figures(n, np.zeros((n, packed.n_terms)), None)
        for row, (terms, weights) in zip(figures.memory, documents, strict=True):
            row[terms] = weights
    return Model(figures, (1,) * n, partial(km.share_nearest, np.array([(w * w).sum() for _, w in documents])))


# --------------------------------------------------------------------------
# k-means with a k-means|| start


def _gram(documents: list[tuple[np.ndarray, np.ndarray]], at_once: int = 1 << 12) -> np.ndarray:
    """Dot products of all pairs of a few sparse documents, some of their terms at a time."""
    owner = np.repeat(np.arange(len(documents)), [len(t) for t, _ in documents])
    terms, place = np.unique(np.concatenate([t for t, _ in documents]), return_inverse=True)
    weights = np.concatenate([w for _, w in documents])
    gram = np.zeros((len(documents), len(documents)))
    for first in range(0, len(terms), at_once):
        some = (place >= first) & (place < first + at_once)
        dense = np.zeros((len(documents), at_once))
        dense[owner[some], place[some] - first] = weights[some]
        gram += dense @ dense.T
    return gram


def cluster_candidates(gram: np.ndarray, counts: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Weighted k-means of a few documents, known by their dot products only: each cluster's share of each."""
    rng, norms = np.random.default_rng(seed), np.diag(gram)
    chosen = [int(rng.choice(len(counts), p=counts / counts.sum()))]
    nearest = norms + norms[chosen[0]] - 2 * gram[chosen[0]]
    while len(chosen) < k and (odds := counts * np.where(nearest > 1e-9 * (1 + norms), nearest, 0)).sum() > 0:
        chosen.append(int(rng.choice(len(counts), p=odds / odds.sum())))
        nearest = np.minimum(nearest, norms + norms[chosen[-1]] - 2 * gram[chosen[-1]])
    shares = np.eye(len(counts))[chosen]
    for _ in range(CANDIDATE_ROUNDS):
        dots = shares @ gram
        label = ((dots * shares).sum(1)[:, None] - 2 * dots).argmin(0)
        members = (label == np.arange(len(shares))[:, None]) * counts
        moved = np.where(members.sum(1, keepdims=True) > 0, members / np.maximum(members.sum(1, keepdims=True), 1e-300), shares)
        if np.allclose(moved, shares):
            break
        shares = moved
    return shares


def parallel_start(packed: Packed, k: int, seed: int, max_bytes: int = MAX_MODEL_BYTES) -> tuple[DataFrame, list[int]]:
    """Starting centroids as k-means|| finds them, as a table of sums, and their ids.

    Beginning with one document, each round samples about ``OVERSAMPLING * k``
    documents, likelier the farther they are from those chosen before.  The
    candidates, weighed by how many documents are nearest to each, are then
    clustered themselves.  Fewer different documents than k give fewer centroids.
    """
    candidates = _documents(packed, packed.docs.select("doc_id").orderBy(_uniform(seed, "doc_id"), "doc_id").limit(1))
    for step in range(START_ROUNDS + 1):
        near = materialize(labels(packed, _centred_on(packed, candidates, max_bytes), list(range(len(candidates)))).drop("shares"),
                           "candidate-distances")
        if step == START_ROUNDS:
            break
        cost = near.agg(F.sum("sq_dist")).first()[0] or 0.0
        if cost <= 0:
            break
        odds = F.col("sq_dist") * F.lit(OVERSAMPLING * k / cost)
        candidates += _documents(packed, near.where(_uniform(seed, step, "doc_id") < odds))
    counts = np.zeros(len(candidates))
    for row in near.groupBy("cluster_id").count().collect():
        counts[row.cluster_id] = row["count"]
    shares = cluster_candidates(_gram(candidates), counts, k, seed)
    parts = _entries(packed, candidates)
    pairs = [(int(c), int(i), float(shares[c, i])) for c, i in zip(*np.nonzero(shares), strict=True)]
    mixed = parts.withColumnRenamed("cluster_id", "candidate").join(
        F.broadcast(packed.docs.sparkSession.createDataFrame(pairs, "cluster_id int, candidate int, share double")), "candidate")
    ids = list(range(len(shares)))
    return from_entries(mixed.select("cluster_id", "term_id", (F.col("weight") * F.col("share")).alias("weight")), ids), ids


def fit_kmeans(packed: Packed, k: int, iterations: int = 20, seed: int = 42, max_bytes: int = MAX_MODEL_BYTES) -> km.KMeansResult:
    """k-means of at most ``iterations`` rounds from a k-means|| start."""
    return km.lloyd(packed, partial(parallel_start, packed, k, seed, max_bytes), iterations, max_bytes=max_bytes)


# --------------------------------------------------------------------------
# Bisecting k-means


@dataclasses.dataclass
class Tree:
    """Splits of bisecting k-means: node 0 holds all documents, children come after their parents."""

    parents: list[int]
    centers: Figures        # a column per node
    sq_norms: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray      # squared distances of a node's documents to its centre

    def leaves(self) -> list[int]:
        return [n for n in range(len(self.parents)) if n not in self.parents]

    def model(self) -> Model:
        return Model(self.centers, (1,) * len(self.parents), partial(share_down, np.array(self.parents), self.sq_norms))


def share_down(parents: np.ndarray, sq_norms: np.ndarray, dots: np.ndarray, squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document goes from the root to the nearer child of every split, ties to the first, until it is in a leaf."""
    distances = np.maximum(squared[:, None] + sq_norms - 2 * dots, 0)
    rounded = np.round(distances, TIE_DECIMALS)
    at = np.zeros(len(dots), int)
    for node in range(len(parents)):
        children = np.flatnonzero(parents == node)
        if len(children):
            here = np.flatnonzero(at == node)
            at[here] = children[rounded[here][:, children].argmin(1)]
    return np.eye(len(parents))[at], distances[np.arange(len(at)), at]


def _split_start(nodes: list[int], n: int, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two children for each node: a document of it, and that document mirrored at the node's centre."""
    children = [x for i, node in enumerate(nodes) for x in (figures[n + i], 2 * figures[node] - figures[n + i])]
    values = np.concatenate([figures[:n], np.stack(children)])
    return values, (values * values).sum(1)


def _moved(n: int, sizes: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New means for the columns from ``n`` on that have documents; the others stay.  Old and new figures lie side by side."""
    old, sums = np.split(figures, 2)
    move = (np.arange(len(old)) >= n) & (sizes > 0)
    values = np.where(move[:, None], sums / np.maximum(sizes, 1)[:, None], old)
    return values, np.append((values * values).sum(1), np.abs(values - old).sum())


def _kept(columns: list[int], figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return figures[columns], (figures[columns] ** 2).sum(1)


def fit_bisecting(packed: Packed, k: int, iterations: int = 20, seed: int = 42, max_bytes: int = MAX_MODEL_BYTES) -> Tree:
    """Split the largest leaves in two by k-means of at most ``iterations`` rounds each, until there are k.

    All leaves that can be split go through the same passes.  A leaf whose
    documents are all alike is never split, so there may be fewer than k.
    """
    nothing = Figures(1, np.zeros((1, sent_terms(packed.n_terms, max_bytes))), None)
    root = shared_sums(packed, Model(nothing, (1,), partial(km.share_nearest, np.zeros(1))), 1)
    sums, sizes, squares = gather(root, 1, packed.n_terms, max_bytes)
    center, norm = sums.transform(partial(km.means_of, np.array([0]), np.maximum(sizes, 1)), 1)
    tree = Tree([-1], center, norm, sizes, np.maximum(squares - sizes * norm, 0))
    whole: set[int] = set()
    while True:
        leaves = tree.leaves()
        open_ = [n for n in leaves if n not in whole and tree.sizes[n] > 1 and tree.errors[n] > 1e-9 * (1 + tree.sizes[n])]
        split = sorted(sorted(open_, key=lambda n: (-tree.sizes[n], n))[:k - len(leaves)])
        if not split:
            return tree
        tree, failed = _split(packed, tree, split, iterations, seed, max_bytes)
        whole |= failed


def _split(packed: Packed, tree: Tree, split: list[int], iterations: int, seed: int, max_bytes: int) -> tuple[Tree, set[int]]:
    """``tree`` with two children under each node of ``split``, and the nodes for which one side stayed empty."""
    n = len(tree.parents)
    # Documents farther from their centre are likelier to win this race.
    race = F.struct((-F.log(_uniform(seed, n, "doc_id")) / F.col("sq_dist")).alias("time"), "doc_id")
    placed = labels(packed, tree.model(), list(range(n))).where(F.col("cluster_id").isin(split) & (F.col("sq_dist") > 0))
    drawn = placed.groupBy("cluster_id").agg(F.min(race).alias("first")).select("cluster_id", "first.doc_id")
    entries = (packed.docs.join(F.broadcast(drawn), "doc_id").select("cluster_id", F.inline(F.arrays_zip("terms", "weights")))
               .toDF("cluster_id", "term_id", "weight"))
    documents, _, _ = gather(from_entries(entries, split), len(split), packed.n_terms, max_bytes)
    parents = tree.parents + [node for node in split for _ in (0, 1)]
    total = len(parents)
    centers, norms = side_by_side(tree.centers, documents).transform(partial(_split_start, split, n), total)
    grown = Tree(parents, centers, norms, tree.sizes, tree.errors)
    for _ in range(iterations):
        sums, sizes, _ = gather(shared_sums(packed, grown.model(), total), total, packed.n_terms, max_bytes)
        centers, (*norms, change) = side_by_side(grown.centers, sums).transform(partial(_moved, n, sizes), total)
        grown = Tree(parents, centers, np.array(norms), sizes, grown.errors)
        if change <= km.SAME_WEIGHT:
            break
    _, sizes, errors = gather(shared_sums(packed, grown.model(), total), total, packed.n_terms, max_bytes)
    sizes[:n], errors[:n] = (np.where(np.isin(np.arange(n), tree.leaves()) & ~np.isin(np.arange(n), split), new[:n], old)
                             for new, old in ((sizes, tree.sizes), (errors, tree.errors)))
    failed = {node for i, node in enumerate(split) if min(sizes[n + 2 * i:n + 2 * i + 2]) == 0}
    kept = [i for i in range(total) if i < n or parents[i] not in failed]
    centers, norms = grown.centers.transform(partial(_kept, kept), len(kept))
    return Tree([parents[i] for i in kept], centers, norms, sizes[kept], errors[kept]), failed


def tree_labels(packed: Packed, tree: Tree) -> DataFrame:
    """(doc_id, cluster_id, sq_dist): the leaf a document comes to from the root, leaves numbered from 0."""
    names = {node: i for i, node in enumerate(tree.leaves())}
    return labels(packed, tree.model(), [names.get(n, -1) for n in range(len(tree.parents))]).drop("shares")


# --------------------------------------------------------------------------
# Gaussian mixture


def share_by_likelihood(constants: np.ndarray, dots: np.ndarray, squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each component, and the negative log-likelihood; each has a column for squares and one for weights."""
    k = len(constants)
    likelihood = constants + dots[:, :k] + dots[:, k:]
    top = likelihood.max(1, keepdims=True)
    odds = np.exp(likelihood - top)
    total = odds.sum(1, keepdims=True)
    return odds / total, -(top + np.log(total))[:, 0]


def gaussians(sizes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each component's figures per term, for squares and weights, and its constant, from sums and sums of squares."""
    k, n = len(sizes), max(sizes.sum(), 1.0)
    totals, squares = sums[:k], sums[k:]
    overall = np.maximum(squares.sum(0) / n - (totals.sum(0) / n) ** 2, 0) + LEAST_VARIANCE
    mean = totals / np.maximum(sizes, 1e-9)[:, None]
    own = np.maximum(squares - sizes[:, None] * mean ** 2, 0)
    variance = (own + PRIOR_DOCUMENTS * overall) / (sizes[:, None] + PRIOR_DOCUMENTS)
    # Relative to all documents, so that terms which tell nothing add nothing.
    constants = -0.5 * (np.log(variance / overall) + mean ** 2 / variance).sum(1)
    return np.concatenate([-0.5 / variance, mean / variance]), constants


def fit_mixture(packed: Packed, k: int, iterations: int = 20, seed: int = 42, max_bytes: int = MAX_MODEL_BYTES) -> Model:
    """Gaussian mixture with a mean and a variance for every term and component, by expectation-maximisation.

    Begins with the clusters of a k-means|| start.  Documents may have fewer
    components than k if fewer than k of them differ.
    """
    sums, ids = parallel_start(packed, k, seed, max_bytes)
    model, k = km.next_round(sums, ids, packed.n_terms, max_bytes).model(), len(ids)
    before = None
    for _ in range(iterations):
        figures, sizes, errors = gather(shared_sums(packed, model, k, (1, 2)), 2 * k, packed.n_terms, max_bytes)
        sizes = sizes[:k]
        components, constants = figures.transform(partial(gaussians, sizes), 2 * k)
        prior = np.log(np.maximum(sizes, 1e-9) / max(sizes.sum(), 1e-9))
        model = Model(components, (2,) * k + (1,) * k, partial(share_by_likelihood, constants + prior))
        if before is not None and abs(before - errors.sum()) <= 1e-6 * abs(before):
            break
        before = errors.sum()
    return model
