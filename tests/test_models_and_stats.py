"""Library models, approximate statistics and the vocabulary index."""

import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from lexicluster.operators import approx, models, packed, report, vocab
from lexicluster.operators import kmeans as km
from lexicluster.plans import corpus_queries as cq
from lexicluster.plans import library_models as lm


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kmeans_parallel_labels_are_nearest_centres(spark, folder):
    fit = {r.doc_id: (r.cluster_id, r.sq_dist) for r in lm.kmeans_parallel_fit(spark, folder).collect()}
    nearest = {r.doc_id: (r.cluster_id, r.sq_dist) for r in lm.model_predict(spark, folder).collect()}
    assert fit.keys() == nearest.keys()
    for doc, (cid, dist) in fit.items():
        assert 0 <= cid < 8 and dist >= 0
        assert dist <= nearest[doc][1] * (1 + 1e-6) + 1e-9
    (cost,) = lm.model_cost(spark, folder).collect()
    assert cost.cost == pytest.approx(sum(d for _, d in fit.values()), rel=1e-9)


def test_bisecting_has_at_most_k_leaves(spark, folder):
    rows = lm.bisecting_fit(spark, folder).collect()
    n_kept = cq.kept(spark, folder).count()
    assert len(rows) == n_kept
    assert len({r.cluster_id for r in rows}) <= 5
    assert all(0 <= r.cluster_id < 5 and r.sq_dist >= 0 for r in rows)


def test_mixture_probabilities_sum_to_one(spark, folder):
    rows = lm.gaussian_mixture_fit(spark, folder).collect()
    for r in rows:
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-6)
        assert r.cluster_id == int(np.argmax(r.probabilities))


def planted(spark, seed=1, groups=4):
    """Made-up documents of a few groups, each with words of its own among common ones."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(240):
        own = [f"g{i % groups}_{j}" for j in rng.choice(40, 12, replace=False)]
        rows += [(i, term, float(rng.integers(1, 4))) for term in (*own, *(f"c{j}" for j in rng.choice(60, 12, replace=False)))]
    rows += [(240, "g0_1", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, term string, weight double").repartition(3, "doc_id")


def together(rows, groups=4):
    """Whether each label holds exactly one planted group."""
    found = {(r.cluster_id, r.doc_id % groups) for r in rows if r.doc_id < 240}
    return len(found) == len({c for c, _ in found}) == groups


@pytest.mark.parametrize("max_bytes", [0, packed.MAX_MODEL_BYTES])
def test_models_find_planted_groups(spark, max_bytes):
    docs = packed.pack(planted(spark))
    assert together(models.fit_kmeans(docs, 4, 5, max_bytes=max_bytes).assigned.collect())
    mixture = models.fit_mixture(docs, 4, 4, max_bytes=max_bytes)
    assert together(packed.labels(docs, mixture, list(range(4))).collect())
    docs.docs.unpersist()


@pytest.mark.parametrize("max_bytes", [0, packed.MAX_MODEL_BYTES])
def test_bisecting_splits_like_dense_vectors(spark, max_bytes):
    features = planted(spark, seed=2)
    docs = packed.pack(features)
    tree = models.fit_bisecting(docs, 5, 6, max_bytes=max_bytes)
    rows = models.tree_labels(docs, tree).collect()
    terms = {r.term: r.term_id for r in docs.vocab.collect()}
    dense = np.zeros((241, len(terms)))
    for r in features.collect():
        dense[r.doc_id, terms[r.term]] = r.weight
    centers = np.zeros((len(tree.parents), len(terms)))
    for r in packed.to_entries(docs, tree.centers, list(range(len(tree.parents)))).where("term IS NOT NULL").collect():
        centers[r.cluster_id, terms[r.term]] = r.weight
    leaves = tree.leaves()
    assert len(leaves) == 5 and np.allclose(centers[0], dense.mean(0))
    for r in rows:
        node = 0
        while node not in leaves:
            left, right = (i for i, parent in enumerate(tree.parents) if parent == node)
            node = left if ((dense[r.doc_id] - centers[left]) ** 2).sum() <= ((dense[r.doc_id] - centers[right]) ** 2).sum() else right
        assert leaves[r.cluster_id] == node
        assert r.sq_dist == pytest.approx(((dense[r.doc_id] - centers[node]) ** 2).sum(), abs=1e-6)
    for node, parent in enumerate(tree.parents):
        children = [i for i, p in enumerate(tree.parents) if p == node]
        assert not children or tree.sizes[children].sum() == tree.sizes[node]
    docs.docs.unpersist()


def test_equal_documents_are_never_split(spark):
    rows = [(i, term, 1.0) for i in range(9) for term in ("a", "b" if i < 5 else "c")]
    docs = packed.pack(spark.createDataFrame(rows, "doc_id long, term string, weight double"))
    assert len(models.fit_bisecting(docs, 4, 5).leaves()) == 2
    docs.docs.unpersist()


def test_both_sizes_of_model_give_the_same_clusters(spark):
    features = planted(spark, seed=3)
    some = km.kmeans(features, 5, 4, trace=True)
    large = km.kmeans(features, 5, 4, trace=True, max_model_bytes=0)
    a, b = ({r.doc_id: (r.cluster_id, round(r.sq_dist, 6)) for r in x.assigned.collect()} for x in (some, large))
    assert a == b
    assert [s.wsse for s in some.trace] == pytest.approx([s.wsse for s in large.trace])


def test_silhouettes_match_all_pairs(spark):
    features = planted(spark, seed=4).where("doc_id < 60 or doc_id = 240")
    labels = features.select("doc_id").distinct().selectExpr("doc_id", "cast(if(doc_id = 240, 9, doc_id % 3) as int) as cluster_id")
    terms = sorted({r.term for r in features.collect()})
    x = {r.doc_id: np.zeros(len(terms)) for r in labels.collect()}
    for r in features.collect():
        x[r.doc_id][terms.index(r.term)] = r.weight
    of = {r.doc_id: r.cluster_id for r in labels.collect()}
    for r in report.silhouettes(features, labels).collect():
        mean = {c: np.mean([((x[r.doc_id] - x[j]) ** 2).sum() for j in x if of[j] == c and j != r.doc_id] or [np.nan]) for c in set(of.values())}
        a, b = mean.pop(r.cluster_id), min(mean.values())
        assert r.silhouette == pytest.approx(0.0 if np.isnan(a) else (b - a) / max(a, b))
    (one,) = report.judge_clusters(features, labels.withColumn("cluster_id", F.lit(1))).collect()
    assert (one.clusters, one.largest, one.silhouette) == (1, 61, 0.0)


def test_fewer_different_documents_than_clusters(spark):
    tokens = spark.createDataFrame([(i, [f"w{i % 3}", "same"]) for i in range(12)], "doc_id long, tokens array<string>")
    (report,) = lm.library_report(tokens, "K", 8, 5).collect()
    assert sum(c.size for c in report.clusters) == 12 and len(report.clusters) <= 3


def test_library_reports_are_consistent(spark, folder):
    for job, k in ((cq.cluster_kmeans_parallel_report, 8), (cq.cluster_bisecting_report, 5),
                   (lm.cluster_gmm_report, 5)):
        (report,) = job(spark, folder).collect()
        sizes = [c.size for c in report.clusters]
        assert sum(sizes) == cq.kept(spark, folder).count()
        assert report.WSSE == pytest.approx(sum(c.error for c in report.clusters))
        assert len(report.clusters) <= k
        assert [c.id for c in report.clusters] == sorted(c.id for c in report.clusters)


def test_approximate_corpus_stats_within_bounds(spark, folder):
    (exact,) = cq.corpus_stats(spark, folder).collect()
    (approximate,) = cq.kept(spark, folder).transform(approx.approx_corpus_stats).collect()
    assert approximate.n_docs == exact.n_docs and approximate.n_tokens == exact.n_tokens
    assert abs(approximate.n_terms_approx - exact.n_terms) <= 0.05 * exact.n_terms


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_terms_within_bounds(spark, folder, partitions):
    tokens = cq.kept(spark, folder).repartition(partitions)
    n = tokens.count()
    exact = {r.term: r.df for r in cq.document_frequency(spark, folder).collect()}
    got = {r.term: r.df_approx for r in approx.frequent_terms(tokens).collect()}
    for term, df in exact.items():
        if df >= 0.01 * n:
            assert term in got
        if df < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.005 * n


def test_vocabulary_ids_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = np.random.default_rng(3)
        terms = sorted({"".join(rng.choice(list("abcdeéz"), size=rng.integers(1, 6)))
                        for _ in range(3000)})
        df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(13)
        got = {r.term: r.term_id for r in vocab.index_vocabulary(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = sorted(terms, key=lambda t: t.encode("utf-8"))
    assert [got[t] for t in expected] == list(range(len(expected)))


def test_k_one_gives_the_corpus_mean(spark):
    rows = [(d, t, float(w)) for d, t, w in
            [(1, "a", 2), (1, "b", 1), (2, "a", 4), (3, "c", 3)]]
    f = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    result = km.kmeans(f, 1, 5)
    got = {r.term: r.weight for r in result.centroids.collect()}
    assert got == pytest.approx({"a": 2.0, "b": 1 / 3, "c": 1.0})
