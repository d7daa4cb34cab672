"""The Lloyd loop and its building blocks on small corpora built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicluster.operators import features as feat
from lexicluster.operators import kmeans as km
from lexicluster.operators import report as rep
from lexicluster.operators.packed import MAX_MODEL_BYTES, MODEL_COLUMNS, documents_of_terms, pack, words_joined
from lexicluster.operators.prepare import tokenize_docs
from lexicluster.plans.features import materialize_features, pack_tokens, term_frequencies

SIX_DOCS = [
    (0, "pizza pizza pasta good"),
    (1, "pizza pasta pasta good"),
    (2, "pizza good"),
    (3, "car tire tire good"),
    (4, "car car tire good"),
    (5, "car good"),
]


def _tokens(spark, docs):
    return tokenize_docs(spark.createDataFrame(docs, "doc_id long, text string")) \
        .repartition("doc_id")


def _features(spark, docs, kind):
    tokens = _tokens(spark, docs)
    if kind == "counts":
        return feat.term_counts(tokens)
    return feat.tfidf_from_tokens(tokens, "e" if kind == "ln" else "10")


def _init(spark, features, doc_ids):
    return km.centroids_from_docs(features, doc_ids).select("cluster_id", "term", "weight")


@pytest.mark.parametrize("kind,labels,errors", [
    ("counts", [0, 0, 0, 1, 1, 1], [2.666667, 2.666667]),
    ("ln", [0, 0, 0, 1, 1, 0], [1.520429, 0.210925]),
    ("log10", [0, 0, 0, 1, 1, 0], [0.286771, 0.039783]),
])
def test_six_document_corpus(spark, kind, labels, errors):
    f = _features(spark, SIX_DOCS, kind)
    result = km.kmeans(f, iterations=20, init=_init(spark, f, [0, 3]))
    got = {r.doc_id: r.cluster_id for r in result.assigned.collect()}
    assert [got[i] for i in range(6)] == labels
    errs = {r.cluster_id: r.error for r in rep.cluster_errors(result.assigned).collect()}
    assert [round(errs[c], 6) for c in sorted(errs)] == errors


def test_idf_of_six_documents(spark):
    tokens = _tokens(spark, SIX_DOCS)
    counts = feat.term_counts(tokens)
    got = {r.term: (r.df, r.idf) for r in feat.idf(counts, feat.n_docs_of(tokens)).collect()}
    assert got["good"] == (6, 0.0)
    assert got["car"][0] == 3 and math.isclose(got["car"][1], math.log(2))
    assert math.isclose(got["pasta"][1], math.log(3))


def test_max_norm_tf(spark):
    tokens = _tokens(spark, [(0, "aa bb aa")])
    got = {r.term: r.weight for r in feat.max_norm_tf(feat.term_counts(tokens)).collect()}
    assert got == {"aa": 1.0, "bb": 0.5}


def test_sparse_distance_over_union_of_supports(spark):
    # {1: 0, 2: 1} and {1: 1, 3: 2}: (0-1)^2 + 1^2 + 2^2 = 6
    x = spark.createDataFrame([(7, "t1", 0.0), (7, "t2", 1.0)], "doc_id long, term string, weight double")
    c = spark.createDataFrame([(0, "t1", 1.0), (0, "t3", 2.0)], km.CENTROID_SCHEMA)
    (row,) = km.distances(x, c).collect()
    assert row.dist == pytest.approx(6.0)


def test_nearest_and_manhattan(spark):
    x = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], "doc_id long, term string, weight double")
    c = spark.createDataFrame([(0, "a", 1.0), (0, "b", 0.5), (1, "a", 2.0), (1, "b", 0.2)],
                              km.CENTROID_SCHEMA)
    sq = {r.cluster_id: r.dist for r in km.distances(x, c).collect()}
    assert sq[0] == pytest.approx(2.25) and sq[1] == pytest.approx(4.24)
    l1 = {r.cluster_id: r.dist for r in km.distances(x, c, "manhattan").collect()}
    assert l1[0] == pytest.approx(1.5) and l1[1] == pytest.approx(2.8)
    (a,) = km.assign(x, c).collect()
    assert (a.cluster_id, a.sq_dist) == (0, pytest.approx(2.25))


def test_ties_go_to_the_lowest_id(spark):
    x = spark.createDataFrame([(1, "a", 1.0)], "doc_id long, term string, weight double")
    c = spark.createDataFrame([(3, "a", 2.0), (1, "a", 0.0), (2, None, 0.0)], km.CENTROID_SCHEMA)
    (a,) = km.assign(x, c).collect()
    assert a.cluster_id == 1


def test_document_sharing_no_term(spark):
    x = spark.createDataFrame([(1, "a", 3.0)], "doc_id long, term string, weight double")
    c = spark.createDataFrame([(0, "b", 4.0)], km.CENTROID_SCHEMA)
    (row,) = km.distances(x, c).collect()
    assert row.dist == pytest.approx(25.0)


def test_identical_seeds_drop_the_higher_id(spark):
    docs = [(0, "a a b"), (1, "a a b"), (2, "c d"), (3, "c d d")]
    f = _features(spark, docs, "counts")
    result = km.kmeans(f, iterations=3, init=_init(spark, f, [0, 1, 2]))
    ids = sorted(r.cluster_id for r in rep.cluster_sizes(result.assigned).collect())
    assert ids == [0, 2]


def test_zero_iterations_assign_to_seeds(spark):
    f = _features(spark, SIX_DOCS, "counts")
    result = km.kmeans(f, iterations=0, init=_init(spark, f, [2, 5]))
    got = {r.doc_id: r.cluster_id for r in result.assigned.collect()}
    assert got[2] == 0 and got[5] == 1
    assert {r.doc_id: r.sq_dist for r in result.assigned.collect()}[2] == pytest.approx(0.0)


def test_bad_k_is_rejected(spark):
    f = _features(spark, SIX_DOCS, "counts")
    ids = f.select("doc_id").distinct()
    with pytest.raises(ValueError):
        km.seed_doc_ids(ids, 0)
    with pytest.raises(ValueError):
        km.seed_doc_ids(ids, 7)


def test_seed_order_ignores_partitioning(spark):
    f = _features(spark, SIX_DOCS, "counts")
    one = km.seed_doc_ids(f.select("doc_id").distinct().coalesce(1), 3)
    many = km.seed_doc_ids(f.select("doc_id").distinct().repartition(5), 3)
    assert one == many


def test_all_zero_centroid_keeps_its_id(spark):
    # Documents whose every term is in every document weigh 0 under TF-IDF.
    docs = [(0, "x y"), (1, "x y x"), (2, "y x")]
    f = _features(spark, docs, "ln")
    new = km.update_centroids(f, km.assign(f, _init(spark, f, [0])))
    rows = new.collect()
    assert [(r.cluster_id, r.term, r.weight) for r in rows] == [(0, None, 0.0)]


def _dense_lloyd(x, seeds, iterations):
    cents = {i: x[s].copy() for i, s in enumerate(seeds)}
    for _ in range(iterations):
        ids = sorted(cents)
        d = np.array([[((row - cents[c]) ** 2).sum() for c in ids] for row in x])
        lab = [ids[j] for j in np.lexsort((np.arange(len(ids))[None, :].repeat(len(x), 0).T,
                                           np.round(d, 6).T), axis=0)[0]]
        cents = {c: x[[i for i, l in enumerate(lab) if l == c]].mean(axis=0)
                 for c in sorted(set(lab))}
    ids = sorted(cents)
    d = np.array([[((row - cents[c]) ** 2).sum() for c in ids] for row in x])
    best = [min(range(len(ids)), key=lambda j: (round(d[i, j], 6), ids[j])) for i in range(len(x))]
    return [ids[j] for j in best], [d[i, j] for i, j in enumerate(best)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_dense_numpy_lloyd(spark, seed):
    rng = np.random.default_rng(seed)
    vocab = [f"w{i}" for i in range(12)]
    docs = [(i, " ".join(rng.choice(vocab, size=rng.integers(1, 15)))) for i in range(40)]
    f = _features(spark, docs, "counts")
    x = np.zeros((40, len(vocab)))
    for r in f.collect():
        x[r.doc_id, vocab.index(r.term)] = r.weight
    seeds = [0, 5, 9, 17]
    labels, dists = _dense_lloyd(x, seeds, 6)
    result = km.kmeans(f, iterations=6, init=_init(spark, f, seeds))
    got = {r.doc_id: (r.cluster_id, r.sq_dist) for r in result.assigned.collect()}
    assert [got[i][0] for i in range(40)] == labels
    assert [got[i][1] for i in range(40)] == pytest.approx(dists, abs=1e-9)


def test_wsse_never_rises(spark):
    rng = np.random.default_rng(7)
    vocab = [f"w{i}" for i in range(20)]
    docs = [(i, " ".join(rng.choice(vocab, size=rng.integers(3, 30)))) for i in range(60)]
    f = _features(spark, docs, "ln")
    result = km.kmeans(f, iterations=8, init=_init(spark, f, [1, 2, 3, 4]), trace=True)
    values = [s.wsse for s in result.trace]
    assert len(values) == 9
    assert all(b <= a + 1e-9 for a, b in zip(values, values[1:]))


def test_restart_resumes_to_the_same_result(spark, tmp_path):
    rng = np.random.default_rng(11)
    vocab = [f"w{i}" for i in range(15)]
    docs = [(i, " ".join(rng.choice(vocab, size=rng.integers(2, 20)))) for i in range(50)]
    f = _features(spark, docs, "counts")
    init = _init(spark, f, [0, 1, 2])
    whole = km.kmeans(f, iterations=10, init=init, stop_at_fixed_point=False)
    state = str(tmp_path / "state")
    first = km.kmeans(f, iterations=10, init=init, state_path=state, stop_after=4,
                      stop_at_fixed_point=False)
    assert first.rounds_run == 4
    second = km.kmeans(f, iterations=10, init=init, state_path=state, stop_after=3,
                       stop_at_fixed_point=False)
    assert second.rounds_run == 3
    resumed = km.kmeans(f, iterations=10, init=init, state_path=state,
                        stop_at_fixed_point=False)
    assert resumed.rounds_run == 3
    a = {r.doc_id: (r.cluster_id, r.sq_dist) for r in whole.assigned.collect()}
    b = {r.doc_id: (r.cluster_id, r.sq_dist) for r in resumed.assigned.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key][0] == b[key][0] and a[key][1] == pytest.approx(b[key][1])


def test_top_terms_strongest_last(spark):
    c = spark.createDataFrame([(0, "i0", 4.0), (0, "i1", 2.0), (0, "i2", 6.0)], km.CENTROID_SCHEMA)
    ranked = [(r.rank, r.term) for r in rep.top_terms(c, 2).orderBy("rank").collect()]
    assert ranked == [(1, "i2"), (2, "i0")]
    (row,) = rep.report_terms(c, 2).collect()
    assert row.terms == ["i0", "i2"]


def test_report_matches_terms_by_cluster_id(spark):
    assigned = spark.createDataFrame([(1, 0, 0.5), (2, 1, 0.0), (3, 1, 1.5)],
                                     "doc_id long, cluster_id int, sq_dist double")
    cents = spark.createDataFrame([(0, "zero", 1.0), (1, "one", 2.0), (1, "uno", 1.0)],
                                  km.CENTROID_SCHEMA)
    (report,) = rep.build_report("TF-IDF", assigned, cents).collect()
    assert report.WSSE == pytest.approx(2.0)
    assert [(c.id, c.size, c.terms) for c in report.clusters] == \
        [(0, 1, ["zero"]), (1, 2, ["uno", "one"])]


def test_doc_id_may_be_a_string(spark):
    f = spark.createDataFrame([("r1", "a", 1.0), ("r2", "b", 1.0), ("r3", "a", 2.0)],
                              "doc_id string, term string, weight double")
    result = km.kmeans(f, 2, 3)
    assert result.assigned.count() == 3


def test_runs_side_by_side_equal_single_runs(spark):
    rng = np.random.default_rng(5)
    texts = [(i, [f"w{t}" for t in rng.integers(0, 12, 15)]) for i in range(60)]
    tokens = spark.createDataFrame(texts, "doc_id long, tokens array<string>")
    packed = pack_tokens(tokens, "tfidf_ln")
    runs = [(2, 1), (5, 1), (5, 7)]
    for (k, seed), found in zip(runs, km.kmeans_side_by_side(packed, runs, 6), strict=True):
        alone = km.kmeans(feat.tfidf_from_tokens(tokens), k, 6, seed).assigned
        assert {r.doc_id: r.cluster_id for r in found.collect()} == {r.doc_id: r.cluster_id for r in alone.collect()}


@pytest.mark.parametrize("repeated", [False, True])
@pytest.mark.parametrize("kind", ["counts", "tfidf_ln", "tfidf_log10", "tfidf_ln_l2"])
def test_packing_where_texts_are_read_equals_the_long_form(spark, kind, repeated):
    texts = [(0, ["b", "a", "b"]), (1, ["a", "c"]), (2, ["a", "a"]), (None, ["d", "é"]), (4, [])]
    texts += [(1, ["c", "d"])] if repeated else []
    tokens = spark.createDataFrame(texts, "doc_id long, tokens array<string>").where("size(tokens) > 0")
    assert _unpacked(pack_tokens(tokens, kind)) == pytest.approx(_unpacked(pack(materialize_features(tokens, kind))))


def _unpacked(packed):
    names = {r.term_id: r.term for r in packed.vocab.collect()}
    return {(r.doc_id, names[t]): w for r in packed.docs.collect() for t, w in zip(r.terms, r.weights, strict=True)}


def test_term_frequencies_are_worked_out_without_sorting(spark):
    tokens = spark.createDataFrame([(0, ["aa", "bb", "aa"]), (1, ["bb"])], "doc_id long, tokens array<string>")
    found = term_frequencies(tokens)
    assert {tuple(r) for r in found.collect()} == {(0, "aa", 1.0), (0, "bb", 0.5), (1, "bb", 1.0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    twice = tokens.unionByName(spark.createDataFrame([(1, ["cc", "cc"])], tokens.schema))
    assert {tuple(r) for r in term_frequencies(twice).where("doc_id = 1").collect()} == {(1, "bb", 0.5), (1, "cc", 1.0)}


@pytest.mark.parametrize("kind", ["counts", "tfidf_ln_l2"])
def test_rare_terms_are_never_collected(spark, kind):
    rng = np.random.default_rng(3)
    texts = [(i or None, [f"w{t}" for t in (40 * rng.random(15) ** 3).astype(int)]) for i in range(50)]
    tokens = spark.createDataFrame(texts, "doc_id long, tokens array<string>")
    whole, split = pack_tokens(tokens, kind), pack_tokens(tokens, kind, max_lookup_terms=6)
    assert _unpacked(split) == pytest.approx(_unpacked(whole))
    room_for_nine = 9 * 8 * MODEL_COLUMNS
    rnd = km.next_round(*km._start(split, 3, 1, None), split.n_terms, room_for_nine)
    assert rnd.figures.memory.shape == (3, 9) and rnd.figures.table.where("term_id BETWEEN 0 AND 8").isEmpty()
    a, b = (km.kmeans(p, 3, 4, 1, max_model_bytes=size) for p, size in ((whole, MAX_MODEL_BYTES), (split, room_for_nine)))
    (x, y) = ({r.doc_id: (r.cluster_id, r.sq_dist) for r in result.assigned.collect()} for result in (a, b))
    assert x.keys() == y.keys() and all(x[i] == pytest.approx(y[i]) for i in x)


def test_documents_of_terms_are_counted_from_joined_words(spark):
    tokens = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["é", "b"]), (4, None), (5, ["b"])], "doc_id long, tokens array<string>")
    assert {r.term: r.df for r in documents_of_terms(words_joined(tokens)).collect()} == {"a": 1, "b": 3, "é": 1}
