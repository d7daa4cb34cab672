"""Jobs around the models with a random start: modes K and B, and the Gaussian mixture.

The features are base-10 TF-IDF.  A fitted model is saved with the vocabulary and
IDF of its corpus, so a later run can label other texts with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.operators import features as feat
from lexicluster.operators import kmeans as km
from lexicluster.operators import models
from lexicluster.operators import report as rep
from lexicluster.operators import reviews as rv
from lexicluster.operators.packed import (MAX_BROADCAST_TERMS, MAX_LOOKUP_TERMS, Packed, labels, sent_terms, to_entries,
                                          weigh_in_place, words_joined)
from lexicluster.operators.prepare import kept_corpus
from lexicluster.plans.features import materialize_features, pack_tokens
from lexicluster.plans.jobs import LIBRARY_SEED, run_state_key, validate
from lexicluster.session import input_fingerprint, materialize, new_output_path, state_path, work_dir
from lexicluster.sources.corpus import read_corpus
from lexicluster.sources.models import SavedModel, is_saved, load_model, save_model
from lexicluster.sources.records import read_reviews

KMEANS_K = 8
BISECTING_K = 5
GMM_K = 5
ITERATIONS = 20
# Changes with what a fit computes, so models of an older fit are not taken for the same.
FIT_FORMAT = "sparse-1"


def idf_terms(tokens: DataFrame, packed: Packed) -> DataFrame:
    """(term, df, idf) of a corpus, base 10; packing it has worked them out unless several rows share a doc_id."""
    return packed.idf if packed.idf is not None else feat.idf(feat.terms_held(tokens), feat.n_docs_of(tokens), "10")


def fit_kmeans_job(tokens: DataFrame, k: int, iterations: int, seed: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Centres and labels of k-means with a k-means|| start, which is saved to ``path``."""
    packed = pack_tokens(tokens, "tfidf_log10")
    result = models.fit_kmeans(packed, k, iterations, seed)
    packed.docs.unpersist()
    save_model(path, idf_terms(tokens, packed), result.centroids)
    return result.centroids, result.assigned


def fit_bisecting_job(tokens: DataFrame, k: int, iterations: int, seed: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Leaf centres and labels of bisecting k-means, which is saved to ``path`` with its tree."""
    packed = pack_tokens(tokens, "tfidf_log10")
    tree = models.fit_bisecting(packed, k, iterations, seed)
    assigned = materialize(models.tree_labels(packed, tree), "labelled")
    centers = materialize(to_entries(packed, tree.centers, list(range(len(tree.parents)))), "centers")
    packed.docs.unpersist()
    names = {node: i for i, node in enumerate(tree.leaves())}
    nodes = tokens.sparkSession.createDataFrame(
        [(n, None if parent < 0 else parent, names.get(n)) for n, parent in enumerate(tree.parents)],
        "node_id int, parent_id int, cluster_id int")
    # The saved centres are those of all nodes, which the way down the tree needs.
    save_model(path, idf_terms(tokens, packed), centers, nodes)
    leaves = F.broadcast(nodes.where("cluster_id IS NOT NULL").select("node_id", F.col("cluster_id").alias("leaf")))
    return centers.join(leaves, F.col("cluster_id") == F.col("node_id")).select(
        F.col("leaf").alias("cluster_id"), "term", "weight"), assigned


def library_report(tokens: DataFrame, mode: str, k: int, iterations: int,
                   seed: int = LIBRARY_SEED) -> DataFrame:
    """Report of mode K (k-means||) or B (bisecting) over a (doc_id, tokens) corpus."""
    validate(mode, k)
    if mode not in ("K", "B"):
        raise ValueError(f"mode {mode!r} has no random start")
    if k > tokens.count():
        raise ValueError(f"k={k} is more than the number of documents")
    fit = fit_kmeans_job if mode == "K" else fit_bisecting_job
    centers, assigned = fit(tokens, k, iterations, seed, new_output_path(tokens.sparkSession, f"model-{mode}"))
    return rep.build_report(rep.ALGORITHM_LABELS[mode], assigned, centers)


def label_texts(tokens: DataFrame, model: SavedModel) -> DataFrame:
    """(doc_id, cluster_id, sq_dist, known_terms): the nearest centre of a saved k-means model for each document.

    ``tokens`` is (doc_id, tokens) with a unique doc_id.  TF counts all tokens of
    a document; terms that the model does not know then weigh nothing.  A document
    without any known term gets the centre nearest to zero.
    """
    terms = model.terms.select("term", "idf")
    n_terms = terms.count()
    if n_terms <= MAX_LOOKUP_TERMS:
        packed = weigh_in_place(words_joined(tokens.where("doc_id IS NOT NULL")), terms)
        if n_terms == sent_terms(n_terms):
            packed.docs.unpersist()    # Read in a single pass, so keeping them would only take time.
        found = materialize(km.nearest(packed, model.centers, ("known",)).withColumnRenamed("known", "known_terms"), "labelled")
        packed.docs.unpersist()
        return found
    if n_terms <= MAX_BROADCAST_TERMS:
        terms = F.broadcast(terms)
    tf = feat.max_norm_tf(feat.term_counts(tokens)).join(terms, "term", "left")
    known = materialize(tf.select("doc_id", "term", (F.col("weight") * F.coalesce("idf", F.lit(0.0))).alias("weight"),
                                  F.col("idf").isNotNull().cast("int").alias("known")), "weighted-terms")
    counts = known.groupBy("doc_id").agg(F.sum("known").cast("int").alias("known_terms"))
    return km.assign(known.select("doc_id", "term", "weight"), model.centers).join(counts, "doc_id")


# ---------------------------------------------------------------- named jobs


def _lines(base_dir: str) -> str:
    return os.path.join(base_dir, "review_lines.parquet")


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, tokens) of the prepared lines that are long enough."""
    work_dir(spark)
    return kept_corpus(read_corpus(spark, _lines(base_dir)), partitioned=False)


def _model_path(spark: SparkSession, base_dir: str, mode: str, k: int) -> str:
    key = run_state_key(FIT_FORMAT, input_fingerprint(spark, _lines(base_dir)), mode, k, ITERATIONS, LIBRARY_SEED)
    return state_path(spark, f"model-{mode}-{key}")


def _kmeans_model(spark: SparkSession, base_dir: str) -> SavedModel:
    """The saved k-means model of this corpus, fitted first if there is none."""
    path = _model_path(spark, base_dir, "K", KMEANS_K)
    if not is_saved(spark, path):
        fit_kmeans_job(corpus_tokens(spark, base_dir), KMEANS_K, ITERATIONS, LIBRARY_SEED, path)
    return load_model(spark, path)


def kmeans_parallel_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means (k=8, k-means|| start): label and squared distance per document."""
    return fit_kmeans_job(corpus_tokens(spark, base_dir), KMEANS_K, ITERATIONS, LIBRARY_SEED,
                          _model_path(spark, base_dir, "K", KMEANS_K))[1]


def model_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted k-means model's centres as (cluster_id, term, weight)."""
    return _kmeans_model(spark, base_dir).centers


def model_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest saved-model centre of every document, ties to the lowest id."""
    model = _kmeans_model(spark, base_dir)
    packed = pack_tokens(corpus_tokens(spark, base_dir), "tfidf_log10", model.centers)
    found = materialize(km.nearest(packed, model.centers), "labelled")
    packed.docs.unpersist()
    return found


def model_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum over documents of the squared distance to the nearest model centre."""
    return rep.wsse(model_predict(spark, base_dir)).select(F.col("wsse").alias("cost"))


def label_reviews_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of each prepared review under the k-means model that an earlier run saved for the corpus.

    Only the saved model and the reviews are read; the model is fitted first if no run has saved it yet.
    """
    model = _kmeans_model(spark, base_dir)
    prepared = rv.prepared_corpus(read_reviews(spark, os.path.join(base_dir, "reviews.parquet")))
    tokens = prepared.select(F.col("review_id").alias("doc_id"), F.split("value", " ").alias("tokens"))
    return label_texts(tokens, model).select(F.col("doc_id").alias("review_id"), "cluster_id", "sq_dist", "known_terms")


def bisecting_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bisecting k-means (k=5): the tree's leaf and the squared distance to its centre per document."""
    return fit_bisecting_job(corpus_tokens(spark, base_dir), BISECTING_K, ITERATIONS, LIBRARY_SEED,
                             _model_path(spark, base_dir, "B", BISECTING_K))[1]


def _mixture(tokens: DataFrame, k: int = GMM_K) -> DataFrame:
    """Each document's component and probabilities."""
    packed = pack_tokens(tokens, "tfidf_log10")
    model = models.fit_mixture(packed, k, ITERATIONS, LIBRARY_SEED)
    labelled = materialize(labels(packed, model, list(range(len(model.powers) // 2))), "mixture-labels")
    packed.docs.unpersist()
    return labelled.select("doc_id", "cluster_id", F.col("shares").alias("probabilities"))


def gaussian_mixture_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, cluster_id, probabilities): most likely component and all probabilities."""
    return _mixture(corpus_tokens(spark, base_dir))


def cluster_gmm_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixture report: per component size, squared error to its mean, leading terms.

    The members of a component are the documents most likely in it.  A component
    without members is left out.
    """
    tokens = corpus_tokens(spark, base_dir)
    labelled = _mixture(tokens)
    features = materialize_features(tokens.repartition("doc_id"), "tfidf_log10")
    centroids = materialize(km.update_centroids(features, labelled), "centers")
    distances = materialize(km.labelled_distances(features, labelled, centroids), "labelled")
    return rep.build_report("Gaussian Mixture", distances, centroids)


def compare_methods(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Clusters, largest cluster and mean silhouette of every clustering method on the same corpus and measure."""
    tokens = corpus_tokens(spark, base_dir)
    features = materialize_features(tokens.repartition("doc_id"), "tfidf_ln")
    labelled = {
        "W": km.kmeans(pack_tokens(tokens, "counts"), k, ITERATIONS).assigned,
        "T": km.kmeans(pack_tokens(tokens, "tfidf_ln"), k, ITERATIONS).assigned,
        "K": fit_kmeans_job(tokens, k, ITERATIONS, LIBRARY_SEED, new_output_path(spark, "model-K"))[1],
        "B": fit_bisecting_job(tokens, k, ITERATIONS, LIBRARY_SEED, new_output_path(spark, "model-B"))[1],
        "G": _mixture(tokens, k),
    }
    rows = [rep.judge_clusters(features, found).select(F.lit(method).alias("method"), "*")
            for method, found in labelled.items()]
    for row in rows[1:]:
        rows[0] = rows[0].unionByName(row)
    return materialize(rows[0], "methods")
