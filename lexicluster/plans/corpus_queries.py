"""Named jobs over the prepared corpus table (line_no, value).

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Jobs that iterate (k-means) run their loop eagerly and return
checkpointed results; the others stay lazy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.functions import text
from lexicluster.operators import features as feat
from lexicluster.operators import kmeans as km
from lexicluster.operators import report as rep
from lexicluster.operators import vocab
from lexicluster.operators.prepare import joined_tokens, kept_corpus
from lexicluster.plans.features import materialize_features, pack_tokens, term_frequencies
from lexicluster.plans.jobs import cluster_corpus, lloyd_report
from lexicluster.session import input_fingerprint, materialize, new_output_path, work_dir
from lexicluster.sources.corpus import read_corpus, read_text_lines, write_text_lines
from lexicluster.sources.report_io import read_report, write_report

K = 5
ITERATIONS = 20


def lines_path(base_dir: str) -> str:
    return os.path.join(base_dir, "review_lines.parquet")


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus table as documents (doc_id, text)."""
    return read_corpus(spark, lines_path(base_dir))


def kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept corpus (doc_id, tokens), hash-partitioned by doc_id."""
    return kept_corpus(corpus(spark, base_dir))


def kept_in_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept corpus (doc_id, tokens) as it is read, for jobs that never group by document."""
    return kept_corpus(corpus(spark, base_dir), partitioned=False)


# ---------------------------------------------------------------- scan and prep


def corpus_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per line, doc_id = line number, text byte for byte."""
    return corpus(spark, base_dir)


def strip_special(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select("doc_id", text.strip_special("text").alias("text"))


def lowercase(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select("doc_id", text.clean_text("text").alias("text"))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select(
        "doc_id", text.tokenize(text.clean_text("text")).alias("tokens"))


def tokenize_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select(
        "doc_id", text.tokenize_keep_empty("text").alias("tokens"))


def min_words_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_in_place(spark, base_dir)


# ---------------------------------------------------------------- statistics


def corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocab.corpus_stats(kept_in_place(spark, base_dir))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocab.vocabulary(kept_in_place(spark, base_dir))


def vocab_index(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    return vocab.index_vocabulary(vocab.vocabulary(kept_in_place(spark, base_dir)))


def doc_term_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    tokens = kept(spark, base_dir)
    index = vocab.index_vocabulary(vocab.vocabulary(tokens))
    return vocab.doc_term_sets(feat.term_counts(tokens), index)


def corpus_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    occurrences = kept_in_place(spark, base_dir).select(F.explode("tokens").alias("term"), F.lit(1).alias("weight"))
    return vocab.corpus_term_counts(occurrences)


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocab.document_frequency(feat.terms_held(kept_in_place(spark, base_dir)))


# ---------------------------------------------------------------- features


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.term_counts(kept(spark, base_dir))


def max_norm_tf(spark: SparkSession, base_dir: str) -> DataFrame:
    return term_frequencies(kept_in_place(spark, base_dir))


def _idf(spark: SparkSession, base_dir: str, base: str) -> DataFrame:
    tokens = kept_in_place(spark, base_dir)
    return feat.idf(feat.terms_held(tokens), feat.n_docs_of(tokens), base)


def idf_ln(spark: SparkSession, base_dir: str) -> DataFrame:
    return _idf(spark, base_dir, "e")


def idf_log10(spark: SparkSession, base_dir: str) -> DataFrame:
    return _idf(spark, base_dir, "10")


def tfidf_ln(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.tfidf_from_tokens(kept(spark, base_dir), "e")


def tfidf_log10(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.tfidf_from_tokens(kept(spark, base_dir), "10")


def l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.l2_normalize(tfidf_ln(spark, base_dir))


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-10 TF-IDF packed per document as (doc_id, size, indices, values)."""
    work_dir(spark)
    tokens = kept(spark, base_dir)
    index = vocab.index_vocabulary(vocab.vocabulary(tokens))
    weights = feat.tfidf_from_tokens(tokens, "10")
    size = index.select(F.count("*")).scalar()
    return feat.to_sparse_arrays(weights, index, tokens.select("doc_id"), size)


def dense_counts_top_terms(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Dense count vectors over the n terms held by the most documents."""
    tokens = kept(spark, base_dir)
    counts = feat.term_counts(tokens)
    top = (vocab.document_frequency(counts)
           .orderBy(F.col("df").desc(), F.col("term").asc())
           .limit(n).collect())
    terms = sorted(r.term for r in top)
    return feat.dense_counts(counts, tokens.select("doc_id"), terms)


# ---------------------------------------------------------------- seeds, distances


def _tfidf_and_seeds(spark: SparkSession, base_dir: str, k: int = K):
    work_dir(spark)
    features = materialize_features(kept(spark, base_dir), "tfidf_ln")
    seeds = materialize(km.seed_centroids(features, k), "seeds")
    return features, seeds


def seed_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    _, seeds = _tfidf_and_seeds(spark, base_dir)
    return seeds


def sparse_sq_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    features, seeds = _tfidf_and_seeds(spark, base_dir)
    return km.distances(features, seeds, "sqeuclidean")


def euclidean_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    features, seeds = _tfidf_and_seeds(spark, base_dir)
    return km.distances(features, seeds, "euclidean")


def assign_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    features, seeds = _tfidf_and_seeds(spark, base_dir)
    return km.assign(features, seeds)


def assign_manhattan(spark: SparkSession, base_dir: str) -> DataFrame:
    features, seeds = _tfidf_and_seeds(spark, base_dir)
    return km.assign(features, seeds, metric="manhattan")


def centroid_update(spark: SparkSession, base_dir: str) -> DataFrame:
    features, seeds = _tfidf_and_seeds(spark, base_dir)
    return km.update_centroids(features, materialize(km.assign(features, seeds), "assigned"))


def lloyd_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One round on word counts from the hash-order seeds."""
    work_dir(spark)
    features = materialize_features(kept(spark, base_dir), "counts")
    seeds = materialize(km.seed_centroids(features, K), "seeds")
    return km.lloyd_step(features, seeds)


# ---------------------------------------------------------------- k-means


def _run(spark: SparkSession, base_dir: str, kind: str, k: int = K,
         iterations: int = ITERATIONS, trace: bool = False) -> km.KMeansResult:
    work_dir(spark)
    packed = pack_tokens(kept_in_place(spark, base_dir), kind)
    result = km.kmeans(packed, k, iterations, trace=trace)
    packed.docs.unpersist()
    return result


def kmeans_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir, "counts").assigned


def kmeans_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir, "tfidf_ln").assigned


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.cluster_sizes(kmeans_tfidf(spark, base_dir))


def cluster_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.cluster_errors(kmeans_tfidf(spark, base_dir))


def wsse(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.wsse(kmeans_tfidf(spark, base_dir))


def top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.top_terms(_run(spark, base_dir, "tfidf_ln").centroids)


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _run(spark, base_dir, "tfidf_ln")
    return rep.flatten_report(
        rep.build_report(rep.ALGORITHM_LABELS["T"], result.assigned, result.centroids))


def wsse_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _run(spark, base_dir, "tfidf_ln", trace=True)
    rows = [(s.round, s.n_clusters, s.wsse) for s in result.trace]
    return spark.createDataFrame(rows, "round int, n_clusters int, wsse double")


def kmeans_k_sweep(spark: SparkSession, base_dir: str, ks=range(2, 11)) -> DataFrame:
    """WSSE and surviving clusters of TF-IDF k-means for each k (k <= N only)."""
    work_dir(spark)
    packed = pack_tokens(kept_in_place(spark, base_dir), "tfidf_ln")
    n_docs = packed.docs.count()
    ks = [k for k in ks if k <= n_docs]
    found = km.kmeans_side_by_side(packed, [(k, km.DEFAULT_SEED) for k in ks], ITERATIONS)
    packed.docs.unpersist()
    rows = [(k, *km.assignment_stats(assigned)) for k, assigned in zip(ks, found, strict=True)]
    return spark.createDataFrame(rows, "k int, n_clusters int, wsse double")


def sparse_kmeans_centroids_job(spark: SparkSession, base_dir: str,
                                output_path: str | None = None) -> DataFrame:
    """Word-count k-means whose product is the centroid table, written as Parquet."""
    centroids = _run(spark, base_dir, "counts").centroids
    out = output_path or new_output_path(spark, "centroids")
    centroids.write.parquet(out)
    return spark.read.schema(km.CENTROID_SCHEMA).parquet(out)


def tfidf_features_job(spark: SparkSession, base_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Write the IDF table and the ln TF-IDF features; return the IDF table."""
    tokens = kept(spark, base_dir)
    counts = feat.term_counts(tokens)
    idf_table = feat.idf(counts, feat.n_docs_of(tokens), "e")
    out = output_path or new_output_path(spark, "tfidf")
    idf_table.write.parquet(os.path.join(out, "idf"))
    written = spark.read.parquet(os.path.join(out, "idf"))
    feat.tfidf(counts, written).write.parquet(os.path.join(out, "features"))
    return written


# ---------------------------------------------------------------- reports


def _report_job(spark: SparkSession, base_dir: str, mode: str, k: int, iterations: int,
                normalize: bool = False, output_path: str | None = None,
                resume_key: str | None = None) -> DataFrame:
    out = output_path or new_output_path(spark, f"report-{mode}")
    return cluster_corpus(spark, corpus(spark, base_dir), mode, k, iterations,
                          output_path=out, normalize=normalize, resume_key=resume_key)


def cluster_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_job(spark, base_dir, "W", K, ITERATIONS)


def cluster_tfidf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_job(spark, base_dir, "T", K, ITERATIONS)


def cluster_tfidf_normalized_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_job(spark, base_dir, "T", K, ITERATIONS, normalize=True)


def kmeans_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mode T that saves every round and resumes after the last saved one."""
    return _report_job(spark, base_dir, "T", K, ITERATIONS,
                       resume_key=input_fingerprint(spark, lines_path(base_dir)))


def cluster_kmeans_parallel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_job(spark, base_dir, "K", 8, ITERATIONS)


def cluster_bisecting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_job(spark, base_dir, "B", K, ITERATIONS)


def report_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the mode-T report as pretty JSON and read it back."""
    report, _ = lloyd_report(kept_in_place(spark, base_dir), "T", K, ITERATIONS)
    out = new_output_path(spark, "report-json")
    write_report(report, out)
    return read_report(spark, out)


def corpus_sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the kept corpus as a text folder, one document per line; read it back."""
    out = new_output_path(spark, "corpus-text")
    write_text_lines(joined_tokens(kept_in_place(spark, base_dir)), out)
    return read_text_lines(spark, out)
