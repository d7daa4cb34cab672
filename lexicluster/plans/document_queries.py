"""Clustering jobs over a free-text document table (doc_id, text).

The same preparation and loop as the corpus jobs, read from a table whose
text still needs cleaning (mixed case, punctuation, several languages).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.operators import kmeans as km
from lexicluster.operators import report as rep
from lexicluster.operators.prepare import kept_corpus
from lexicluster.plans.features import pack_tokens
from lexicluster.session import work_dir
from lexicluster.sources.corpus import read_documents

K = 5


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_documents(spark, os.path.join(base_dir, "documents.parquet"))


def minimum_slice_documents(spark: SparkSession, base_dir: str, k: int = K,
                            updates: int = 3) -> DataFrame:
    """Five TF-IDF topics of the documents: (cluster_id, size, error, terms)."""
    work_dir(spark)
    packed = pack_tokens(kept_corpus(documents(spark, base_dir), partitioned=False), "tfidf_ln")
    result = km.kmeans(packed, k, updates)
    packed.docs.unpersist()
    return rep.cluster_table(result.assigned, result.centroids)


def kmeans_counts_documents(spark: SparkSession, base_dir: str, k: int = K,
                            updates=(3, 20)) -> DataFrame:
    """Word-count k-means after each given number of updates: (updates, cluster_id, size, error)."""
    work_dir(spark)
    packed = pack_tokens(kept_corpus(documents(spark, base_dir), partitioned=False), "counts")
    parts, done, centroids = [], 0, None
    # Each run goes on from the centroids of the one before.
    for n in sorted(updates):
        result = km.kmeans(packed, k, n - done, init=centroids)
        done, centroids = n, result.centroids
        parts.append(rep.cluster_stats(result.assigned)
                     .select(F.lit(n).cast("int").alias("updates"),
                             F.col("cluster_id").cast("int").alias("cluster_id"),
                             F.col("size").cast("long").alias("size"),
                             F.col("error").cast("double").alias("error")))
    packed.docs.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
