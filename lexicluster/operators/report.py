"""Cluster statistics, leading terms and the per-cluster report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicluster.operators.kmeans import distances, update_centroids
from lexicluster.session import materialize

# Terms are ranked by weight rounded to this many places, then by term.
RANK_DECIMALS = 9

# Report labels by clustering mode.
ALGORITHM_LABELS = {
    "W": "K-means",
    "T": "TF-IDF",
    "K": "K-means",
    "B": "Bisecting K-Means",
}

CLUSTER_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("error", T.DoubleType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("algorithm", T.StringType()),
    T.StructField("WSSE", T.DoubleType()),
    T.StructField("clusters", T.ArrayType(CLUSTER_TYPE)),
])


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """(cluster_id, size): members per cluster with at least one member."""
    return assigned.groupBy("cluster_id").agg(F.count("*").alias("size"))


def cluster_errors(assigned: DataFrame, dist_col: str = "sq_dist") -> DataFrame:
    """(cluster_id, error): sum of the members' squared distances, no root taken."""
    return assigned.groupBy("cluster_id").agg(F.sum(dist_col).alias("error"))


def cluster_stats(assigned: DataFrame, dist_col: str = "sq_dist") -> DataFrame:
    """(cluster_id, size, error) in one aggregation."""
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("size"), F.sum(dist_col).alias("error"))


def wsse(assigned: DataFrame, dist_col: str = "sq_dist") -> DataFrame:
    """One row: the total within-cluster squared error."""
    return assigned.agg(F.coalesce(F.sum(dist_col), F.lit(0.0)).alias("wsse"))


def top_terms(centroids: DataFrame, n: int = 10) -> DataFrame:
    """The n heaviest non-zero terms of each centroid: (cluster_id, rank, term, weight).

    Rank 1 is the heaviest; ties (after rounding to 9 places) go to the
    smaller term in binary order.  The rank filter lets Spark keep only the
    top n per cluster in each task before the shuffle.
    """
    order = Window.partitionBy("cluster_id").orderBy(
        F.round("weight", RANK_DECIMALS).desc(), F.col("term").asc())
    return (centroids.where(F.col("term").isNotNull() & (F.col("weight") != 0))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("cluster_id", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def report_terms(centroids: DataFrame, n: int = 10) -> DataFrame:
    """(cluster_id, terms): the top n terms listed weakest first, strongest last."""
    return (top_terms(centroids, n)
            .groupBy("cluster_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "term")), asc=False).alias("t"))
            .select("cluster_id", F.transform("t", lambda x: x["term"]).alias("terms")))


def cluster_table(assigned: DataFrame, centroids: DataFrame, n_terms: int = 10,
                  dist_col: str = "sq_dist") -> DataFrame:
    """(cluster_id, size, error, terms), sizes and terms matched by cluster id."""
    return (cluster_stats(assigned, dist_col)
            .join(report_terms(centroids, n_terms), "cluster_id", "left")
            .select(F.col("cluster_id").cast("int").alias("cluster_id"),
                    F.col("size").cast("long").alias("size"),
                    F.col("error").cast("double").alias("error"),
                    F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


def build_report(algorithm: str, assigned: DataFrame, centroids: DataFrame,
                 n_terms: int = 10, dist_col: str = "sq_dist") -> DataFrame:
    """One row: algorithm, WSSE and the clusters in ascending id.

    The clusters array holds at most k entries, so collecting it into one row
    is bounded by the parameter, not by the data.
    """
    table = cluster_table(assigned, centroids, n_terms, dist_col)
    entries = F.struct(F.col("cluster_id").alias("id"), "size", "error", "terms")
    return (table.agg(F.sort_array(F.collect_list(entries)).alias("clusters"))
            .select(F.lit(algorithm).alias("algorithm"),
                    F.aggregate("clusters", F.lit(0.0), lambda acc, c: acc + c["error"])
                    .alias("WSSE"),
                    "clusters"))


def flatten_report(report: DataFrame) -> DataFrame:
    """One row per cluster: algorithm, wsse, cluster_id, size, error, terms."""
    return (report.select("algorithm", F.col("WSSE").alias("wsse"), F.inline("clusters"))
            .select("algorithm", "wsse", F.col("id").alias("cluster_id"), "size",
                    "error", "terms"))


def silhouettes(features: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, cluster_id, silhouette) from squared distances, without pairs of documents.

    The mean squared distance from a document to a cluster is its squared distance
    to the cluster's mean plus the cluster's own mean squared error, so each document
    is only compared with one row per cluster.  A document alone in its cluster, or
    in the only cluster, has 0.
    """
    means = materialize(update_centroids(features, labels), "cluster-means")
    own = F.col("own_id") == F.col("cluster_id")
    pairs = materialize(distances(features, means).join(
        labels.select("doc_id", F.col("cluster_id").alias("own_id")), "doc_id"), "cluster-distances")
    # One row per cluster.
    sizes = pairs.where(own).groupBy("cluster_id").agg(F.count("*").alias("n"), F.sum("dist").alias("error"))
    mean = F.col("dist") + F.col("error") / F.col("n")
    within = F.when(F.col("n") > 1, mean * F.col("n") / (F.col("n") - 1))
    judged = (pairs.join(F.broadcast(sizes), "cluster_id").groupBy("doc_id", "own_id")
              .agg(F.max(F.when(own, within)).alias("a"), F.min(F.when(~own, mean)).alias("b")))
    value = F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))
    return judged.select("doc_id", F.col("own_id").alias("cluster_id"),
                         F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.coalesce(value, F.lit(0.0)))
                         .otherwise(0.0).alias("silhouette"))


def judge_clusters(features: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: clusters with members, size of the largest, and mean silhouette of all documents."""
    per_cluster = silhouettes(features, labels).groupBy("cluster_id").agg(F.count("*").alias("n"), F.sum("silhouette").alias("sum"))
    return per_cluster.agg(F.count("*").cast("int").alias("clusters"), F.max("n").alias("largest"),
                           (F.sum("sum") / F.sum("n")).alias("silhouette"))
