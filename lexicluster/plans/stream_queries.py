"""Named streaming jobs: the change feed read as a stream until it is drained."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.operators import features as feat
from lexicluster.operators import kmeans as km
from lexicluster.operators import reviews as rv
from lexicluster.plans.features import materialize_features
from lexicluster.session import is_folder, materialize, new_output_path, work_dir
from lexicluster.sources.records import read_reviews
from lexicluster.sources.table import VersionedTable
from lexicluster.streaming import feed as fs

K = 5
ITERATIONS = 20


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed, whether the table is one file or a folder of files."""
    path = os.path.join(base_dir, "review_updates.parquet")
    return fs.read_feed(spark, path) if is_folder(spark, path) else fs.read_feed(spark, base_dir, "review_updates.parquet")


def review_feed_stream_merge(spark: SparkSession, base_dir: str,
                             table_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Keep the reviews table current from the change feed read as a stream.

    Run again with the same table and checkpoint folders, it resumes after
    the last committed micro-batch.
    """
    table = VersionedTable(spark, table_path or new_output_path(spark, "reviews-stream"), key="review_id")
    if table.latest_version() is None:
        base = rv.latest_versions(read_reviews(spark, os.path.join(base_dir, "reviews.parquet")))
        table.commit(rv.start_tracking(base), version=0)
    fs.merge_feed_stream(spark, _feed(spark, base_dir), table,
                         checkpoint or new_output_path(spark, "reviews-stream-checkpoint"))
    return rv.current_rows(table.read())


def batch_model(spark: SparkSession, base_dir: str):
    """Final mode-T centroids of the prepared corpus and its ln idf table."""
    from lexicluster.plans.corpus_queries import kept

    work_dir(spark)
    tokens = kept(spark, base_dir)
    features = materialize_features(tokens, "tfidf_ln")
    result = km.kmeans(features, K, ITERATIONS)
    counts = feat.term_counts(tokens)
    idf_table = materialize(feat.idf(counts, tokens.count(), "e"), "idf")
    return result.centroids, idf_table


def stream_assign_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of the batch model for each long-enough review edit on the feed."""
    centroids, idf_table = batch_model(spark, base_dir)
    out = new_output_path(spark, "stream-assign")
    fs.assign_feed_stream(spark, _feed(spark, base_dir), idf_table,
                          centroids, out, new_output_path(spark, "stream-assign-checkpoint"))
    return (spark.read.parquet(out)
            .select(F.col("update_id").cast("long"), "review_id",
                    F.col("cluster_id").cast("int"), "sq_dist"))


def stream_term_df_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily document frequency of terms in the review text arriving on the feed."""
    table = VersionedTable(spark, new_output_path(spark, "term-df-daily"))
    fs.daily_term_df_stream(spark, _feed(spark, base_dir), table,
                            new_output_path(spark, "term-df-daily-checkpoint"))
    if table.latest_version() is None:
        return spark.createDataFrame([], "day date, term string, reviews long")
    return table.read()
