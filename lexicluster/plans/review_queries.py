"""Named jobs over the raw review records and their change feed.

They prepare the corpus from raw reviews (latest version of each review,
cleaned, long enough), check records and corpus lines, merge the change feed
into the current reviews, and cluster the reviews end to end.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.operators import approx
from lexicluster.operators import kmeans as km
from lexicluster.operators import report as rep
from lexicluster.operators import reviews as rv
from lexicluster.plans.features import pack_tokens
from lexicluster.session import materialize, new_output_path, work_dir
from lexicluster.sources.corpus import CORPUS_SCHEMA, write_text_lines
from lexicluster.sources.records import (read_businesses, read_reviewers, read_reviews,
                                         read_updates)

K = 5
ITERATIONS = 20


def _path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_reviews(spark, _path(base_dir, "reviews"))


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_updates(spark, _path(base_dir, "review_updates"))


# ---------------------------------------------------------------- records


def extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """(review_id, date, text) of every review version."""
    return rv.extract_text(reviews(spark, base_dir))


def review_dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of every review, all columns unchanged."""
    return rv.latest_versions(reviews(spark, base_dir))


def review_validation(spark: SparkSession, base_dir: str, output_path: str | None = None,
                      passed_path: str | None = None) -> DataFrame:
    """Quarantine table of bad review records, written as Parquet and returned; the other records are written too."""
    checked = materialize(rv.check_reviews(reviews(spark, base_dir),
                                           read_businesses(spark, _path(base_dir, "businesses")),
                                           read_reviewers(spark, _path(base_dir, "reviewers"))), "checked-reviews")
    rv.passed(checked).write.parquet(passed_path or new_output_path(spark, "passed-reviews"))
    out = output_path or new_output_path(spark, "quarantine")
    rv.quarantined(checked).write.parquet(out)
    return spark.read.parquet(out)


def prepare_corpus(spark: SparkSession, base_dir: str,
                   output_path: str | None = None) -> DataFrame:
    """Prepared corpus (review_id, value), also written as text, one review per line."""
    corpus = rv.prepared_corpus(reviews(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    out = output_path or new_output_path(spark, "prepared-corpus")
    write_text_lines(corpus, out)
    return corpus


def corpus_line_checks(spark: SparkSession, base_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Lines of the prepared corpus that break its promise, written to their own table."""
    lines = spark.read.schema(CORPUS_SCHEMA).parquet(_path(base_dir, "review_lines"))
    failing = rv.corpus_line_checks(lines)
    out = output_path or new_output_path(spark, "line-checks")
    failing.write.parquet(out)
    return spark.read.parquet(out)


def approx_corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    from lexicluster.plans.corpus_queries import kept_in_place

    return approx.approx_corpus_stats(kept_in_place(spark, base_dir))


def approx_frequent_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    from lexicluster.plans.corpus_queries import kept_in_place

    return approx.frequent_terms(kept_in_place(spark, base_dir))


# ---------------------------------------------------------------- change feed


def review_upsert_merge(spark: SparkSession, base_dir: str,
                        table_path: str | None = None) -> DataFrame:
    """Merge the change feed into the current reviews table and return it.

    The current table (latest version of each review) is written first; the
    merge then commits the next version of the same table folder.
    """
    from lexicluster.sources.table import VersionedTable

    table = VersionedTable(spark, table_path or new_output_path(spark, "reviews-table"), key="review_id")
    if table.latest_version() is None:
        table.commit(rv.start_tracking(rv.latest_versions(reviews(spark, base_dir))))
    table.merge(updates(spark, base_dir), rv.apply_changes)
    return rv.current_rows(table.read())


def review_history(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Every version of each review with the time it was valid, written as a table."""
    out = output_path or new_output_path(spark, "review-history")
    rv.history(reviews(spark, base_dir), updates(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- clustering


def _cluster_reviews(spark: SparkSession, corpus: DataFrame, init: DataFrame | None = None):
    work_dir(spark)
    # The texts are clean and long enough, their words one space apart.
    tokens = corpus.select(F.col("review_id").alias("doc_id"), F.split("value", " ").alias("tokens"))
    packed = pack_tokens(tokens, "tfidf_ln", init)
    result = km.kmeans(packed, K, ITERATIONS, init=init)
    packed.docs.unpersist()
    return result, rep.build_report(rep.ALGORITHM_LABELS["T"], result.assigned,
                                    result.centroids)


def cluster_reviews_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reviews -> prepared corpus (written) -> mode-T report (written)."""
    from lexicluster.sources.report_io import write_report

    corpus = prepare_corpus(spark, base_dir)
    _, report = _cluster_reviews(spark, corpus)
    report = materialize(report, "report")
    write_report(report, new_output_path(spark, "report-reviews"))
    return report


def cluster_star_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and businesses of each review cluster's members."""
    result, _ = _cluster_reviews(spark, prepare_corpus(spark, base_dir))
    latest = rv.latest_versions(reviews(spark, base_dir), ("review_id", "stars", "business_id"))
    members = (result.assigned.select(F.col("doc_id").alias("review_id"), "cluster_id")
               .join(latest.select("review_id", "stars", "business_id"), "review_id"))
    lo, hi = rv.STARS_RANGE
    valid = F.col("stars").between(lo, hi)
    per_cluster = members.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        F.count(F.when(valid, 1)).alias("rated"),
        F.avg(F.when(valid, F.col("stars"))).alias("avg_stars"))
    # Distinct businesses per cluster: (cluster, business) pairs first, so a
    # business holding many reviews collapses before the count.
    pairs = members.where(F.col("business_id").isNotNull()) \
        .select("cluster_id", "business_id").distinct()
    known = rv.key_set(read_businesses(spark, _path(base_dir, "businesses")), "business_id")
    per_business = (pairs.join(known, "business_id", "left")
                    .groupBy("cluster_id")
                    .agg(F.count("*").alias("businesses"),
                         F.count("known_business_id").alias("known_businesses")))
    return (per_cluster.join(per_business, "cluster_id", "left")
            .select(F.col("cluster_id").cast("int"), "size", "rated", "avg_stars",
                    F.coalesce("businesses", F.lit(0)).cast("long").alias("businesses"),
                    F.coalesce("known_businesses", F.lit(0)).cast("long")
                    .alias("known_businesses")))


def cluster_reviews(spark: SparkSession, base_dir: str) -> km.KMeansResult:
    """Centroids and members of the TF-IDF clusters of the prepared reviews; doc_id is the review_id."""
    return _cluster_reviews(spark, prepare_corpus(spark, base_dir))[0]


def recluster_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-cluster the merged reviews from the previous run's centroids, keeping ids."""
    return reports_around_merge(spark, base_dir)[1]


def reports_around_merge(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reports of the reviews and, with the same cluster ids, of the reviews after the change feed (written)."""
    from lexicluster.sources.report_io import write_report

    previous, before = _cluster_reviews(spark, prepare_corpus(spark, base_dir))
    merged = review_upsert_merge(spark, base_dir)
    refreshed = rv.prepared_corpus(merged, latest=False).persist(StorageLevel.MEMORY_AND_DISK)
    write_text_lines(refreshed, new_output_path(spark, "refreshed-corpus"))
    _, report = _cluster_reviews(spark, refreshed, init=previous.centroids)
    report = materialize(report, "report")
    write_report(report, new_output_path(spark, "report-refreshed"))
    return before, report


def cluster_category_profile(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The business categories most common among each review cluster's members.

    Members are the reviews of the end-to-end TF-IDF clustering; each member
    counts once for every category of its business (comma lists split and
    trimmed; businesses without categories add nothing).  One row per
    (cluster_id, rank) for the ``top`` categories by members, ties by
    category: (cluster_id, rank, category, reviews, share), share being
    reviews / cluster size.
    """
    from pyspark.sql import Window

    result, _ = _cluster_reviews(spark, prepare_corpus(spark, base_dir))
    latest = rv.latest_versions(reviews(spark, base_dir), ("review_id", "business_id"))
    members = result.assigned.select(F.col("doc_id").alias("review_id"), "cluster_id") \
        .join(latest, "review_id")
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("size"))
    businesses = read_businesses(spark, _path(base_dir, "businesses"))
    categories = (businesses.where(F.col("categories").isNotNull())
                  .select("business_id",
                          F.array_distinct(F.filter(
                              F.transform(F.split("categories", ","), lambda c: F.trim(c)),
                              lambda c: c != F.lit(""))).alias("categories"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    if categories.count() <= rv.MAX_BROADCAST_KEYS:
        categories = F.broadcast(categories)
    counts = (members.join(categories, "business_id")
              .select("cluster_id", F.explode("categories").alias("category"))
              .groupBy("cluster_id", "category").agg(F.count("*").alias("reviews")))
    order = Window.partitionBy("cluster_id").orderBy(F.col("reviews").desc(), F.col("category"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(F.broadcast(sizes), "cluster_id")
            .select(F.col("cluster_id").cast("int"), F.col("rank").cast("int"), "category",
                    F.col("reviews").cast("long"),
                    (F.col("reviews") / F.col("size")).alias("share")))
