"""The review change feed read as a stream.

Progress lives in each query's checkpoint folder, so a stopped job restarts
after the last committed micro-batch.  Sinks are idempotent per batch id (a
replayed batch rewrites the same output), which together with the
checkpoint gives each change exactly one effect.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.functions.text import clean_text, tokenize
from lexicluster.operators import kmeans as km
from lexicluster.operators import reviews as rv
from lexicluster.operators.features import max_norm_tf, term_counts
from lexicluster.operators.prepare import MIN_WORDS
from lexicluster.sources.records import UPDATE_SCHEMA
from lexicluster.sources.table import VersionedTable

# A state store that keeps its state on local disk instead of the JVM heap,
# for feeds whose keys outgrow executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store meanwhile, unless the session already chose another."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current and not current.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current:
            spark.conf.set(key, current)
        else:
            spark.conf.unset(key)


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a streaming DataFrame: Parquet files of ``folder``.

    ``file_glob`` picks the feed's files when the folder holds other tables;
    ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(batch_fn)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def merge_feed_stream(spark: SparkSession, feed: DataFrame, table: VersionedTable,
                      checkpoint: str) -> None:
    """Upsert each micro-batch of changes into the merge table.

    Each batch turns the latest version into the next one; of a table with a key
    it rewrites only the buckets that its changes fall into.  Since applying
    changes is idempotent and order-free, a replayed batch changes nothing,
    a second feed adds to what the first one left, and the final table equals
    the one-shot merge.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, rv.apply_changes)

    _run(feed, merge_batch, checkpoint)


def upserts_with_tokens(feed: DataFrame) -> DataFrame:
    """Distinct upsert changes with text, and their cleaned tokens."""
    return (feed.dropDuplicates(["update_id"])
            .where((F.col("op") == "upsert") & F.col("text").isNotNull())
            .select("update_id", "review_id", "event_at",
                    tokenize(clean_text("text")).alias("tokens")))


def assign_feed_stream(spark: SparkSession, feed: DataFrame, idf_table: DataFrame,
                       centroids: DataFrame, output_path: str, checkpoint: str) -> None:
    """Label each long-enough upsert with its nearest batch-model centroid.

    Each micro-batch is scored with the batch operators: tf over all the
    change's tokens, then the model's idf (terms outside its vocabulary drop
    out), then the nearest centroid by the usual tie rule.  Output is written
    per batch id, so a replayed batch replaces its own rows.
    """
    summary = km.summarize_centroids(centroids)
    idf_side = idf_table.select("term", "idf")
    if idf_side.count() <= km.MAX_BROADCAST_TERMS:
        idf_side = F.broadcast(idf_side)
    changes = upserts_with_tokens(feed).where(F.size("tokens") > MIN_WORDS)

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.col("update_id").alias("doc_id"), "review_id", "tokens")
        tf = max_norm_tf(term_counts(docs.select("doc_id", "tokens")))
        features = (tf.join(idf_side, "term")
                    .select("doc_id", "term", (F.col("weight") * F.col("idf")).alias("weight")))
        # A change whose every term is outside the vocabulary is the zero vector.
        unknown = docs.select("doc_id").join(features.select("doc_id").distinct(), "doc_id",
                                             "left_anti")
        features = features.unionByName(
            unknown.select("doc_id", F.lit(None).cast("string").alias("term"),
                           F.lit(0.0).alias("weight")))
        labels = km.assign(features, centroids, summary=summary)
        (labels.join(docs.select("doc_id", "review_id"), "doc_id")
         .select(F.col("doc_id").alias("update_id"), "review_id", "cluster_id", "sq_dist")
         .write.mode("overwrite").parquet(os.path.join(output_path, f"batch={batch_id:08d}")))

    _run(changes, score, checkpoint)


def daily_term_df_stream(spark: SparkSession, feed: DataFrame, table: VersionedTable,
                         checkpoint: str) -> None:
    """Per (UTC day of event_at, term): distinct reviews whose changes hold the term.

    The stream keeps, in its state store, each (day, term, review) once and
    the running count per (day, term); every micro-batch emits the counts it
    changed and they replace the stored ones.  Without a watermark no late
    change is dropped, so the state holds every day seen.
    """
    # Whole days since 1970 in UTC, whatever the session's time zone.
    day = F.floor(F.unix_seconds("event_at") / 86400)
    triples = (upserts_with_tokens(feed)
               .select(F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")).alias("day"), "review_id",
                       F.explode(F.array_distinct("tokens")).alias("term"))
               .dropDuplicates(["day", "term", "review_id"]))
    counts = triples.groupBy("day", "term").agg(F.count("*").alias("reviews"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = table.latest_version()
        base = None if latest is None else table.read(min(batch_id, latest))
        changed = batch.select("day", "term", F.col("reviews").cast("long"))
        merged = changed if base is None else (
            base.join(changed.select("day", "term"), ["day", "term"], "left_anti")
            .unionByName(changed))
        table.commit(merged, version=batch_id + 1)

    with rocksdb_state(spark):
        _run(counts, upsert, checkpoint, output_mode="update")
