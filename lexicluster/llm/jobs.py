"""Named jobs of this subpackage: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.llm import (
    decontamination,
    filter_audit,
    language_model,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    repeats,
    sharding,
    token_alignment,
    toxicity,
)

SHARDS = 40


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a weighted mix of all documents takes from each of them."""
    return mixing.mix_plan(spark.read.parquet(f"{tables}/documents.parquet"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document after a full random shuffle into 40 shards."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    text = F.col("doc.text")
    return sharding.shard(docs, SHARDS).select(
        "doc.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(sharding.RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, ~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike to 80 percent."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), n=2)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents, one row for each document and item."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.find_benchmark_leaks(docs, items).select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    scored = language_model.score_texts(docs, F.coalesce(remainder != 0, F.lit(True)))
    return scored.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))


def find_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of three common phrases."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = licences.find_licences(docs, licences.licence_index(docs)).select("doc_id", "licences.*")
    places = F.filter("matches", lambda m: m["template"] < len(licences.PHRASES))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return found.withColumn("places", places).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"), F.array_max("places.first_word").alias("last_word"),
        labels(F.col("places")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove in every order, for each language."""
    return filter_audit.audit(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))


def align_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return token_alignment.link_statistics(docs, token_alignment.default_tokenizers())
