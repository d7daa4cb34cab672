"""Prepares the documents of a training corpus in five stages.

Each stage reads what the one before it kept: toxic texts go, one document of
each group of near-duplicates stays, texts that hold benchmark items go, sources
are mixed to their weights, and the mix is shuffled into shards.  The folder of
tables holds ``documents``, ``labels`` and ``benchmark``.

Every stage keeps all columns it is given, whatever their names, and takes empty
tables.  Null and empty texts are clean documents of no words; repeated rows and
rows that share a doc_id, or have none, are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from lexicluster.session import materialize

SHARDS = 40


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, with as many underscores as it takes to differ from the columns of ``docs``."""
    while name.lower() in (column.lower() for column in docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, F.lit(True)))
    scored = toxicity.score_texts(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near-duplicates, the first in the table, and every other row."""
    row = _free_name("row", docs)
    # Written with their numbers, which a second reading of the table might deal out anew.
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicates.near_duplicates(docs.select(F.col(row).alias("doc_id"), "text")).where(~F.col("kept"))
    return docs.join(copies.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.find_benchmark_leaks(docs.select(F.struct("*").alias("doc"), "text"), items)
    return found.where(F.size("leaks") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard and their slot in it, as ``shard_`` and ``slot_`` where they have such columns already."""
    places = [F.col(name).alias(_free_name(name, docs)) for name in ("shard", "slot")]
    return sharding.shard(docs, SHARDS).select("doc.*", *places)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
