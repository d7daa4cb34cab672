"""Corpus statistics and the vocabulary.

Corpus-wide aggregations group by term.  Their partial (map-side) aggregation
collapses a hot term to one row per map task before the shuffle, so a term
held by most documents does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def corpus_stats(tokens: DataFrame) -> DataFrame:
    """One row: n_docs, n_terms (exact distinct tokens), n_tokens."""
    per_doc = tokens.agg(F.count("*").alias("n_docs"),
                         F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens"))
    n_terms = vocabulary(tokens).agg(F.count("*").alias("n_terms"))
    return per_doc.select(
        "n_docs", n_terms.select("n_terms").scalar().alias("n_terms"), "n_tokens")


def vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct terms of the corpus: (term)."""
    return tokens.select(F.explode("tokens").alias("term")).distinct()


def corpus_term_counts(counts: DataFrame) -> DataFrame:
    """Total occurrences of each term: term_counts -> (term, total)."""
    return counts.groupBy("term").agg(F.sum("weight").cast("long").alias("total"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Documents holding each term: term_counts -> (term, df)."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def index_vocabulary(vocab: DataFrame, *order: Column | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dense ids 0..V-1 in binary term order, or in another: (term) -> (term, term_id).

    Columns named in ``keep`` follow.

    Terms are range-partitioned and sorted within each partition, so no single
    task sorts the whole vocabulary.  The partitions are materialised once
    (range bounds come from a sample and must not change between the two
    passes), their sizes give each partition's starting offset, and a term's
    id is its offset plus its position in the partition.
    """
    from lexicluster.session import materialize

    order = order or ("term",)
    ranged = materialize(vocab.repartitionByRange(*order)
                         .sortWithinPartitions(*order)
                         .select("term", *keep,
                                 F.spark_partition_id().alias("part"),
                                 F.monotonically_increasing_id().alias("mono")),
                         "vocab-ranges")
    # One row per partition: bounded by the partition count, not the data.
    sizes = (ranged.groupBy("part")
             .agg(F.count("*").alias("rows"), F.min("mono").alias("first_mono")))
    offsets = sizes.select(
        "part", "first_mono",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("offset"))
    return (ranged.join(F.broadcast(offsets), "part")
            .select("term",
                    (F.col("offset") + F.col("mono") - F.col("first_mono"))
                    .cast("int").alias("term_id"), *keep))


def doc_term_sets(counts: DataFrame, vocab_index: DataFrame) -> DataFrame:
    """(doc_id, term_ids): the sorted distinct term ids of each document."""
    return (counts.select("doc_id", "term")
            .join(vocab_index, "term")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("term_id")).alias("term_ids")))
