"""Approximate corpus statistics for corpora too large to count terms exactly."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count.  At 1 %
# the 5 % bound is five standard deviations away.
DISTINCT_RSD = 0.01


def approx_corpus_stats(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: n_docs and n_tokens exact, n_terms_approx from HyperLogLog++.

    The sketch aggregates per task and merges fixed-size registers, so no
    term is shuffled and memory does not grow with the vocabulary.
    """
    per_doc = tokens.agg(F.count("*").alias("n_docs"),
                         F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long")
                         .alias("n_tokens"))
    terms = (tokens.select(F.explode("tokens").alias("term"))
             .agg(F.approx_count_distinct("term", rsd).alias("n")))
    return per_doc.select(
        "n_docs", "n_tokens",
        F.greatest(terms.select("n").scalar(), F.lit(1)).cast("long").alias("n_terms_approx"))


def _local_heavy_terms(error: float):
    def run(batches):
        import pandas as pd

        # ``missed`` bounds how often a term may have come up before it was last counted from zero.
        counts, missed, n_docs = pd.Series(dtype="float64"), pd.Series(dtype="float64"), 0
        for pdf in batches:
            counts = counts.add(pdf["terms"].explode().dropna().value_counts(), fill_value=0)
            missed = missed.reindex(counts.index, fill_value=error * n_docs)
            n_docs += len(pdf)
            heavy = counts + missed > error * n_docs
            counts, missed = counts[heavy], missed[heavy]
        if n_docs:
            yield pd.DataFrame({"term": counts.index.astype(str), "local_df": counts.values.astype("int64"), "docs": 0})
            yield pd.DataFrame({"term": [None], "local_df": [0], "docs": [n_docs]})
    return run


def frequent_terms(tokens: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Terms held by at least ``support`` of the documents: (term, df_approx).

    One pass over the corpus.  Each task counts the terms of its own n_p
    documents and, after every batch, forgets those that cannot have reached
    error * n documents of the n read so far, so it holds about 1 / error
    terms per term of a document, whatever n_p.  A count misses at most
    error * n_p documents and never has too many, so summing them
    underestimates df by at most error * N.  Listing the terms whose estimate
    reaches (support - error) * N therefore includes every term with
    df >= support * N, excludes every term below (support - error) * N, and
    gives each within error * N.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    distinct = tokens.select(F.array_distinct("tokens").alias("terms"))
    summaries = distinct.mapInPandas(_local_heavy_terms(error),
                                     "term string, local_df long, docs long")
    summaries = summaries.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = summaries.select(F.sum("docs")).scalar()
    return (summaries.where(F.col("term").isNotNull())
            .groupBy("term").agg(F.sum("local_df").alias("df_approx"))
            .where(F.col("df_approx") >= F.lit(support - error) * n_docs))
