"""Sparse features in long form: (doc_id, term, weight).

A document is the set of its rows; absent terms weigh 0.  On the
doc_id-partitioned kept corpus, the per-document steps below (counting, the
per-document maximum, norms) run without a shuffle.  Only the document
frequency groups by term.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame) -> DataFrame:
    """Bag of words: (doc_id, tokens) -> (doc_id, term, weight=count as double)."""
    return (tokens.select("doc_id", F.explode("tokens").alias("term"))
            .groupBy("doc_id", "term")
            .agg(F.count("*").cast("double").alias("weight")))


def terms_held(tokens: DataFrame) -> DataFrame:
    """(doc_id, term): every distinct term of every document, without a shuffle."""
    return tokens.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))


def max_norm_tf(counts: DataFrame) -> DataFrame:
    """tf = count / the document's largest count."""
    per_doc = Window.partitionBy("doc_id")
    return counts.select(
        "doc_id", "term",
        (F.col("weight") / F.max("weight").over(per_doc)).alias("weight"))


def _log(base: str | float, x):
    if base in ("e", "ln"):
        return F.log(x)
    if base in (10, "10", "log10"):
        return F.log10(x)
    return F.log(float(base), x)


def idf(counts: DataFrame, n_docs, base: str | float = "e") -> DataFrame:
    """Unsmoothed idf = log(N / df) for every term: (term, df, idf).

    ``n_docs`` is N as a column (for example a scalar subquery) or a number.
    A term in every document gets exactly 0.
    """
    return idf_of(counts.groupBy("term").agg(F.count("*").alias("df")), n_docs, base)


def idf_of(df: DataFrame, n_docs, base: str | float = "e") -> DataFrame:
    """The same from (term, df)."""
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    return df.select("term", "df", _log(base, n.cast("double") / F.col("df")).alias("idf"))


def n_docs_of(tokens: DataFrame):
    """N, the number of documents, as a scalar-subquery column."""
    return tokens.select(F.count("*")).scalar()


def tfidf(counts: DataFrame, idf_table: DataFrame) -> DataFrame:
    """weight = max-normalised tf x idf, zero weights kept, not length-normalised."""
    tf = max_norm_tf(counts)
    return (tf.join(idf_table.select("term", F.col("idf")), "term")
            .select("doc_id", "term", (F.col("weight") * F.col("idf")).alias("weight")))


def tfidf_from_tokens(tokens: DataFrame, base: str | float = "e") -> DataFrame:
    """TF-IDF features straight from (doc_id, tokens), with N = number of rows."""
    counts = term_counts(tokens)
    return tfidf(counts, idf(counts, n_docs_of(tokens), base))


def l2_normalize(features: DataFrame) -> DataFrame:
    """Scale each document to unit Euclidean length; all-zero documents stay 0."""
    per_doc = Window.partitionBy("doc_id")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(per_doc))
    return features.select(
        "doc_id", "term",
        F.coalesce(F.try_divide(F.col("weight"), norm), F.lit(0.0)).alias("weight"))


def to_sparse_arrays(features: DataFrame, vocab_index: DataFrame, doc_ids: DataFrame,
                     size) -> DataFrame:
    """Pack non-zero weights per document: (doc_id, size, indices, values).

    Every document of ``doc_ids`` gets a row, an all-zero one with empty arrays.
    ``size`` is V, as a column or a number.
    """
    size_col = size if not isinstance(size, int) else F.lit(size)
    packed = (features.where(F.col("weight") != 0)
              .join(vocab_index, "term")
              .groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("e")))
    return (doc_ids.join(packed, "doc_id", "left")
            .select("doc_id", size_col.cast("int").alias("size"),
                    F.coalesce(F.col("e.term_id"), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.col("e.weight"), F.array().cast("array<double>")).alias("values")))


def dense_counts(counts: DataFrame, doc_ids: DataFrame, terms: list[str]) -> DataFrame:
    """Dense count vectors with explicit zeros over a small, given vocabulary.

    ``terms`` is a short driver-side list (its length is the vector width);
    the result is (doc_id, values array<double>) in the order of ``terms``.
    """
    wanted = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    per_doc = (counts.where(F.col("term").isin(terms))
               .groupBy("doc_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("m")))
    return (doc_ids.join(per_doc, "doc_id", "left")
            .select("doc_id",
                    F.transform(wanted, lambda t: F.coalesce(F.col("m")[t], F.lit(0.0)))
                    .alias("values")))


LN10 = math.log(10.0)
