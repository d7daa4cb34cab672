"""Build and materialise clustering features from a corpus.

These are the eager counterparts of the lazy operators: the feature table an
iterative job reads many times is computed once and persisted.  Clustering reads
packed documents, which ``pack_tokens`` makes where the texts are read;
``materialize_features`` gives the long form, kept on the doc_id partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.operators import features as feat
from lexicluster.operators.kmeans import MAX_BROADCAST_TERMS
from lexicluster.operators.packed import (MAX_LOOKUP_TERMS, SEPARATOR, Packed, documents_of_terms, frequencies_in_place, pack,
                                          weigh_in_place, words_joined)
from lexicluster.session import materialize

FEATURE_KINDS = ("counts", "tfidf_ln", "tfidf_log10", "tfidf_ln_l2")


def pack_tokens(tokens: DataFrame, kind: str, other_terms: DataFrame | None = None,
                max_lookup_terms: int = MAX_LOOKUP_TERMS) -> Packed:
    """The same features as ``materialize_features`` gives, packed as ``pack`` does, where the texts are read.

    ``tokens`` need no partitioning; they are written once and read in several passes.  Where several rows share a doc_id,
    the long form is packed.
    """
    if kind not in FEATURE_KINDS:
        raise ValueError(f"unknown feature kind {kind!r}; expected one of {FEATURE_KINDS}")
    texts = materialize(words_joined(tokens), "words")
    rows, most = (texts.groupBy("doc_id").agg(F.count("*").alias("n"))
                  .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first())
    if most <= 1:
        idf = terms = materialize(feat.idf_of(documents_of_terms(texts), rows, "10" if kind == "tfidf_log10" else "e"), "idf")
        if other_terms is not None:
            others = other_terms.select("term").where("term IS NOT NULL").distinct()
            terms = terms.join(others, "term", "full")
        return weigh_in_place(texts, terms, kind != "counts", kind == "tfidf_ln_l2", max_lookup_terms)._replace(idf=idf)
    tokens = texts.select("doc_id", F.split("words", SEPARATOR).alias("tokens"))
    return pack(materialize_features(tokens.repartition("doc_id"), kind), other_terms)


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Max-normalised term frequencies (doc_id, term, weight) of (doc_id, tokens).

    Documents are counted where they are read, without sorting or moving them.
    Only if several rows share a doc_id are these brought together first.
    """
    if tokens.groupBy("doc_id").count().where("count > 1").isEmpty():
        return frequencies_in_place(tokens)
    return feat.max_norm_tf(feat.term_counts(tokens.repartition("doc_id")))


def materialize_features(tokens: DataFrame, kind: str,
                         max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Long-form features of a doc_id-partitioned token table, persisted.

    The result is hash-partitioned by doc_id and sorted by doc_id within
    each partition.

    For TF-IDF, the IDF table is computed first and its row count checked: up
    to ``max_broadcast_terms`` terms it is broadcast, so the document side
    never leaves its doc_id partitioning; beyond that it is joined by a
    shuffle on term and the result is repartitioned by doc_id again.
    """
    if kind not in FEATURE_KINDS:
        raise ValueError(f"unknown feature kind {kind!r}; expected one of {FEATURE_KINDS}")
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    counts = feat.term_counts(tokens)
    if kind == "counts":
        return counts.sortWithinPartitions("doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    return weigh(counts, tokens.count(), kind, max_broadcast_terms)


def weigh(counts: DataFrame, n_docs: int, kind: str,
          max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """TF-IDF features of ``n_docs`` documents from their term counts, persisted as above."""
    base = "10" if kind == "tfidf_log10" else "e"
    idf_table = feat.idf(counts, n_docs, base).persist(StorageLevel.MEMORY_AND_DISK)
    n_terms = idf_table.count()
    small = n_terms <= max_broadcast_terms
    features = feat.tfidf(counts, F.broadcast(idf_table) if small else idf_table)
    if not small:
        features = features.repartition("doc_id")
    if kind == "tfidf_ln_l2":
        features = feat.l2_normalize(features)
    # Sorted by document within each partition, so per-document windows over
    # the cached table need no sort of their own.
    return features.sortWithinPartitions("doc_id").persist(StorageLevel.MEMORY_AND_DISK)
