"""Physical-plan properties the jobs rely on to scale."""

import os
import time

import pytest

from lexicluster.operators import features as feat
from lexicluster.operators import kmeans as km
from lexicluster.operators import packed
from lexicluster.operators import report as rep
from lexicluster.operators.prepare import kept_corpus
from lexicluster.plans import corpus_queries as cq
from lexicluster.plans.features import materialize_features
from lexicluster.sources.corpus import read_corpus


def _plan(spark, df):
    name = f"plan_{int(time.time() * 1e6)}"
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN SELECT * FROM {name}").collect()[0][0]


def _part(plan, start, end):
    return plan[plan.index(start):plan.index(end)] if end in plan else plan[plan.index(start):]


@pytest.fixture(scope="module")
def lines_path(data_root):
    return os.path.join(data_root, "sf0.01", "review_lines.parquet")


def test_scan_reads_only_id_and_text(spark, lines_path):
    plan = _plan(spark, read_corpus(spark, lines_path))
    assert "ReadSchema: struct<line_no:bigint,value:string>" in plan


def test_per_document_steps_share_one_shuffle(spark, lines_path):
    # Tables cached by other tests would be substituted into this plan.
    spark.catalog.clearCache()
    tokens = kept_corpus(read_corpus(spark, lines_path))
    tf = feat.max_norm_tf(feat.term_counts(tokens))
    norms = tf.groupBy("doc_id").sum("weight")
    plan = _plan(spark, norms)
    # Only the repartition by doc_id moves data: counting, the per-document
    # maximum and the norm reuse its partitioning.
    assert plan.count("Exchange") == 1
    assert "REPARTITION_BY_COL" in plan


@pytest.mark.parametrize("job", ["vocabulary", "document_frequency", "idf_ln", "corpus_term_counts", "corpus_stats"])
def test_corpus_statistics_do_not_move_documents(spark, data_root, job):
    spark.catalog.clearCache()
    plan = _plan(spark, getattr(cq, job)(spark, os.path.join(data_root, "sf0.01")))
    assert "REPARTITION" not in plan and "hashpartitioning(doc_id" not in plan


def test_lloyd_round_shuffles_only_sums(spark, lines_path):
    features = materialize_features(kept_corpus(read_corpus(spark, lines_path)), "counts")
    docs = packed.pack(features)
    rnd = km.next_round(*km._start(docs, 3, 1, None), docs.n_terms, packed.MAX_MODEL_BYTES)
    plan = _plan(spark, packed.shared_sums(docs, rnd.model(), 3))
    above_documents = plan[:plan.index("InMemoryRelation")]
    # The one shuffle of the round is the partially aggregated one on term; documents stay where they are.
    assert above_documents.count("Exchange") == 1 and "Exchange hashpartitioning(term_id" in above_documents
    assert "partial_sum" in above_documents and "Sort [" not in above_documents
    docs.docs.unpersist()


def test_top_terms_limits_each_task_before_the_shuffle(spark):
    c = spark.range(200).selectExpr("cast(id % 3 as int) as cluster_id",
                                    "cast(id as string) as term", "cast(id as double) as weight")
    plan = _plan(spark, rep.top_terms(c, 10))
    # Lower operators print later: the partial limit sits below the exchange.
    assert plan.index("Exchange hashpartitioning(cluster_id") < plan.index(", Partial")
