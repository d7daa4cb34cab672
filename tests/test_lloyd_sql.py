"""The k-means jobs against a recursive DuckDB statement of the same loop."""

import os

import pytest

from lexicluster.plans import corpus_queries as cq
from lexicluster.plans import document_queries as dq
from lexicluster.plans import lloyd_sql
from tests.compare import assert_same_rows, duckdb_rows

FOLDERS = ("sf0.01", "odd")

# Jobs also run on the odd-rows copy; the rest run on sf0.01 only.
ON_ODD = {"kmeans_tfidf", "kmeans_counts", "cluster_report", "wsse_by_round",
          "cluster_star_profile", "stream_assign_reviews"}


def _job(name):
    from lexicluster.plans import review_queries as rq

    from lexicluster.plans import stream_queries as sq

    return (getattr(cq, name, None) or getattr(dq, name, None) or getattr(rq, name, None)
            or getattr(sq, name))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(lloyd_sql.BY_QUERY))
def test_matches_recursive_sql(spark, data_root, name, folder):
    # "odd" is the small copy of the tables with nulls, repeated rows and keys.
    if folder != "sf0.01" and name not in ON_ODD:
        pytest.skip("run on sf0.01 only")
    base = os.path.join(data_root, folder)
    result = _job(name)(spark, base)
    cols, expected = duckdb_rows(base, lloyd_sql.BY_QUERY[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    assert_same_rows(result.collect(), expected, rel=1e-7, abs_=1e-6)


def _flat_job(name):
    from lexicluster.plans import review_queries as rq

    return getattr(cq, name, None) or getattr(rq, name)


@pytest.mark.parametrize("name", sorted(lloyd_sql.FLAT_REPORTS))
def test_reports_match_recursive_sql(spark, data_root, name):
    from lexicluster.operators.report import flatten_report

    base = os.path.join(data_root, "sf0.01")
    report = _flat_job(name)(spark, base)
    assert report.count() == 1
    cols, expected = duckdb_rows(base, lloyd_sql.FLAT_REPORTS[name])
    assert_same_rows(flatten_report(report).collect(), expected, rel=1e-7, abs_=1e-6)
