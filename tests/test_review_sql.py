"""Review-record jobs against their reference SQL in DuckDB."""

import os

import pytest

from lexicluster.plans import review_queries as rq
from lexicluster.plans import review_sql
from lexicluster.plans import stream_queries as sq
from tests.compare import assert_same_rows, duckdb_rows

FOLDERS = ("sf0.01", "odd")


def _job(name):
    return getattr(rq, name, None) or getattr(sq, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(review_sql.BY_QUERY))
def test_matches_reference_sql(spark, data_root, name, folder):
    # "odd" is the small copy of the tables with nulls, repeated rows and keys.
    base = os.path.join(data_root, folder)
    result = _job(name)(spark, base)
    cols, expected = duckdb_rows(base, review_sql.BY_QUERY[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    assert_same_rows(result.collect(), expected)
