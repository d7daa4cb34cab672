"""Each corpus job against its reference SQL in DuckDB, on two table folders."""

import os

import pytest

from lexicluster.plans import corpus_queries as cq
from lexicluster.plans import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

FOLDERS = ("sf0.01", "odd")

CASES = sorted(reference_sql.BY_QUERY)


def _folder(data_root, name):
    # "odd" is the small copy of the tables with nulls, repeated rows and keys.
    return os.path.join(data_root, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, folder):
    base = _folder(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no table folder {base}")
    result = getattr(cq, name)(spark, base)
    cols, expected = duckdb_rows(base, reference_sql.BY_QUERY[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    assert_same_rows(result.collect(), expected)
