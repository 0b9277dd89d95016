"""Test every built-in query against its reference SQL, where available, and on empty tables."""

import duckdb
import pytest

from tests.datasets import sort_rows
from tricorne.queries import (
    feeds_sql,
    files_sql,
    sampling_sql,
    streams_sql,
    triangles_sql,
)
from tricorne.queries.catalog import QUERIES
from tricorne.sources.tables import SCHEMAS

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (feeds_sql, files_sql, triangles_sql, sampling_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Expected results on empty tables for queries without reference SQL. Those not listed return no rows.
EMPTY_INPUT_RESULTS = {
    "edge_file_to_estimate": [(0, 0, 0, 0, 0, 1.0, 0)],
    "triangle_estimate": [(0, 0, 0, 1.0, 0, 0)],
    "estimate_confidence": [(0, 1.0, [0.0] * 10, 0.0, 0.0)],
    "sparsified_triangle_estimate": [(0, 0, 0, 0)],
    "rewired_triangle_baseline": [(trial, 0, 0, 0, 0, None) for trial in range(5)],
    "capacity_sweep": [
        (percent, 3, 1.0, 0, 0.0, 0, None) for percent in (5, 10, 20, 50, 100)
    ],
}


def assert_matches_sql(result, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{result.data_dir}/{table}.parquet").create_view(
                table
            )
        relation = connection.sql(SQL_BY_QUERY[query_name])
        columns = relation.columns
        expected = sort_rows(relation.fetchall())
    assert result.columns == columns
    assert result.rows == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


@pytest.mark.parametrize("query", [QUERIES[name] for name in SQL_BY_QUERY])
@pytest.mark.parametrize("data", ["small", "odd", "odd as if large"])
def test_matches_sql(result, query):
    assert_matches_sql(result, query.__name__)


@pytest.mark.parametrize("query", QUERIES.values())
@pytest.mark.parametrize("data", ["empty"])
def test_empty_tables(result, query):
    if query.__name__ in SQL_BY_QUERY:
        assert_matches_sql(result, query.__name__)
    else:
        assert result.rows == EMPTY_INPUT_RESULTS.get(query.__name__, [])
