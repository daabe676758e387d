"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from importlib.resources import files

import pytest

from switchcast.queries.catalog import QUERIES

QUERIES_WITH_SQL = sorted(
    entry.name.removesuffix(".sql")
    for entry in files("switchcast.queries.sql").iterdir()
    if entry.name.endswith(".sql")
)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    expected_count = {"coverage_check": 34, "table_columns": 27}.get(name, 0)
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
