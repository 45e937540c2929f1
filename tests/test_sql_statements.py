"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import sys

import pytest

from tests.compare import assert_tables_equal, run_sql, run_queries_concurrently
from tests.samples import EdgeCaseWarehouse
from textgate.queries.catalog import discover_queries

QUERIES = discover_queries()
STATEMENT_NAMES = {name: f"{name.upper()}_SQL" for name in QUERIES} | {
    "describe_columns": "COLUMN_PROFILE_SQL",
    "load_and_profile": "COLUMN_PROFILE_SQL",
    "register_and_promote": "MERGED_REGISTRY_SQL",
    "write_results": "STORED_METRICS_SQL",
}
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], STATEMENT_NAMES[name], None)
    )
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def warehouse(request, spark, tiny_data, tmp_path_factory):
    if request.param == "sample":
        return tiny_data
    return EdgeCaseWarehouse(seed=1).write(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(spark, warehouse):
    return run_queries_concurrently(spark, warehouse, STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, warehouse, name):
    assert_tables_equal(results[name].result(), run_sql(warehouse, STATEMENTS[name]))
