"""Tests that compare the built-in queries with their DuckDB reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from heedwise.queries.catalog import QUERIES
from heedwise.queries.sql import load_duckdb_sql, list_sql_files
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_files()]

# Queries that return results even for empty input, or that read back their own output.
DEFINED_WHEN_EMPTY = [
    "analysis_run_all_markets",
    "analysis_run_each_market",
    "ingest_audit",
    "ingest_run_report",
    "kpi_overall",
    "kpi_restatement_as_of",
    "kpi_suite",
    "outcome_funnel",
    "owner_audit",
    "refresh_kpi_counts",
    "republish_one_market",
]


def compare_all(spark, data_dir, query_names) -> dict[str, Future]:
    """Run the comparisons concurrently, since each leaves most cores idle. ``Future.result()`` re-raises failures."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)), load_duckdb_sql(name), data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


def get_selected_query_names(request, test_func):
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]


def test_sql_file_directory_matches_query_module():
    for name, path in list_sql_files().items():
        if path.parent.name != "shared":
            assert QUERIES[name].__module__ == f"heedwise.queries.{path.parent.name}"
