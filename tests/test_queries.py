"""Compare built-in queries with their reference SQL on malformed and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlake.cli import get_builtin_queries
from tests.comparison import STATEMENTS, assert_matches_sql

QUERIES = get_builtin_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, empty_data):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    data_dirs = {"odd": odd_data, "empty": empty_data}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]),
            STATEMENTS.statement(name),
            data_dirs[data],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["data"]): pool.submit(compare, **case) for case in cases
        }


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize("name", ["fee_net_recompute", "stream_schema_evolution"])
def test_results_are_the_same_without_ansi_mode(spark, configure, odd_data, name):
    configure("spark.sql.ansi.enabled", False)
    assert_matches_sql(
        QUERIES[name](spark, odd_data), STATEMENTS.statement(name), odd_data
    )
