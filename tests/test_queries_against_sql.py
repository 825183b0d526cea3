"""Tests that compare each query with its reference SQL statement, where one exists."""

import inspect

import pytest

from sondera import queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in queries.catalog().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries with a separate code path for hot keys.
SKEW_AWARE_QUERIES = [
    "agent_ranking_in_shop",
    "folder_listing",
    "lowest_rated_products",
    "masked_valid_responses",
    "page_backlinks",
    "page_breadcrumbs",
    "page_local_graph_sizes",
    "page_neighbourhood",
    "page_tag_search",
    "repeated_submissions",
    "response_version_history",
    "shop_scorecard",
]


def assert_query_matches_sql(spark, data_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_hot_keys_does_not_change_the_result(spark, odd_dir, name):
    assert_query_matches_sql(spark, odd_dir, name)
