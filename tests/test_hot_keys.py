"""Tests that hot-key splitting preserves the results of queries with no reference SQL."""

import pytest

from sondera import queries
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize(
    "name",
    [
        "ingest_manifest",
        "note_alias_redirects",
        "note_link_resolve",
        "page_components",
        "search_snippets",
    ],
)
def test_splitting_hot_keys_does_not_change_the_result(spark, odd_dir, request, name):
    query = queries.catalog()[name]
    expected = to_sorted_tuples(query(spark, odd_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(query(spark, odd_dir), expected)
