"""Test that exact deduplication gives the same result on the broadcast and shuffle paths."""

import hashlib

import pytest
from pyspark.sql.functions import col, when

from sondera.llm import exact_dedup, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_corpus,
    get_physical_plan,
    uses_python_worker,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

LONG_TEXT = "long " * 500_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["hot"] * 60,
    "Hot",
    "hot ",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
    "row",
    "row",
    "x",
    "lone",
]
IDS = [*range(len(TEXTS) - 4), 200, 200, None, None]


def brute_force_exact_dedup():
    for doc_id, text in zip(IDS, TEXTS):
        group = [
            other_id
            for other_id, other_text in zip(IDS, TEXTS)
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.fixture
def docs(spark):
    return make_corpus(
        spark,
        TEXTS,
        IDS,
        **make_conflicting_columns(TEXTS, "digest", "KEEP_ID", "text_sha256"),
    )


@pytest.mark.parametrize("min_copies", [1, 16, 1000])
def test_broadcast_and_shuffle_paths_match_brute_force(docs, min_copies):
    assert to_sorted_tuples(
        exact_dedup.find_exact_duplicates(docs, min_copies)
    ) == to_sorted_tuples(brute_force_exact_dedup())
    deduped_df = exact_dedup.drop_exact_duplicates(docs, min_copies)
    assert deduped_df.columns == docs.columns
    expected = {
        (digest, keep_id) for _, keep_id, _, _, digest in brute_force_exact_dedup()
    }
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        [keep_id] for _, keep_id in expected
    )


def test_finds_frequent_digests_with_limited_counters(spark, monkeypatch):
    value = (
        when(col("id") % 3 == 0, -1).when(col("id") % 50 == 1, -2).otherwise(col("id"))
    )
    digests = spark.range(0, 60_000, 1, 11).select(
        value.cast("string").alias("text_sha256")
    )
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    candidates = {
        digest for (digest,) in exact_dedup.frequent_digests(digests, 1024).collect()
    }
    heavy_hitters = set(spark.sql("SELECT xxhash64('-1'), xxhash64('-2')").first())
    assert heavy_hitters <= candidates and len(candidates) <= 1024


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_corpus(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_without_python_workers(spark, sample_dir, capsys):
    result = queries.exact_duplicates(spark, sample_dir)
    assert not uses_python_worker(get_physical_plan(result, capsys))
    assert_same_rows(result, run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL))
