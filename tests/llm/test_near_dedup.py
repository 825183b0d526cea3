"""Test that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sondera.llm import id_filter, near_dedup, odd_sketch, queries
from sondera.llm.odd_sketch import JaccardSimilarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_corpus,
    words,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(texts, width):
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if c == high else c for c in component_ids]
    return [(i, len(shingle_sets[i]), c, i == c) for i, c in enumerate(component_ids)]


def edited(base_words, n_edits, rng):
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), n_edits):
        edited_words[index] = f"edit{rng.random()}"
    return " ".join(edited_words)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    numbered_words = [f"w{n}" for n in range(400)]
    long_doc = words(300_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(None, "", "X", "two words", "TWO\twords\n", "two  words more", "É", "é"),
        # Sharing 80 of 100 shingles meets the threshold exactly; 79 does not.
        *(" ".join(numbered_words[:n]) for n in (103, 83)),
        *(" ".join(numbered_words[::-1][:n]) for n in (103, 82)),
        *(
            " ".join(numbered_words[start : start + 103])
            for start in range(290, 150, -10)
        ),
        *(
            " ".join(prefix)
            for prefix in (long_doc, long_doc[:250_000], long_doc[:150_000])
        ),
    ]
    docs = make_corpus(
        spark, texts, **make_conflicting_columns(texts, "node", "signature", "kept")
    )
    expected = brute_force_near_dedup(texts, 4)
    assert to_sorted_tuples(
        near_dedup.find_near_duplicates(docs, JaccardSimilarity(4))
    ) == to_sorted_tuples(expected)
    assert [is_kept for *_, is_kept in expected[len(EDGE_CASE_TEXTS) + 8 :][:4]] == [
        True,
        False,
        True,
        True,
    ]


def test_tiling_large_group_near_threshold_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 6)
    rng, base_words = random.Random(3), words(150, 3)
    texts = [edited(base_words, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [texts[7]] * 20
    expected = brute_force_near_dedup(texts, 5)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 120
    assert to_sorted_tuples(
        near_dedup.find_near_duplicates(make_corpus(spark, texts))
    ) == to_sorted_tuples(expected)


def test_keeps_one_row_per_cluster_and_rows_with_null_ids(spark):
    texts = ["same old text"] * 5 + [None, None]
    docs = make_corpus(
        spark,
        texts,
        [4, 2, 2, None, None, 7, 8],
        **make_conflicting_columns(texts, "kept"),
    )
    deduped_df = near_dedup.remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        [(2,), (None,), (None,), (7,), (8,)]
    )
    assert near_dedup.remove_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_saturated_id_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "N_WORDS", 1)
    texts = [" ".join(words(40, n // 2) + ["more"] * (n % 2)) for n in range(400)] + [
        "x",
        "y",
    ]
    docs = make_corpus(
        spark, texts, **make_conflicting_columns(texts, "word", "word_number")
    )
    deduped_df = near_dedup.remove_near_duplicates(docs).select("doc_id")
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        [n] for n in (*range(0, 401, 2), 401)
    )


@pytest.mark.parametrize("n_shared, similarity", [(1800, 0.8), (1950, 0.95)])
def test_odd_sketches_estimate_high_similarities(n_shared, similarity):
    size = round(n_shared * (1 + 1 / similarity) / 2)
    jaccard = JaccardSimilarity(1)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + size))
        for pair in range(100)
        for start in (0, size - n_shared)
    ]
    sketches = odd_sketch.unpack_sketches(
        jaccard.signatures(pa.array(texts)).field("sketch")
    )
    is_candidate, distance = jaccard.screen(
        sketches[::2], sketches[1::2], jaccard.max_distance()
    )
    bits = odd_sketch.SKETCH_BITS
    estimates = 1 + bits / (4 * jaccard.n_samples) * np.log(1 - 2 * distance / bits)
    assert (
        is_candidate.all()
        and abs(estimates.mean() - similarity) < 0.01
        and estimates.std() < 0.035
    )


def test_small_sample_corpus_matches_sql(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    expected = run_sql(data_dir, queries.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
