"""Tests of estimates against exact values, and models against holdout rows or exact solutions."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from sondera.models import effects, prediction, segments, topics
from sondera.operators import gram
from sondera.plans.key_sketches import update_key_sketches
from sondera.queries import audits, comments, estimates, inputs, layers, models
from sondera.schema import SURVEY_COLUMNS, VERSION_COLUMNS
from sondera.sinks.table_set import TableSet
from sondera.surveys.audits import sample_for_review
from sondera.surveys.cleaning import (
    validate_latest_responses,
    build_clean_layer,
    select_quarantine_rows,
)
from sondera.surveys.loads import estimate_running_distinct_keys
from tests.brute_force.surveys import normalize_text, parse_date, trim
from tests.support import (
    assert_same_rows,
    load,
    make_raw_rows,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture
def raw(data_dir):
    return load(data_dir, "raw_encuestas")


def load_clean_rows(data_dir):
    return run_sql(data_dir, layers.SURVEY_CLEAN_ROWS_SQL).to_pylist()


@pytest.fixture
def clean(data_dir):
    return load_clean_rows(data_dir)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_column_distincts_are_within_tolerance(spark, data_dir, raw):
    result = {
        name: counts
        for name, *counts in to_sorted_tuples(
            estimates.approx_column_distincts(spark, data_dir)
        )
    }
    non_blank = {
        name: [trim(row[name]) for row in raw if trim(row[name])]
        for name in SURVEY_COLUMNS
    }
    assert result == {
        name: [len(values), about(len(set(values)))]
        for name, values in non_blank.items()
    }


def test_approx_running_distinct_keys_are_within_tolerance(spark, data_dir, raw):
    expected, seen = [], set()
    for ingest_ts in sorted({row["_ingest_ts"] for row in raw}):
        response_ids = [
            trim(row["id_respuesta"]) for row in raw if row["_ingest_ts"] == ingest_ts
        ]
        keys = set(filter(None, response_ids))
        seen |= keys
        expected.append(
            (ingest_ts, len(response_ids), about(len(keys)), about(len(seen)))
        )
    assert (
        to_sorted_tuples(estimates.approx_running_distinct_keys(spark, data_dir))
        == expected
    )


def test_previous_loads_are_counted_from_stored_sketches(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    update_key_sketches(make_raw_rows(spark, *[{"_ingest_ts": "1"}] * 3), tables)
    next_load = make_raw_rows(
        spark, {"_ingest_ts": "2"}, {"_ingest_ts": "2", "id_respuesta": "nueva"}
    )
    for _ in range(2):
        key_counts = estimate_running_distinct_keys(
            update_key_sketches(next_load, tables)
        )
        assert to_sorted_tuples(key_counts) == [("1", 3, 3, 3), ("2", 2, 2, 4)]


def test_approx_lag_quantiles_are_within_rank_error(spark, data_dir, raw):
    lags = defaultdict(list)
    for row in raw:
        event_time = parse_date(row["fecha"])
        ingest_time = parse_date(row["_ingest_ts"])
        if trim(row["tienda"]) and event_time and ingest_time:
            lags[normalize_text(row["tienda"])].append(
                int((ingest_time - event_time).total_seconds())
            )
    result = to_sorted_tuples(estimates.approx_arrival_lag_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (shop, len(values)) for shop, values in lags.items()
    }
    for shop, n, *quantiles in result:
        values = sorted(lags[shop])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in values
            assert bisect_left(values, lag) / n <= probability + 0.005
            assert bisect_right(values, lag) / n >= probability - 0.005


def test_approx_frequent_complaints_are_within_tolerance(spark, data_dir, clean):
    complaints = [
        row["comentario"] or "" for row in clean if (row["satisfaccion"] or 10) <= 5
    ]
    bigrams = (
        pair
        for text in complaints
        for pair in pairwise(re.findall(r"[^\W\d_]+", normalize_text(text)))
    )
    exact = Counter(map(" ".join, bigrams))
    estimated = dict(
        to_sorted_tuples(comments.approx_frequent_complaints(spark, data_dir))
    )
    assert {phrase for phrase, n in exact.items() if n >= 0.005 * exact.total()} <= set(
        estimated
    )
    for phrase, n in estimated.items():
        assert exact[phrase] >= 0.004 * exact.total()
        assert n == pytest.approx(exact[phrase], abs=0.001 * exact.total())


def test_review_sample_draws_up_to_five_rows_per_stratum(spark, data_dir):
    strata = defaultdict(set)
    for row in run_sql(data_dir, layers.SURVEY_QUARANTINE_ROWS_SQL).to_pylist():
        strata[row["_batch_id"], row["_quarantine_reason"]].add(
            tuple(row[c] for c in VERSION_COLUMNS)
        )
    sample = to_sorted_tuples(audits.quarantine_review_sample(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in sample],
        [
            (*key, i + 1, len(rows))
            for key, rows in strata.items()
            for i in range(len(rows))[:5]
        ],
    )
    assert len({row[4:] for row in sample}) == len(sample)
    assert all(row[4:] in strata[row[:2]] for row in sample)


def test_review_sample_depends_on_seed_not_row_order(spark, odd_dir):
    raw = inputs.raw(spark, odd_dir)

    def draw_sample(df, seed):
        return to_sorted_tuples(
            sample_for_review(
                select_quarantine_rows(validate_latest_responses(df)), seed=seed
            )
        )

    assert (
        draw_sample(raw, 0)
        == draw_sample(raw.union(raw).repartition(5), 0)
        != draw_sample(raw, 1)
    )


def is_held_out(row):
    return row["fecha"].day % 5 == 0


def test_dissatisfaction_model_predicts_holdout_rows(spark, data_dir, clean):
    labeled = [row for row in clean if row["satisfaccion"] and row["comentario"]]
    holdout = {row["id_respuesta"]: row for row in labeled if is_held_out(row)}
    result = to_sorted_tuples(models.comment_dissatisfaction_model(spark, data_dir))
    assert_same_rows(
        [r[:2] for r in result],
        [(k, r["satisfaccion"] <= 5) for k, r in holdout.items()],
    )
    assert all(0 <= probability <= 1 for *_, probability in result)
    scored_comments = {
        (holdout[key]["comentario"], probability) for key, _, probability in result
    }
    assert len(scored_comments) == len(dict(scored_comments))
    if len(labeled) - len(holdout) >= 2000:
        pdf = pd.DataFrame(result, columns=["key", "is_low", "probability"])
        mean_rank = pdf.probability.rank()[pdf.is_low].mean()
        n_low = pdf.is_low.sum()
        assert (mean_rank - (n_low + 1) / 2) / (len(pdf) - n_low) >= 0.8


def test_score_imputation_beats_mean_baseline(spark, data_dir, clean):
    training = [
        r["satisfaccion"] for r in clean if r["satisfaccion"] and not is_held_out(r)
    ]
    expected = [
        (
            r["id_respuesta"],
            "holdout" if r["satisfaccion"] else "no_answer",
            r["satisfaccion"],
        )
        for r in clean
        if is_held_out(r) or not r["satisfaccion"]
    ]
    result = to_sorted_tuples(models.no_answer_score_imputation(spark, data_dir))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(1 <= row[3] <= 10 for row in result)
    if len(training) >= 2000:
        y_true, y_pred = np.array([row[2:] for row in result if row[1] == "holdout"]).T
        assert np.linalg.norm(y_true - y_pred) <= 0.95 * np.linalg.norm(
            y_true - np.mean(training)
        )


@pytest.mark.parametrize(
    "model", [prediction.dissatisfaction_probabilities, prediction.imputed_scores]
)
def test_holdout_scores_do_not_leak_into_training(spark, odd_dir, model):
    clean = inputs.clean(spark, odd_dir)
    score = col("satisfaccion")
    flipped = clean.withColumn(
        "satisfaccion", when(prediction.is_holdout(), 11 - score).otherwise(score)
    )
    assert_same_rows(
        *(
            [(r[0], r[-1]) for r in to_sorted_tuples(model(df))]
            for df in (clean, flipped)
        )
    )


def test_models_fall_back_on_insufficient_training_data(spark):
    holdout_row = {"fecha": "2025-03-10", "comentario": "mal"}
    holdout_only = build_clean_layer(make_raw_rows(spark, holdout_row))
    single_class = build_clean_layer(
        make_raw_rows(spark, holdout_row, {**holdout_row, "fecha": "2025-03-11"})
    )
    assert prediction.imputed_scores(holdout_only).first().predicted == 5.5
    assert prediction.imputed_scores(single_class).first().predicted == 7
    assert (
        prediction.dissatisfaction_probabilities(single_class).first().probability
        == 0.5
    )


def check_effects(result, clean):
    rows = [row for row in clean if row["satisfaccion"]]
    levels = sorted(
        {
            (name, row[name] or "")
            for row in rows
            for name in ("canal", "producto", "tienda")
        }
    )
    result = sorted(to_sorted_tuples(result))
    assert [row[:2] for row in result] == levels
    if rows:
        design = np.array(
            [[(row[name] or "") == value for name, value in levels] for row in rows],
            float,
        )
        scores = np.array([row["satisfaccion"] for row in rows])
        ridge_matrix = design.T @ design + 10 * np.eye(len(levels))
        exact = scores.mean() + np.linalg.solve(
            ridge_matrix, design.T @ (scores - scores.mean())
        )
        counts, raw_means, adjusted_means = np.array([row[2:] for row in result]).T
        assert counts.tolist() == design.sum(axis=0).tolist()
        assert raw_means == pytest.approx(design.T @ scores / counts)
        assert adjusted_means == pytest.approx(exact, rel=0.001)


def test_effects_match_exact_ridge_solution(spark, data_dir, clean):
    check_effects(models.score_driver_effects(spark, data_dir), clean)


def test_effects_match_exact_solution_above_direct_solver_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(gram, "MAX_WIDTH", 3)
    check_effects(
        effects.compute_dimension_effects(inputs.clean(spark, odd_dir)),
        load_clean_rows(odd_dir),
    )


def test_segments_assign_shops_to_nearest_centroid(spark, data_dir, clean):
    scores = defaultdict(list)
    for row in clean:
        scores[row["tienda"]].append(row["satisfaccion"] or 0)
    shops = {
        shop: values for shop, values in scores.items() if shop and len(values) >= 30
    }
    profiles = {
        shop: np.bincount(values, minlength=11) / len(values)
        for shop, values in shops.items()
    }
    result = to_sorted_tuples(models.shop_score_segments(spark, data_dir))
    assert {row[:2] for row in result} == {
        (shop, len(values)) for shop, values in shops.items()
    }
    segment_ids = range(1, min(4, len({tuple(p) for p in profiles.values()})) + 1)
    assert {row[2] for row in result} == set(segment_ids)
    centroids = np.array(
        [np.mean([profiles[r[0]] for r in result if r[2] == n], 0) for n in segment_ids]
    )
    for shop, _, segment, distance in result:
        distances = np.linalg.norm(centroids - profiles[shop], axis=1)
        assert distance == pytest.approx(distances[segment - 1], abs=1e-9)
        assert distance <= distances.min() + 0.001


@pytest.mark.parametrize("scores", [(9,), (9, 9, 9), (2, 9, 9), (2, 5, 9, 9)])
def test_segment_count_is_capped_by_distinct_profiles(spark, scores):
    rows = [
        {"tienda": f"t{shop}", "satisfaccion": str(score)}
        for shop, score in enumerate(scores)
    ]
    result = segments.segment_shops(
        build_clean_layer(make_raw_rows(spark, *rows)), min_responses=1
    )
    assert [row[2] for row in to_sorted_tuples(result)] == [
        sorted(set(scores)).index(s) + 1 for s in scores
    ]


def test_topic_counts_sum_to_total_comments(spark, data_dir, clean):
    result = comments.comment_topics(spark, data_dir).collect()
    assert sum(row.n_comments for row in result) == sum(
        bool(row["comentario"]) for row in clean
    )


def test_topics_group_by_subject_not_sentiment(spark):
    # Synthetic comments: two subjects, each with positive and negative sentiment.
    subjects = ["el envío del paquete"] * 2 + [
        "paquete y mensajero",
        "el precio de la factura",
    ]
    sentiments = [("absolutamente genial", "10"), ("realmente horrible", "2")]
    rows = [
        {"comentario": f"{s} {phrase}", "satisfaccion": n}
        for s in subjects
        for phrase, n in sentiments
    ]
    result = topics.comment_topics(build_clean_layer(make_raw_rows(spark, *rows * 150)))
    assert to_sorted_tuples(
        result.select("topic", "top_terms", "n_comments", "mean_score")
    ) == [
        (1, "paquete, envio, mensajero", 900, 6.0),
        (2, "factura, precio", 300, 6.0),
    ]


def test_recovers_all_synthetic_topics_from_large_vocabulary(spark):
    # Synthetic comments: each samples six of the twenty words from one of 120 topics.
    rng = np.random.default_rng(0)
    letters = "abcdefghijklmnopqrst"
    topic_words = [
        [f"z{letters[t // 20]}{letters[t % 20]}{w}" for w in letters]
        for t in range(120)
    ]
    texts = (
        " ".join(rng.choice(words, 6, replace=False)) for words in topic_words * 100
    )
    raw = make_raw_rows(spark, *({"comentario": text} for text in texts))
    result = topics.comment_topics(build_clean_layer(raw)).collect()
    assert sorted(row.topic for row in result) == list(range(1, 121))
    assert {row.n_comments for row in result} == {100}


@pytest.mark.parametrize(
    ("estimator", "query"),
    [
        (prediction.LogisticRegression, models.comment_dissatisfaction_model),
        (prediction.LinearRegression, models.no_answer_score_imputation),
    ],
)
def test_training_stops_when_loss_converges(
    spark, sample_dir, monkeypatch, estimator, query
):
    fitted, fit = [], estimator.fit
    monkeypatch.setattr(
        estimator, "fit", lambda *args: fitted.append(fit(*args)) or fitted[0]
    )
    query(spark, sample_dir)
    losses = fitted[0].summary.objectiveHistory
    assert (
        len(losses) < fitted[0].getMaxIter()
        and losses[-2] - losses[-1] < 1e-4 * losses[0]
    )
