"""Test that quality signals are exact and the label model learns the accuracy of each rule."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sondera.llm import label_model, quality, queries
from sondera.llm.label_model import VotingRule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    make_conflicting_columns,
    make_corpus,
    get_physical_plan,
    prose,
    words,
)
from tests.support import load, to_sorted_tuples

BASE_COLUMNS = ("doc_id", *quality.SIGNALS[:5], "base_failed")


def base_signals(doc_id, text):
    tokens = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_signals_for_edge_case_duplicate_and_long_rows(spark):
    threshold_text = "a b c d e " + " ".join(f"w{n}" for n in range(40)) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a a",
        "a a a",
        threshold_text,
        threshold_text.replace("w0 ", ""),
    ]
    texts += [
        "x\n \n \nx\nx\r\n x\nx",
        "#*$%&|<> @",
        prose(40_000, 1),
        prose(5, 2),
        prose(5, 2),
    ]
    ids = [None, *range(len(texts) - 3), 90, 90]
    docs = make_corpus(
        spark,
        texts,
        ids,
        **make_conflicting_columns(texts, "n_words", "carried", "kept", "signals"),
    )
    scored_df = quality.score_quality(docs)
    assert to_sorted_tuples(scored_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        map(base_signals, ids, texts)
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        scored_df.filter("kept").select("doc_id")
    )
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_handles_empty_input(spark):
    assert quality.score_quality(make_corpus(spark, [])).isEmpty()
    assert quality.filter_by_quality(make_corpus(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55, "e": 0.8}
    votes = [
        [
            (rng.random() < 0.7) * (y if rng.random() < a else -y)
            for a in accuracies.values()
        ]
        for y in rng.choices([1, -1], [0.7, 0.3], k=20_000)
    ]
    rules = [VotingRule(name, col(name) > 0, col(name) < 0) for name in accuracies]
    model = label_model.fit_label_model(
        spark.createDataFrame(votes, list(accuracies)), rules
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    conflicting_votes_df = spark.createDataFrame([[1, 0, -1, -1, 0]], list(accuracies))
    assert conflicting_votes_df.select(model.posterior(rules)).first()[0] > 0.8


@pytest.mark.parametrize("n_clean", [3, 300])
def test_rejects_low_quality_text_but_tolerates_one_negative_vote(spark, n_clean):
    tokens = prose(20, 1).split()
    low_quality_texts = [
        " ".join(word + "###" for word in tokens),
        " | ".join(words(100, 2)),
        " ".join(word.upper() + "!!" for word in tokens),
        " ".join(str(n * 7919) for n in range(100)),
    ]
    price_text = " ".join(f"{prose(1, seed)} It is ${seed} & up." for seed in range(6))
    cyrillic_text = ". ".join(
        " ".join(words(9, seed, "да не ко ли ра ст".split())) for seed in range(9)
    )
    texts = [
        *low_quality_texts,
        price_text,
        cyrillic_text,
        *(prose(2 + seed % 30, seed) for seed in range(n_clean)),
    ]
    result = collect_by_id(quality.score_quality(make_corpus(spark, texts)))
    assert {doc_id for doc_id, row in result.items() if not row["kept"]} == {0, 1, 2, 3}
    assert (result[4]["objections"], result[5]["objections"]) == (
        "symbols",
        "stop_words",
    )


def test_sample_corpus_predictions_match_labels(spark, sample_dir, capsys):
    scored_df = queries.document_quality(spark, sample_dir)
    expected = (
        base_signals(doc["doc_id"], doc["text"])
        for doc in load(sample_dir, "documents")
    )
    assert to_sorted_tuples(scored_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        expected
    )
    predictions = collect_by_id(scored_df.filter("NOT base_failed"))
    labels = [row for row in load(sample_dir, "labels") if row["doc_id"] in predictions]
    assert sum(
        predictions[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) > 0.99 * len(labels)
    filtered_df = quality.filter_by_quality(queries.read_documents(spark, sample_dir))
    assert "Exchange" not in get_physical_plan(filtered_df, capsys)
