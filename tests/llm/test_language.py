"""Test conditional random field (CRF) inference, gradients and word-level language identification."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from sondera.llm import crf, language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    make_conflicting_columns,
    make_corpus,
    rows,
    words,
)
from tests.support import load

# Two synthetic languages that share some syllables.
SYLLABLES = {"aa": "ka lo mi ne su ta".split(), "bb": "ka lo vor bel dri zü".split()}


def text(lang, n_words, seed):
    return " ".join(words(n_words, seed, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    langs = [*["aa", "bb"] * 40, None, "cc", "cc"]
    texts = [text(lang or "aa", 80, seed) for seed, lang in enumerate(langs[:-2])] + [
        None,
        "12 ?",
    ]
    return language.train(
        make_corpus(
            spark,
            texts,
            lang=langs,
            **make_conflicting_columns(texts, "draw", "position"),
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 5))
    transitions = rng.normal(size=(3, 3))
    codes = rng.integers(5, size=10)
    offsets = np.array([0, 3, 3, 4, 10])
    marginals = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        label_pairs = (paths[:, :-1], paths[:, 1:])
        weights = np.exp(
            scores[paths, codes[start:end]].sum(1) + transitions[label_pairs].sum(1)
        )
        log_partition += np.log(weights.sum())
        np.add.at(
            marginals, (paths, np.arange(start, end)), weights[:, None] / weights.sum()
        )
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
    lattice = crf.Lattice(scores, codes, offsets, transitions)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.transition_counts() == pytest.approx(transition_counts)
    assert lattice.log_partition() == pytest.approx(log_partition)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    features = crf.SparseFeatures(rng.integers(4, size=12), rng.integers(6, size=12), 4)
    codes = rng.integers(4, size=9)
    labels = rng.integers(3, size=9)
    batch = crf.Batch(features, codes, labels, np.array([0, 4, 9]))
    parameters = [rng.normal(size=(3, 6)), rng.normal(size=(3, 3))]
    loss, *gradients = crf.loss_and_gradients(batch, *parameters)
    for values, gradient in zip(parameters, gradients):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                crf.loss_and_gradients(batch, *parameters)[0] - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_detects_language_switches(spark, model):
    assert model.languages == ["aa", "bb"]
    assert model.transitions[0, 0] > model.transitions[0, 1] + 1
    # "kalo" belongs to both languages and "42" to neither, so each takes its neighbours' label.
    mixed = f"{text('aa', 30, 100)} kalo 42 mine, vorbel kalo {text('bb', 8, 101)}"
    result = collect_by_id(
        language.identify_languages(make_corpus(spark, [mixed]), model)
    )[0]
    assert [tuple(span.values()) for span in result["spans"]] == [
        ("aa", 0, 33),
        ("bb", 33, 10),
    ]
    assert (result["lang_pred"], result["score"]) == (
        "aa",
        pytest.approx(32 / 42, abs=0.02),
    )


def test_handles_edge_case_duplicate_and_long_rows(spark, model):
    long_text = f"{text('aa', 40_000, 1)} {text('bb', 60_000, 2)}"
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "mine", "mine", long_text]
    ids = [None, *range(1, len(EDGE_CASE_TEXTS) + 1), 50, 50, 51]
    docs = make_corpus(
        spark, texts, ids, **make_conflicting_columns(texts, "found", "score", "lang")
    )
    result = rows(language.identify_languages(docs, model))
    assert [row["doc_id"] for row in result] == ids
    for row, input_text in zip(result, texts):
        has_letter = any(map(str.isalpha, input_text or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
        assert sum(span["n_words"] for span in row["spans"]) == len(
            WORD.findall(input_text or "")
        )
    assert (result[-1]["lang_pred"], result[-1]["score"]) == (
        "bb",
        pytest.approx(0.6, abs=0.02),
    )
    assert language.identify_languages(make_corpus(spark, []), model).isEmpty()
    assert (
        collect_by_id(language.identify_languages(make_corpus(spark, [None]), model))[
            0
        ]["lang_pred"]
        == "und"
    )


@pytest.mark.parametrize(
    "langs, expected", [([], "und"), ([None], "und"), (["aa"], "aa")]
)
def test_trains_on_empty_or_minimal_data(spark, langs, expected):
    trained_model = language.train(make_corpus(spark, ["x"] * len(langs), lang=langs))
    assert (
        language.identify_languages(make_corpus(spark, ["any text"]), trained_model)
        .first()
        .lang_pred
        == expected
    )


def test_sample_corpus_held_out_accuracy(spark, sample_dir):
    result = collect_by_id(queries.document_languages(spark, sample_dir))
    docs = load(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == {
        d["doc_id"] for d in held_out
    }
    assert sum(
        result[d["doc_id"]]["lang_pred"] == d["lang"] for d in held_out
    ) > 0.98 * len(held_out)
