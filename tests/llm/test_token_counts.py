"""Test that token attribution matches a brute-force loop over the reference tokenizer's offsets."""

import random
from collections import Counter

import pytest

from sondera.llm import queries, token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_corpus,
    load_reference_tokenizer,
    prose,
    rows,
)
from tests.support import load, to_sorted_tuples


def brute_force_token_counts(offsets, spans, rule):
    contained_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        overlaps = []
        for index, (span_start, span_end) in enumerate(spans):
            overlap_start = max(start, span_start)
            overlap_end = min(end, span_end)
            if (overlap_start, overlap_end) == (start, end):
                contained_counts[index] += 1
            elif overlap_start < overlap_end:
                rank = {
                    "largest": overlap_start - overlap_end,
                    "first": overlap_start,
                    "last": -overlap_end,
                }[rule]
                overlaps.append((rank, overlap_start, index))
        if overlaps:
            crossing_counts[min(overlaps)[2]] += 1
    return [
        (contained_counts[index] + crossing_counts[index], crossing_counts[index])
        for index in range(len(spans))
    ]


def assert_token_attribution(result, texts, tokenizer_name, rule):
    reference = load_reference_tokenizer(tokenizer_name)
    sections_by_doc = {}
    for row in sorted(rows(result), key=lambda row: row["section"]):
        sections_by_doc.setdefault(row["doc_id"], []).append(row)
    assert sections_by_doc.keys() == texts.keys()
    for doc_id, sections in sections_by_doc.items():
        offsets = reference.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).offsets
        expected = brute_force_token_counts(
            offsets, [(s["start"], s["end"]) for s in sections], rule
        )
        assert [(s["n_tokens"], s["n_crossing"]) for s in sections] == expected
        assert {s["doc_tokens"] for s in sections} == {len(offsets)}


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_counts_tokens_per_sentence_in_edge_case_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(20, 1)]
    docs = make_corpus(
        spark, texts, **make_conflicting_columns(texts, "section", "counts", "start")
    )
    result = token_counts.count_by_section(docs, name)
    assert_token_attribution(result, dict(enumerate(texts)), name, "largest")


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_handles_nested_spans_gaps_and_split_tokens(spark, rule):
    rng = random.Random(rule)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose(3, 2)]))
    starts = [rng.randrange(-3, 70) for _ in range(40)]
    spans = [(start, start + rng.randrange(-1, 9)) for start in starts] + [
        (None, 4),
        None,
    ]
    schema = "doc_id long, text string, parts array<struct<start: int, end: int>>"
    docs = spark.createDataFrame([(*doc, spans) for doc in texts.items()], schema)
    result = token_counts.count_by_span(docs, "parts", queries.BYTE_TOKENIZER, rule)
    assert_token_attribution(result, texts, queries.BYTE_TOKENIZER, rule)


@pytest.mark.parametrize(
    "rule, expected", [("first", (2, 0)), ("last", (1, 1)), ("largest", (1, 1))]
)
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, expected):
    input_rows = [(1, "Hello", "world"), (2, None, None)]
    docs = spark.createDataFrame(input_rows, "doc_id long, title string, text string")
    result = token_counts.count_by_field(
        docs, ["title", "text"], queries.BYTE_TOKENIZER, " ", rule
    )
    assert to_sorted_tuples(
        result.select("doc_id", "field", "n_tokens")
    ) == to_sorted_tuples(
        [
            (1, "title", expected[0]),
            (1, "text", expected[1]),
            (2, "title", 1),
            (2, "text", 0),
        ]
    )


def test_handles_long_duplicate_and_null_rows(spark):
    long_text = "One line of five tokens\n" * 100_000
    docs = make_corpus(spark, [long_text, "a b", "a b", None], [1, 2, 2, None])
    result = token_counts.count_by_section(
        docs, queries.BYTE_TOKENIZER, token_counts.LINE_END
    )
    totals = result.groupBy("doc_id", "doc_tokens").sum("n_tokens")
    assert to_sorted_tuples(totals) == to_sorted_tuples(
        [(1, 600_000, 600_000), (2, 2, 4), (None, 0, 0)]
    )
    assert token_counts.count_by_section(
        make_corpus(spark, []), queries.BYTE_TOKENIZER
    ).isEmpty()
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    no_spans_df = spark.createDataFrame([(1, "a b", None), (2, "a", [])], schema)
    counts_df = token_counts.count_by_span(no_spans_df, "spans", queries.BYTE_TOKENIZER)
    assert to_sorted_tuples(counts_df.select("doc_id", "section", "doc_tokens")) == [
        (1, None, 2),
        (2, None, 1),
    ]


def test_sample_corpus_sentence_counts_sum_to_document_totals(spark, sample_dir):
    docs = load(sample_dir, "documents")
    encoded = load_reference_tokenizer(queries.BYTE_TOKENIZER).encode_batch(
        [d["text"] for d in docs]
    )
    totals = (
        queries.sentence_token_counts(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert to_sorted_tuples(totals) == to_sorted_tuples(
        (d["doc_id"], len(e)) for d, e in zip(docs, encoded)
    )
