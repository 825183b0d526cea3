"""Test that line deduplication removes exactly the blocks that appear in an earlier document."""

import re
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondera.llm import id_filter, line_dedup, patience, queries
from sondera.runtime import by_default
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_corpus,
    prose,
)
from tests.support import load, to_sorted_tuples

A, B, C, D, E, F, G = (prose(2, seed) for seed in range(7))


def edit(spark, texts, **options):
    result = collect_by_id(
        line_dedup.remove_duplicate_lines(
            make_corpus(spark, texts), line_dedup.OverlapConfig(**options)
        )
    )
    return [result[doc_id]["text"] for doc_id in range(len(texts))]


def lines(*parts):
    return "\n".join(parts)


def test_alignment_anchors_on_unique_items_and_extends_to_repeats():
    assert patience.align("xA}B}y", "A}zB}") == [(1, 0), (2, 1), (3, 3), (4, 4)]
    assert patience.align("cab", "abc") == [(1, 0), (2, 1)]
    assert list(patience.common_blocks("abXcd", "abcd")) == [[0, 1], [3, 4]]
    assert patience.align("", "abc") == patience.align("x}}y", "u}}v") == []


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.permutations(range(8)), st.permutations(range(8)), st.text("ab"), st.text("abc")
)
def test_alignment_is_monotonic_and_optimal_for_distinct_items(
    left, right, left_text, right_text
):
    subsequences = []
    for index in map(right.index, left):
        subsequences.append(
            (
                1
                + max(
                    (length for length, end in subsequences if end < index), default=0
                ),
                index,
            )
        )
    assert len(patience.align(left, right)) == max(subsequences)[0]
    matches = patience.align(left_text, right_text)
    assert all(left_text[i] == right_text[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


def test_removes_duplicate_blocks_from_later_documents(spark):
    texts = [
        lines(A, "", B, "Thanks.", C),
        lines(D, f"  {A}\r", "", B, E),
        lines(F, "Thanks.", G),
        lines(A, "", B, "Thanks.", C),
        lines("Own start", E, C, "Own end", "Own end"),
        lines(C, A, "", B),
    ]
    # The last document's moved line is removed even though it cannot align with the longer block.
    expected = [
        texts[0],
        lines(D, E),
        texts[2],
        "",
        lines("Own start", "Own end", "Own end"),
        "",
    ]
    assert edit(spark, texts) == expected


def test_removes_frequent_lines_that_form_a_block(spark, as_if_large):
    short_lines = [f"Short line number {n} of a poem" for n in range(10)]
    bodies = [prose(2, seed) for seed in range(10, 40)]
    texts = [lines(A, body) for body in bodies[:15]] + [
        lines(body, *short_lines) for body in bodies[15:]
    ]
    assert edit(spark, texts) == [texts[0], *bodies[1:15], texts[15], *bodies[16:]]


@pytest.mark.parametrize("n_holders", [10, 1000])
def test_removes_block_regardless_of_document_frequency(spark, n_holders):
    block, too_short = "b" * 40, "s" * 39
    bodies = [lines(f"Own line {n}", too_short) for n in range(n_holders)]
    texts = [lines(block, body) for body in bodies]
    assert edit(spark, texts) == [texts[0], *bodies[1:]]


def test_removes_block_repeated_within_either_document(spark):
    texts = [
        lines("x", A, A, "y"),
        lines(B, A, C),
        lines(D, A, E),
        lines(F, A, "z", A, A, G),
    ]
    assert edit(spark, texts) == [texts[0], lines(B, C), lines(D, E), lines(F, "z", G)]


def test_removes_block_with_lines_first_seen_in_different_documents(spark):
    first = "The first half of a block"
    second = "and then the second half"
    texts = [
        first,
        second,
        A,
        lines(first, second, B, A, "Bye"),
        lines(C, first, second, D),
        lines(E, A, "Bye"),
    ]
    assert edit(spark, texts) == [
        first,
        second,
        A,
        lines(first, second, B, "Bye"),
        lines(C, D),
        E,
    ]


def test_removed_lines_match_brute_force(spark, as_if_large):
    rng, seen = Random(0), set()
    line_pool = [
        "",
        "",
        *(letter * n for letter, n in zip("abcdefgh", (1, 5, 13, 19, 20, 21, 39, 40))),
    ]
    docs = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(200)]
    result = collect_by_id(
        line_dedup.remove_duplicate_lines(
            make_corpus(spark, [lines(*doc) for doc in docs])
        )
    )
    for doc_id, doc in enumerate(docs):
        blocks = {
            (i, j): tuple(doc[i:j]) for i, j in combinations(range(len(doc) + 1), 2)
        }
        duplicate_lines = {
            n for span, block in blocks.items() if block in seen for n in range(*span)
        }
        assert (
            {n for n in duplicate_lines if doc[n]}
            <= set(result[doc_id]["removed_lines"])
            <= duplicate_lines
        )
        seen.update(block for block in blocks.values() if sum(map(len, block)) >= 40)


@pytest.mark.usefixtures("as_if_large")
def test_id_filter_false_positives_do_not_change_clean_documents(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "N_WORDS", 1)
    bodies = [prose(2, seed) for seed in range(10, 130)]
    texts = [lines(A, body) for body in bodies[:60]] + bodies[60:]
    assert edit(spark, texts) == [texts[0], *bodies[1:]]


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_text_column_is_shuffled_once_and_never_sorted(spark, capsys, broadcast_up_to):
    with by_default(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_up_to):
        line_dedup.remove_duplicate_lines(make_corpus(spark, [A, lines(A, B)])).explain(
            "formatted"
        )
    text_operator_pattern = r"^\(\d+\) (Exchange|Sort)\nInput .*\btext#"
    assert re.findall(text_operator_pattern, capsys.readouterr().out, re.MULTILINE) == [
        "Exchange"
    ]


def test_handles_edge_case_duplicate_and_long_rows(spark):
    long_doc = [f"Line {n} of a very long text" for n in range(60_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        lines(*long_doc),
        lines("New", *long_doc[:30_000], "Mid", *long_doc[30_000:]),
        A,
    ]
    texts += [lines(A, B), lines(A, B), A, lines(C, C), lines(C, C)]
    ids = [*range(len(EDGE_CASE_TEXTS) + 3), 50, 50, None, 60, 60]
    extra_columns = make_conflicting_columns(
        texts, "source", "lines", "removed_lines_found"
    )
    result = line_dedup.remove_duplicate_lines(
        make_corpus(spark, texts, ids, **extra_columns)
    )
    expected = [
        *EDGE_CASE_TEXTS,
        lines(*long_doc),
        lines("New", "Mid"),
        A,
        B,
        B,
        A,
        *texts[-2:],
    ]
    assert to_sorted_tuples(result.drop("removed_lines")) == to_sorted_tuples(
        zip(ids, expected, *extra_columns.values())
    )
    assert line_dedup.remove_duplicate_lines(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_keeps_first_occurrence_of_each_line(spark, sample_dir):
    result = collect_by_id(queries.documents_without_copied_lines(spark, sample_dir))
    seen = set()
    for doc in sorted(load(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        input_lines, row = doc["text"].split("\n"), result[doc["doc_id"]]
        assert row["text"] == lines(
            *(x for n, x in enumerate(input_lines) if n not in row["removed_lines"])
        )
        assert {input_lines[index].strip() for index in row["removed_lines"]} <= seen
        assert not any(
            len(line) >= 40 and line in seen for line in row["text"].split("\n")
        )
        seen.update(map(str.strip, input_lines))
