"""Test that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import random
import struct
import zlib
from collections import defaultdict
from math import ceil

import pytest

from sondera.llm import bpe, packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_corpus,
    load_reference_tokenizer,
    prose,
    rows,
)
from tests.support import load, to_sorted_tuples


def count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in packed_rows:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for pieces in sequences.values():
        total_length = 0
        for offset, length in sorted(pieces):
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len(sequences)


def expected_pieces(docs, capacity):
    reference = load_reference_tokenizer(queries.WORD_TOKENIZER)
    for doc_id, text in docs:
        ids = [
            *reference.encode(text or "", add_special_tokens=False).ids,
            queries.END_ID,
        ]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(tokens), struct.pack(
                f"<{len(tokens)}I", *tokens
            )


def make_pieces(spark, lengths):
    pieces = [
        (doc_id, 0, length, "mine", "old") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id long, piece int, length long, item string, offset string"
    return spark.createDataFrame(pieces, schema)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = packing.best_fit([7, 6, 5, 3, 4, 5], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 2, 0, 1, 2], [0, 0, 0, 7, 6, 5])


def test_round_trips_edge_case_duplicate_and_long_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "twice",
        "twice",
        prose(2000, 1),
    ]
    ids = [None, *range(len(texts) - 4), 90, 90, 91]
    docs = make_corpus(
        spark, texts, ids, **make_conflicting_columns(texts, "pieces", "length")
    )
    tokenizer = bpe.Tokenizer(spark, queries.WORD_TOKENIZER)
    packed = packing.pack(
        packing.encode_and_split(docs, tokenizer, 16, queries.END_ID), 16
    )
    assert to_sorted_tuples(packed.drop("sequence_id", "offset")) == to_sorted_tuples(
        expected_pieces(zip(ids, texts), 16)
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in rows(packing.assemble_sequences(packed))
    }
    assert count_sequences(rows(packed), 16) == len(sequences)
    for piece in rows(packed):
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
    assert packing.pack(
        packing.encode_and_split(make_corpus(spark, []), tokenizer, 16, 1), 16
    ).isEmpty()


def test_merges_underfilled_bins_across_partitions(spark):
    pieces = make_pieces(spark, [1] * 90)
    packed_rows = rows(packing.pack(pieces, 100, items_per_partition=10, fan_in=3))
    assert len(packed_rows) == 90 and count_sequences(packed_rows, 100) == 1
    assert {piece["item"] for piece in packed_rows} == {"mine"}


def test_packing_is_near_optimal_and_independent_of_input_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(ceil(rng.lognormvariate(4, 1)), 512) for _ in range(4000)]
    first, second = (
        packing.pack(
            make_pieces(spark, lengths).repartition(n),
            512,
            items_per_partition=250,
            fan_in=4,
        )
        for n in (1, 3)
    )
    assert count_sequences(rows(first), 512) <= 1.005 * ceil(sum(lengths) / 512)
    assert to_sorted_tuples(first.drop("sequence_id")) == to_sorted_tuples(
        second.drop("sequence_id")
    )


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(make_pieces(spark, [3, length]), 10)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir)
    docs = [(doc["doc_id"], doc["text"]) for doc in load(sample_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(docs, 4096)
    ]
    assert to_sorted_tuples(packed.drop("sequence_id", "offset")) == to_sorted_tuples(
        expected
    )
    min_sequences = ceil(sum(piece[3] for piece in expected) / 4096)
    assert count_sequences(rows(packed), 4096) <= min_sequences + 1
