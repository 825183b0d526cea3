"""Test that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondera.llm import bpe, chunks, queries
from sondera.llm.tokenizer_files import UNICODE_STABLE_CHARACTERS, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_corpus,
    load_reference_tokenizer,
    get_physical_plan,
    rows,
    words,
)
from tests.support import load, to_sorted_tuples

TOKENIZER_NAMES = (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=TOKENIZER_NAMES)
def both(request):
    return bpe.Codec(read_tokenizer(request.param)), load_reference_tokenizer(
        request.param
    )


def assert_matches_reference(codec, reference, texts):
    offsets, ids = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in expected]
    assert codec.decode(offsets, ids).to_pylist() == decoded


FRAGMENTS = st.sampled_from([*" \n\t 　aAe's1.́", "the", "ing", "<|endoftext|>"])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference(both, texts):
    assert_matches_reference(*both, texts)


def test_unicode_stable_characters_match_reference(both):
    stable_chars = re.findall(
        f"[{UNICODE_STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    assert_matches_reference(*both, [f"A{c}1{c}.{c}{c} {c}" for c in stable_chars])


def test_long_words_and_repeated_characters_match_reference(both):
    runs = [char * n for char in "a!" for n in (2, 3, 5, 17, 64, 100_001)]
    assert_matches_reference(*both, [*runs, "".join(words(3000, 1))])


def test_cache_eviction_does_not_change_results(both, monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 2000)
    for seed in range(5):
        assert_matches_reference(*both, [" ".join(words(40, seed % 2)), "the end"])


def test_merges_apply_in_rank_order_within_word_boundaries():
    table = bpe.MergeTable(np.array([(1, 2, 3), (0, 1, 4), (0, 3, 5), (2, 0, 6)]))
    tokens, word_ids = table.merge(
        np.array([0, 1, 2, 0, 1, 2]), np.array([0, 0, 0, 1, 1, 2])
    )
    assert (tokens.tolist(), word_ids.tolist()) == ([5, 4, 2], [0, 1, 2])
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([(0, 3, 5), (1, 2, 3)]))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_handles_edge_case_duplicate_and_long_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", " ".join(words(350_000, 2))]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51]
    docs = make_corpus(
        spark, texts, ids, **make_conflicting_columns(texts, "_0", "decoded")
    )
    tokenizer = bpe.Tokenizer(spark, name)
    reference = load_reference_tokenizer(name)
    round_trip_df = docs.withColumn("ids", tokenizer.encode("text")).withColumn(
        "back", tokenizer.decode("ids")
    )
    result = rows(round_trip_df)
    assert len(result) == len(texts)
    for row in result:
        assert (
            row["ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["back"] == reference.decode(row["ids"], skip_special_tokens=False)
        assert name != queries.BYTE_TOKENIZER or row["back"] == (row["text"] or "")
    assert rows(make_corpus(spark, []).select(tokenizer.round_trip("text"))) == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    input_ids = [([15496, 999_999, None, -4, 995],), (None,), ([],), ([127],)]
    df = spark.createDataFrame(input_ids, "ids array<int>")
    decoded = df.select(bpe.Tokenizer(spark, queries.BYTE_TOKENIZER).decode("ids"))
    assert [text for (text,) in decoded.collect()] == ["Hello world", "", "", "�"]


@pytest.mark.parametrize(
    "part, change",
    [("pre_tokenizer", {"add_prefix_space": True}), ("model", {"dropout": 0.1})],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, part, change):
    spec = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    spec[part] |= change
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="other.json"):
        bpe.Tokenizer(spark, str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference(spark, sample_dir, capsys):
    reference = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc in load(sample_dir, "documents"):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    result = queries.token_round_trip(spark, sample_dir)
    plan = get_physical_plan(result, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_vectorized_pre_tokenization_matches_reference(name):
    chars = [chr(code) for code in (*range(0x21, 0x100), *range(0x400, 0x461))]
    texts = [f"x {char} a{char}b, {char}{char}?! {char}.\n" for char in chars]
    offsets, ids = bpe.Codec(read_tokenizer(name)).encode(pa.array(texts))
    reference = load_reference_tokenizer(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_chunk_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_SLOTS", 7)
    name = queries.BYTE_TOKENIZER
    codec = bpe.Codec(read_tokenizer(name))
    reference = load_reference_tokenizer(name)
    for seed, suffix in enumerate(["", "b", "c", "\0", "b"]):
        text = " ".join([*words(50, seed), *("a" * n + suffix for n in range(20, 27))])
        ids = codec.encode(pa.array([text]))[1]
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
