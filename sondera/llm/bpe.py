"""Byte-pair encoding (BPE) and decoding using batched merge rounds.

The symbols of many words are stored in one flat array. Each round merges the lowest-rank pair in
every word. Ranks are looked up by binary search over the sorted pair keys.

Encoding requires no shuffle. Null is treated as an empty string and yields no tokens, text is never
truncated, and duplicate rows are encoded identically. The functions return column expressions, so
they work on empty DataFrames and leave other columns unchanged.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from sondera.functions.columns import ColumnOrName, column
from sondera.llm.blocks import (
    to_binary_array,
    map_blocks,
    to_list_array,
    matches,
    lengths_to_offsets,
    parent_indices,
    cache_per_worker,
    concat_ranges,
    to_struct_array,
)
from sondera.llm.chunks import ChunkCache
from sondera.llm.corpus import readable
from sondera.llm.tokenizer_files import (
    SIMPLE_CHUNK_PATTERN,
    bulk_splitter,
    read_tokenizer,
    word_splitter,
)

# Binary format of packed token ids: little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max

# Merge rounds allocate several array elements per input byte, so use a smaller block size.
_BLOCK_BYTES = 1 << 20


class MergeTable:
    """Lookup table of BPE merges, built from (left, right, merged) symbol rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        ranks = np.arange(len(merges))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[self._merged] = ranks
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("A merge uses a symbol that a later merge makes.")
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel key so that binary search always returns a valid index.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the ranks of pairs starting at ``left_idx``, with one lookup per distinct pair."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = pc.dictionary_encode(
            symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        )
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self._keys, keys)
        ranks = np.where(self._keys[key_idx] == keys, self._ranks[key_idx], _NO_MERGE)
        is_pair = (word_ids[left_idx] == word_ids[right_idx]) & (left_idx < right_idx)
        return np.where(is_pair, ranks[pairs.indices.to_numpy()], _NO_MERGE)

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the tokens and their word ids in order."""
        symbols = symbols.astype(np.int32)
        word_ids = word_ids.astype(np.int32)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_ids))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge every other pair from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._pair_ranks(symbols, word_ids, stale_idx)
        tokens, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return tokens[order], word_ids[order]


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to one from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class Codec:
    """Per-worker BPE encoder and decoder for blocks of texts."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        alphabet = _byte_alphabet()
        self._symbols = np.array(
            [(vocabulary[c], vocabulary[c + suffix]) for c in alphabet]
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._split = word_splitter(spec)
        self._split_in_bulk = bulk_splitter(spec)

        self._decodes_bytes = spec["decoder"] is not None
        char_to_byte = str.maketrans(dict(zip(alphabet, range(256))))
        id_to_token = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self._decodes_bytes
                else token
            )
            for token, token_id in vocabulary.items()
        } | {token_id: token for token, token_id in self._special.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )
        self._cache = ChunkCache(self._encode_chunks)

    def _encode_words(
        self,
        text: pa.Array,
        lengths: np.ndarray,
        word_offsets: np.ndarray,
        special_ids: dict,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the contiguous words in ``text``; return ids and counts per ``word_offsets`` range."""
        text_list = to_list_array([0, len(text)], text.cast(pa.string()))
        text_bytes = np.frombuffer(
            pc.binary_join(text_list, "")[0].as_buffer(), np.uint8
        )
        word_ids = parent_indices(lengths)
        symbols = self._symbols[
            text_bytes, np.sign(np.diff(word_ids, append=len(lengths)))
        ]
        symbols[lengths_to_offsets(lengths)[list(special_ids)]] = list(
            special_ids.values()
        )
        ids, word_ids = self._merges.merge(symbols, word_ids)
        return ids.astype(PACKED_ID_DTYPE), np.diff(
            np.searchsorted(word_ids, word_offsets)
        )

    def _encode_ordinary(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text, lengths = self._split_in_bulk(chunks)
        return self._encode_words(
            text, lengths.ravel(), 2 * np.arange(len(chunks) + 1), {}
        )

    def _encode_others(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets, special_ids = [], [0], {}
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for part in self._around_special(chunk):
                if part in self._special:
                    # Pass the special token through merging as a one-symbol word holding its id.
                    special_ids[len(words)] = self._special[part]
                    words.append(" ")
                else:
                    words += self._split(part)
            word_offsets.append(len(words))
        text = pa.array(words, pa.string())
        return self._encode_words(
            text, pc.binary_length(text).to_numpy(), word_offsets, special_ids
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_complex = ~matches(chunks, SIMPLE_CHUNK_PATTERN)
        simple_result = self._encode_ordinary(chunks.filter(~is_complex))
        complex_result = self._encode_others(chunks.filter(is_complex))
        ids, counts = map(np.concatenate, zip(simple_result, complex_result))
        order = np.empty(len(chunks), np.int64)
        order[np.argsort(is_complex, kind="stable")] = np.arange(len(chunks))
        return (
            ids[concat_ranges(lengths_to_offsets(counts)[order], counts[order])],
            counts[order],
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the row offsets and flattened token ids."""
        batch = self._cache.tokenise(texts)
        return batch.offsets, batch.tokens

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.StringArray:
        """Decode token ids into texts, skipping out-of-vocabulary ids."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(offsets, token_bytes), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(offsets, token_bytes), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class Tokenizer:
    """Column functions backed by a byte-level BPE file from the ``tokenizers`` library.

    Encoding matches ``encode(text, add_special_tokens=False)`` without truncation or padding, and
    decoding matches ``decode(ids, skip_special_tokens=False)``. Only the driver reads the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = read_tokenizer(path)
        spec = json.loads(tokenizer_json)
        model, decoder = spec["model"], spec["decoder"]
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._codec = cache_per_worker(spark, Codec, tokenizer_json)

    def apply(
        self,
        func: Callable[[Codec, pa.Array], pa.Array],
        return_type: str,
        values: Column,
    ) -> Column:
        """Call ``func`` on the executors with the worker's codec and each block of ``values``."""
        get_codec = self._codec
        return map_blocks(
            lambda block: func(get_codec(), block),
            return_type,
            values,
            block=_BLOCK_BYTES,
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of integer token ids."""

        def encode_block(codec: Codec, texts: pa.StringArray) -> pa.Array:
            offsets, ids = codec.encode(texts)
            return to_list_array(offsets, ids.astype(np.int32))

        return self.apply(encode_block, "array<int>", readable(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array yields an empty string."""

        def decode_block(codec: Codec, id_lists: pa.ListArray) -> pa.Array:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return codec.decode(
                offsets, id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            )

        return self.apply(decode_block, "string", column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Compute ``ids`` (packed as ``PACKED_ID_DTYPE``) and ``decoded`` text in one pass."""

        def round_trip_block(codec: Codec, texts: pa.StringArray) -> pa.Array:
            encoded = codec.encode(texts)
            return to_struct_array(
                ids=to_binary_array(*encoded), decoded=codec.decode(*encoded)
            )

        return self.apply(
            round_trip_block, "ids binary, decoded string", readable(text)
        )
