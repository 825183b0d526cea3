"""Text tokenization with chunk-level deduplication and caching.

A chunk is a run of whitespace plus the following word. The supported tokenizers never produce a
token spanning a word and the whitespace after it, so a text's tokens are the concatenation of its
chunks' tokens. Most chunks are cache hits, and only the misses need to be tokenized.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sondera.llm.blocks import mix, lengths_to_offsets, concat_ranges

# Each worker has a direct-mapped cache of 32-byte slots, where a collision evicts the older chunk.
# The whole cache is cleared once its tokens exceed CACHE_BYTES.
CACHE_SLOTS = 1 << 20
CACHE_BYTES = 24 << 20

# A cache key is a chunk's padded bytes plus its length. Longer chunks are rare and are not cached.
_KEY_BYTES = 24


def _space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *prefix, last_byte = space.encode()
        endings[prefix[-1] if prefix else slice(None), last_byte] = True
    return endings


def _keys(chunks: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's cache key as three 64-bit integers, and whether the chunk fits in it."""
    _, offsets_buffer, data_buffer = chunks.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        chunks.offset : chunks.offset + len(chunks) + 1
    ]
    lengths = np.diff(offsets).clip(max=_KEY_BYTES).astype(np.uint8)
    padded = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, _KEY_BYTES))
    keys = sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.int64), lengths < _KEY_BYTES


class TokenisedBatch(NamedTuple):
    """The ``tokens`` of a block of texts, with its ``chunks`` and per-chunk token ``counts``."""

    tokens: np.ndarray
    offsets: np.ndarray
    chunks: pa.LargeStringArray
    counts: np.ndarray


class ChunkCache:
    """Chunk-level token cache that calls ``tokenize_fn`` only for cache misses.

    ``tokenize_fn`` takes an array of chunks and returns an array with one entry per token (such as
    its id or span) and the token count of each chunk. Caching never changes the result.
    """

    def __init__(
        self, tokenize_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._tokenise = tokenize_fn
        self._space_endings = _space_endings()
        self._forget()

    def _forget(self) -> None:
        # Each slot holds a key, followed by the token offset and count packed into one int64.
        self._slots = np.zeros((CACHE_SLOTS, 4), np.int64)
        self._tokens = self._tokenise(pa.array([], pa.large_string()))[0]

    def _split(self, texts: pa.StringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into zero-copy chunks, and return them with the per-text chunk offsets."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces + 2] = ~self._space_endings[data[spaces], data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return chunks, np.searchsorted(boundaries, offsets)

    def _look_up(self, chunks: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token offsets and counts for distinct chunks, tokenizing and caching misses."""
        keys, is_cacheable = _keys(chunks)
        k0, k1, k2 = keys.view(np.uint64).T
        slots = (mix(k0 + mix(k1 + mix(k2))) % CACHE_SLOTS).astype(np.int64)
        entries = self._slots.take(slots, axis=0)
        starts, counts = np.divmod(entries[:, -1], 1 << 16)
        if (is_miss := (entries[:, :-1] != keys).any(axis=1)).any():
            tokens, counts[is_miss] = self._tokenise(chunks.filter(is_miss))
            starts[is_miss] = (
                len(self._tokens) + lengths_to_offsets(counts[is_miss])[:-1]
            )
            self._tokens = np.concatenate([self._tokens, tokens])
            insert_idx = np.flatnonzero(is_miss & is_cacheable)
            target_slots, first_idx = np.unique(slots[insert_idx], return_index=True)
            self._slots[target_slots] = np.column_stack([keys, starts << 16 | counts])[
                insert_idx[first_idx]
            ]
        return starts, counts

    def tokenise(self, texts: pa.StringArray) -> TokenisedBatch:
        """Tokenize a block of texts, which must not contain nulls."""
        if self._tokens.nbytes > CACHE_BYTES:
            self._forget()
        chunks, chunk_offsets = self._split(texts)
        encoded = chunks.dictionary_encode()
        codes = encoded.indices.to_numpy()
        starts, counts = (values[codes] for values in self._look_up(encoded.dictionary))
        tokens = self._tokens.take(concat_ranges(starts, counts), axis=0)
        return TokenisedBatch(
            tokens, lengths_to_offsets(counts)[chunk_offsets], chunks, counts
        )
