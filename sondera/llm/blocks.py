"""Vectorized text processing in size-limited blocks that bound Python worker memory.

Ragged data is stored as a flat array plus ``offsets``: row ``i`` contains the values from
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

BLOCK_BYTES = 2 << 20

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each ragged row along the last axis. Empty rows sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], axis=-1, dtype=dtype
    )
    return sums


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding ``budget`` by at most one row's cost."""
    bucket_ids = lengths_to_offsets(costs)[:-1] // budget
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(costs)]))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        windows *= _GOLDEN_RATIO_64
        windows += hashes[shift : shift + n_windows]
    return windows


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert ragged data to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Convert ragged data to an Arrow binary array holding the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a block of texts, where ``codes`` index into ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    counts = row_sums(is_word, parts.offsets.to_numpy())
    return EncodedWords(encoded.dictionary, codes[is_word], lengths_to_offsets(counts))


def matches(texts: pa.StringArray, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def map_blocks(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    block: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of ``columns``, about ``block`` bytes at a time.

    The first column (strings or lists) determines the block boundaries; oversized values are never
    split. The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first, *others = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(first.type)
                else pc.binary_length
            )
            for row_slice in slice_by_budget(
                length_fn(first).fill_null(0).to_numpy(), block
            ):
                yield func(first[row_slice], *(other[row_slice] for other in others))
        # The worker outlives the task, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    input_struct = struct(*(col.alias(f"_{i}") for i, col in enumerate(columns)))
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args`` and return a getter that calls ``factory(*args)`` once per Python worker.

    ``args`` must be bounded in size. The result stays cached for as long as the worker is reused.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["arguments"])
        return worker_cache["built"]

    return get_or_create
