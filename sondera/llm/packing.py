"""Pack documents into training sequences with hierarchical best-fit bin packing.

Document pieces are hashed into partitions of bounded size, and each partition is packed with
best-fit decreasing. Nearly full bins are final. Underfilled bins from several partitions become
the items of the next best-fit round, in a tree reduction that ends with a single partition.
Packing uses only lengths; the remaining columns are joined to the placements at the end.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from sondera.functions.columns import or_zero
from sondera.llm.blocks import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    to_struct_array,
)
from sondera.llm.bpe import Codec, Tokenizer
from sondera.llm.corpus import readable, unique_column_name
from sondera.runtime import materialize_table

ITEMS_PER_PARTITION = 50_000
FAN_IN = 32

_PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, partition bigint, open_fill bigint"
)


def encode_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and the packed ``ids``.
    All pieces of a document except the last are full. Null or empty text yields one piece holding
    only ``end_id``. Every row is processed regardless of its ``doc_id``; other columns are ignored.
    """

    def encode_batch(codec: Codec, texts: pa.StringArray) -> pa.Array:
        offsets, ids = codec.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_index = parent_indices(n_pieces)
        piece_offsets = lengths_to_offsets(n_pieces)
        piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
        start = piece_index * capacity
        length = np.minimum(n_tokens[doc_index] - start, capacity)
        packed_ids = to_binary_array(lengths_to_offsets(length), ids)
        pieces = to_struct_array(
            piece=piece_index.astype(np.int32),
            start=start,
            length=length,
            ids=packed_ids,
        )
        return to_list_array(piece_offsets, pieces)

    encoded = docs.select(
        "doc_id",
        tokenizer.apply(encode_batch, _PIECES_TYPE, readable()).alias("pieces"),
    )
    return encoded.select("doc_id", inline_outer("pieces"))


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id and its offset in that bin. A bin's id is its first item's index.
    """
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths):
        free_size, bin_id = capacity, item
        if (index := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


def _pack_partition(
    items: pa.Table, capacity: int, fill_threshold: float, max_open_bins: int
) -> pa.Table:
    """Pack one partition, setting ``open_fill`` on the first item of each bin that stays open.

    Best fit leaves at most one bin half empty, and only such a bin can merge into another. The
    emptiest ``max_open_bins`` bins therefore give the next round all the free space it can use.
    """
    items = items.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("item", "ascending")]
    )
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bin_ids, offsets = best_fit(lengths.tolist(), capacity)
    fill = np.bincount(bin_ids, lengths, len(item_ids)).astype(np.int64)
    underfilled = np.flatnonzero(
        (bin_ids == np.arange(len(item_ids))) & (fill < fill_threshold * capacity)
    )
    is_final = np.ones(len(item_ids), bool)
    is_final[
        underfilled[np.argsort(fill[underfilled], kind="stable")[:max_open_bins]]
    ] = False
    placements = {"item": item_ids, "bin": item_ids[bin_ids], "offset": offsets}
    next_round_cols = {
        "partition": items["partition"],
        "open_fill": pa.array(fill, mask=is_final),
    }
    return pa.table(placements | next_round_cols)


def _compose_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Resolve the final placements of ``inner`` items from those of their bins in ``outer``."""
    merged_bins = outer.filter(col("item") != col("bin")).toDF("bin", "host", "shift")
    return inner.join(merged_bins, "bin", "left").select(
        "item",
        coalesce("host", "bin").alias("bin"),
        (col("offset") + or_zero("shift")).alias("offset"),
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    items_per_partition: int = ITEMS_PER_PARTITION,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each :func:`encode_and_split` piece.

    A bin is final once its fill ratio reaches ``fill_threshold``. Ties are broken by a hash of
    ``doc_id`` and ``piece``, so the packing is independent of input partitioning. Duplicate rows
    and rows with a null id are all packed. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and other columns are preserved. Empty input returns no rows. Raises ``ValueError``
    if a ``length`` is null, negative or greater than ``capacity``.
    """
    if fan_in < 2:
        raise ValueError("Each round must merge at least two partitions.")
    join_key = unique_column_name(pieces, "item")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        join_key, monotonically_increasing_id()
    )
    pieces = materialize_table(indexed)
    has_valid_length = col("length").between(0, capacity)
    n_pieces, n_valid = pieces.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 0 to {capacity}."
        )

    n_partitions = max(ceil(n_pieces / items_per_partition), 1)
    max_open_bins = ceil(items_per_partition / fan_in)

    def pack_group(items: pa.Table) -> pa.Table:
        return _pack_partition(items, capacity, fill_threshold, max_open_bins)

    piece_hash = xxhash64(coalesce("doc_id", join_key), "piece")
    items = pieces.select(
        join_key, "length", piece_hash, pmod(piece_hash, lit(n_partitions))
    )
    rounds = []
    while True:
        partitions = items.toDF("item", "length", "draw", "partition").groupBy(
            "partition"
        )
        packed = materialize_table(
            partitions.applyInArrow(pack_group, _PLACEMENT_SCHEMA)
        )
        rounds.append(packed.select("item", "bin", "offset"))
        if n_partitions == 1:
            break
        n_partitions = ceil(n_partitions / fan_in)
        parent_partition = col("partition") % n_partitions
        items = packed.dropna(subset="open_fill").select(
            "item", "open_fill", "partition", parent_partition
        )
    placements = reduce(_compose_placements, reversed(rounds)).toDF(
        join_key, "sequence_id", "offset"
    )
    return pieces.join(placements, join_key).drop(join_key)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
