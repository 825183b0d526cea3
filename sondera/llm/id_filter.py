"""Bitmap pre-filter that avoids shuffling documents that cannot match a join on ``doc_id``.

The ids are hashed into a fixed-size bitmap, which is broadcast. An unset bit rules a document out.
A set bit may be a false positive, which the exact join resolves. Results are therefore the same at
any scale, but the filter becomes less selective as the number of ids approaches the number of bits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sondera.llm.corpus import unique_column_name

# Number of 64-bit words in the bitmap (134 million bits), and so the maximum rows broadcast.
N_WORDS = 1 << 21


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches for ``ids``, by ``doc_id``."""
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_index = pmod(shiftright(id_hash, 6), lit(N_WORDS))
    bit_index = pmod(id_hash, lit(64))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    index_col = unique_column_name(docs, "word_number")
    word_col = unique_column_name(docs, "word")
    bitmap = broadcast(
        ids.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(word_col))
    )
    is_set = (
        isnotnull("doc_id")
        & (word_index == col(index_col))
        & (mask.bitwiseAND(col(word_col)) != 0)
    )
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )
