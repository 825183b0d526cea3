"""Versioned upserts: determine which incoming rows replace stored rows with the same key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from sondera.operators.skew import null_safe_join
from sondera.runtime import materialize_table

STORED = "_stored"

# For batches with at most this many keys, the key filter is pushed down to the Parquet reader.
MAX_PUSHDOWN_KEYS = 1000

_INCOMING = "_offered"
_IS_SUPERSEDED = "_is_displaced"


class Merge(NamedTuple):
    """Merge result: the ``incoming`` rows and the stored rows with the same keys (``matches``)."""

    incoming: DataFrame
    matches: DataFrame
    key: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The incoming rows to upsert."""
        unchanged_keys = self.matches.filter(~col(_IS_SUPERSEDED)).select(*self.key)
        return null_safe_join(self.incoming, unchanged_keys, self.key, "left_anti")

    @property
    def displaced(self) -> DataFrame:
        """The stored rows superseded by incoming rows."""
        return self.matches.filter(col(_IS_SUPERSEDED)).drop(_IS_SUPERSEDED)

    @property
    def pairs(self) -> DataFrame:
        """All incoming rows, each with its matching stored row, if any, as a ``STORED`` struct."""
        stored_structs = self.matches.drop(_IS_SUPERSEDED).select(
            *self.key, struct("*").alias(STORED)
        )
        return null_safe_join(self.incoming, stored_structs, self.key, "left")


def prefilter_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` by the incoming keys to prune row groups, if the batch is small enough."""
    keys = [row[0] for row in incoming.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return stored
    key_filter = col(key).isin([value for value in keys if value is not None])
    return stored.filter(key_filter | isnull(key) if None in keys else key_filter)


def merge_versions(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    allow_older: bool = False,
) -> Merge:
    """Match ``incoming`` to ``stored``; both must have one row per key, and null is a valid key.

    An incoming row replaces a stored row if its version is greater or, with ``allow_older``, if it
    differs. The merge is idempotent in both modes. The result has no lineage back to ``stored``,
    which can therefore be safely overwritten.

    The incoming and matched rows are materialized, so Spark knows their actual sizes. When they are
    small it broadcasts their keys, and the stored table is scanned without a shuffle.
    """
    incoming = materialize_table(incoming)
    incoming_versions = incoming.select(*key, struct(*version_cols).alias(_INCOMING))
    new = col(_INCOMING)
    old = struct(*version_cols)
    joined = null_safe_join(
        prefilter_by_keys(stored, incoming, key[0]), incoming_versions, key, "inner"
    )
    matches = joined.withColumn(
        _IS_SUPERSEDED, new != old if allow_older else new > old
    )
    return Merge(incoming, materialize_table(matches.drop(_INCOMING)), key)
