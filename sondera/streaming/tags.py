"""Maintain the count of published notes per tag from a stream of file changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sondera.operators.conform import union_by_name
from sondera.plans import note_store
from sondera.plans.note_store import NOTES_TABLE, PATH
from sondera.runtime import materialize
from sondera.sinks.keyed_table import Upsert
from sondera.sinks.table_set import TableOverwrite, TableSet
from sondera.site.listings import explode_tag_memberships
from sondera.streaming.control import start_foreach_batch

TAG_COUNTS_TABLE = "tag_counts"


def _compute_tag_deltas(notes_df: DataFrame, sign: int) -> DataFrame:
    published_df = notes_df.filter(~col("is_deleted") & ~col("is_draft"))
    n_direct = col("is_direct").cast("int") * sign
    return explode_tag_memberships(published_df.select("tags")).select(
        "tag", lit(sign).alias("n_notes"), n_direct.alias("n_direct")
    )


def _merge_tag_counts(*count_dfs: DataFrame) -> TableOverwrite:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_notes", "n_direct"))
    return TableOverwrite(
        union_by_name(count_dfs)
        .groupBy("tag")
        .agg(*sum_exprs)
        .filter(col("n_notes") > 0)
    )


def update_tag_counts(changes: DataFrame, tables: TableSet) -> None:
    """Apply a batch of file changes to the notes table and update the tag counts incrementally."""
    merge_result, notes_update = note_store.plan_changes(changes, tables)
    counts_overwrite = _merge_tag_counts(
        tables.read(TAG_COUNTS_TABLE),
        _compute_tag_deltas(merge_result.accepted, 1),
        _compute_tag_deltas(merge_result.displaced, -1),
    )
    tables.commit({NOTES_TABLE: notes_update, TAG_COUNTS_TABLE: counts_overwrite})


def maintain_tag_counts(
    files: DataFrame, changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``TAG_COUNTS_TABLE``, reading ``files`` only for the initial load."""
    tables = TableSet(files.sparkSession, folder)
    if TAG_COUNTS_TABLE not in tables:
        notes_df = materialize(note_store.build_initial_notes(files))
        counts_overwrite = _merge_tag_counts(_compute_tag_deltas(notes_df, 1))
        tables.commit(
            {NOTES_TABLE: Upsert(PATH, notes_df), TAG_COUNTS_TABLE: counts_overwrite}
        )
    return start_foreach_batch(
        changes, update_tag_counts, folder, TAG_COUNTS_TABLE, every
    )
