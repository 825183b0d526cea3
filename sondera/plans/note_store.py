"""Maintain a table of a site's parsed notes from file change events.

A deleted note is kept as a tombstone, so that a late-arriving older change cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from sondera.functions.columns import or_empty, or_zero
from sondera.operators.merge import STORED, Merge, merge_versions
from sondera.operators.ranking import latest_per_key
from sondera.sinks.keyed_table import Upsert
from sondera.sinks.table_set import TableSet
from sondera.site.notes import FIELDS, filter_notes, parse_notes

NOTES_TABLE = "notes"

PATH = "file_path"
CHANGE_VERSION_COLUMNS = ["changed_at", "change_id"]


def with_default_change_columns(files: DataFrame) -> DataFrame:
    """Add the change columns of :func:`get_latest_changes`, with defaults for unchanged files."""
    defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("bigint"),
        "is_deleted": lit(False),
    }
    return files.withColumns(defaults)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per file, with its resulting ``file_text`` and ``is_deleted`` flag."""
    state_columns = {
        "file_text": or_empty("file_text"),
        "is_deleted": col("change_kind") == "delete",
    }
    return latest_per_key(changes, [PATH], CHANGE_VERSION_COLUMNS).withColumns(
        state_columns
    )


def _to_storage_rows(files: DataFrame) -> DataFrame:
    return parse_notes(
        files.select(PATH, "file_text", *CHANGE_VERSION_COLUMNS, "is_deleted")
    ).drop(FIELDS)


def build_initial_notes(files: DataFrame) -> DataFrame:
    """Build the notes table rows for files with no change history."""
    return _to_storage_rows(with_default_change_columns(files))


def store_notes(files: DataFrame, tables: TableSet) -> None:
    """Overwrite the notes table with the notes parsed from ``files``."""
    tables.commit({NOTES_TABLE: Upsert(PATH, build_initial_notes(files))})


def read_current_notes(tables: TableSet) -> DataFrame:
    """Read the stored notes, excluding tombstones."""
    return tables.read(NOTES_TABLE).filter(~col("is_deleted")).drop("is_deleted")


def plan_changes(changes: DataFrame, tables: TableSet) -> tuple[Merge, Upsert]:
    """Plan the merge and upsert of changes into the notes table, parsing only each file's latest."""
    incoming = _to_storage_rows(get_latest_changes(filter_notes(changes)))
    merge = merge_versions(
        tables.read(NOTES_TABLE).drop("body"), incoming, [PATH], CHANGE_VERSION_COLUMNS
    )
    return merge, tables.upsert(NOTES_TABLE, PATH, merge.displaced, merge.accepted)


def merge_changes(changes: DataFrame, tables: TableSet) -> DataFrame:
    """Apply file changes in any order; return the outcome for each note present before or after."""
    merge, upsert = plan_changes(changes, tables)
    tables.commit({NOTES_TABLE: upsert})
    existed = ~coalesce(col(STORED)["is_deleted"], lit(True))
    n_changes = count_distinct("change_id").alias("n_changes")
    change_counts = filter_notes(changes).groupBy(PATH).agg(n_changes)
    changed_notes = merge.pairs.select(
        PATH, existed.alias("existed"), col("change_id").alias("last_change_id")
    ).join(change_counts, PATH)
    outcome = (
        when(isnull("n_changes"), "kept")
        .when(col("is_deleted"), "deleted")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return (
        tables.read(NOTES_TABLE)
        .join(changed_notes, PATH, "left")
        .filter(~col("is_deleted") | col("existed"))
        .select(
            PATH,
            outcome.alias("outcome"),
            or_zero("n_changes").alias("n_changes"),
            "last_change_id",
            "slug",
            when(~col("is_deleted"), col("title")).alias("title"),
        )
    )
