"""Incrementally update a built site from file changes, parsing only the notes that changed.

Adding or deleting a file can change how links in unchanged notes resolve, so the stored link targets
of all notes are resolved again. This requires their keys, but not their Markdown.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from sondera.functions.columns import or_zero
from sondera.functions.paths import simple_slug
from sondera.operators.conform import union_by_name
from sondera.operators.merge import merge_versions
from sondera.plans.note_store import (
    CHANGE_VERSION_COLUMNS,
    PATH,
    with_default_change_columns,
    get_latest_changes,
)
from sondera.plans.site_build import (
    SiteOptions,
    assemble_pages,
    prepare_notes,
    publish_site,
)
from sondera.runtime import materialize, materialize_table, temporary_tables
from sondera.sinks.keyed_table import Upsert
from sondera.sinks.table_set import TableSet
from sondera.site import notes

# All site files, with notes in prepared form. Deleted files are kept as tombstones so that
# late-arriving older changes are ignored.
FILES_TABLE = "site_files"
# The source file and outgoing links of each published page.
PAGES_TABLE = "page_states"

UNCHANGED = "unchanged"

_PAGE_ATTRIBUTE_COLUMNS = ["file_path", "title", "tags", "links"]
_STATE_COLUMNS = ["slug", *_PAGE_ATTRIBUTE_COLUMNS, "digest"]


def _to_storage_rows(
    files: DataFrame, run_time: datetime, options: SiteOptions
) -> DataFrame:
    prepared = prepare_notes(
        files.withColumn("digest", sha2("file_text", 256)), run_time, options
    )
    assets = notes.site_files(files, options.ignored).filter(~notes.is_note())
    return union_by_name(
        [prepared, assets.select(PATH, "slug", *CHANGE_VERSION_COLUMNS, "is_deleted")]
    )


def _publish(
    files: DataFrame, tables: TableSet, run_time: datetime, options: SiteOptions
) -> DataFrame:
    """Publish the site from the stored ``files`` and return its page states."""
    active_files = files.filter(~col("is_deleted"))
    prepared = active_files.filter(notes.is_note())
    pages = materialize_table(assemble_pages(prepared, active_files, options))
    publish_site(pages, prepared, tables.folder, run_time, options)
    return pages.select(*_STATE_COLUMNS)


@temporary_tables()
def build_stored_site(
    files: DataFrame,
    tables: TableSet,
    run_time: datetime,
    options: SiteOptions = SiteOptions(),
) -> None:
    """Build the site from ``files`` in ``tables.folder`` and store state for incremental updates."""
    stored = materialize_table(
        _to_storage_rows(with_default_change_columns(files), run_time, options)
    )
    pages = _publish(stored, tables, run_time, options)
    tables.commit(
        {FILES_TABLE: Upsert(PATH, stored), PAGES_TABLE: Upsert("slug", pages)}
    )


def _diff_page_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every slug with its ``outcome``, its new state, and the links it gained and lost."""
    old = before.select("slug", struct("file_path", "digest", "links").alias("old"))
    is_edited = (col("old.file_path") != col(PATH)) | (
        col("old.digest") != col("digest")
    )
    outcome = (
        when(isnull("old"), "added")
        .when(isnull(PATH), "removed")
        .when(is_edited, "edited")
        .when(col("old.links") != col("links"), "relinked")
        .otherwise(UNCHANGED)
    )
    old_links, new_links = (coalesce(name, array()) for name in ("old.links", "links"))
    link_deltas = (
        array_except(new_links, old_links).alias("gained"),
        array_except(old_links, new_links).alias("lost"),
    )
    return old.join(after, "slug", "full").select(
        *_STATE_COLUMNS, outcome.alias("outcome"), *link_deltas
    )


def _with_backlink_deltas(page_diff: DataFrame) -> DataFrame:
    def count_links(name: str) -> Column:
        return count(name).alias(name)

    delta_columns = ("gained", "lost")
    links = (
        page_diff.select(explode(name).alias("address"), lit(True).alias(name))
        for name in delta_columns
    )
    counts = (
        union_by_name(links).groupBy("address").agg(*map(count_links, delta_columns))
    )
    pages = page_diff.withColumn("address", simple_slug("slug")).drop(*delta_columns)
    backlink_counts = (
        or_zero(name).alias(f"n_backlinks_{name}") for name in delta_columns
    )
    return pages.join(counts, "address", "left").select(
        "slug", "outcome", *_PAGE_ATTRIBUTE_COLUMNS, *backlink_counts
    )


@temporary_tables()
def update_site(
    changes: DataFrame,
    tables: TableSet,
    run_time: datetime,
    options: SiteOptions = SiteOptions(),
) -> DataFrame:
    """Apply file changes in any order to a stored site and return the outcome for each page.

    A changed file uses its change timestamp as its modification time. The outputs are written before
    the change is committed, so an interrupted update can simply be rerun.
    """
    latest_changes = (
        get_latest_changes(changes)
        .drop("change_kind")
        .withColumn("modified_at", col("changed_at"))
    )
    stored = tables.read(FILES_TABLE)
    before = tables.read(PAGES_TABLE)
    incoming = _to_storage_rows(latest_changes, run_time, options)
    merge = merge_versions(
        stored.select(PATH, *CHANGE_VERSION_COLUMNS),
        incoming,
        [PATH],
        CHANGE_VERSION_COLUMNS,
    )
    after = before
    if not merge.accepted.isEmpty():
        files = union_by_name(
            [stored.join(merge.displaced, PATH, "left_anti"), merge.accepted]
        )
        after = _publish(files, tables, run_time, options)
    page_diff = materialize_table(_diff_page_states(before, after))
    changed_pages = page_diff.filter(col("outcome") != UNCHANGED).select(
        *_STATE_COLUMNS
    )
    tables.commit(
        {
            FILES_TABLE: tables.upsert(
                FILES_TABLE, PATH, merge.displaced, merge.accepted
            ),
            PAGES_TABLE: tables.upsert(
                PAGES_TABLE, "slug", changed_pages, changed_pages.dropna(subset=PATH)
            ),
        }
    )
    return materialize(_with_backlink_deltas(page_diff))
