"""Queries over the Markdown notes of a documentation site."""

from pyspark.sql import DataFrame, SparkSession

from sondera.functions.plain_text import plain_text
from sondera.operators.layout import ensure_parallelism
from sondera.plans import note_store, site_update
from sondera.queries import inputs
from sondera.runtime import new_scratch_dir
from sondera.sinks.table_set import TableSet
from sondera.site import links, notes
from sondera.site.summaries import with_reading_time
from sondera.sources.tables import read_table


def _read_parsed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return notes.parse_notes(inputs.note_files(spark, data_dir))


def note_front_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's front matter into columns: title, description, tags, aliases and flags.

    One row per note. Notes with malformed front matter are retained with ``valid`` set to false.
    """
    return _read_parsed_notes(spark, data_dir).select(
        "file_path",
        "valid",
        "title",
        "description",
        "tags",
        "aliases",
        "is_draft",
        "is_marked",
    )


def note_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the created, modified and published timestamps of each note.

    One row per note, in UTC. Source precedence is front matter, then version control, then the
    file system.
    """
    dates_df = notes.with_dates(
        _read_parsed_notes(spark, data_dir), inputs.run_time(spark)
    )
    return dates_df.select(
        "file_path", "created", "modified", "published", "modified_source"
    )


def note_publish_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes published under each policy: all non-drafts, or only those marked.

    One row per policy and note, so that the policies can be compared before switching.
    """
    return notes.get_published_by_policy(_read_parsed_notes(spark, data_dir))


def note_alias_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each alias and permalink to its note and detect URL conflicts.

    One row per URL and published note. A redirect is safe only if exactly one note declares the
    URL and it does not shadow an existing note.
    """
    return notes.build_alias_redirects(
        _read_parsed_notes(spark, data_dir).filter(notes.is_published())
    )


def note_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wiki, Markdown and HTML links and classify them as external, anchor or internal.

    One row per note and distinct target, with its count. Images and links in code are ignored.
    """
    links_df = links.extract_links(
        notes.split_notes(inputs.note_files(spark, data_dir))
    )
    return links_df.select("file_path", "kind", "target", "n")


def note_link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve internal links under each strategy and check whether the target page exists.

    One row per note and target. ``found`` refers to the shortest-name strategy, which site builds
    use by default.
    """
    note_files_df = inputs.note_files(spark, data_dir)
    site_files_df = notes.site_files(note_files_df)
    resolved_df = links.resolve_links(
        links.extract_links(notes.split_notes(note_files_df)), site_files_df
    )
    target_cols = (f"{strategy}_target" for strategy in links.STRATEGIES)
    return links.with_found_flag(resolved_df, site_files_df).select(
        "file_path", "target", *target_cols, "found"
    )


def note_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each note's table of contents: headings up to level three, with depth and anchor.

    One row per heading. Notes with fewer than two headings or a disabled outline are excluded.
    """
    return notes.outlines(_read_parsed_notes(spark, data_dir))


def note_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each note's body to plain text and add its word count and reading time in minutes.

    One row per note. Links are replaced by their labels, images and comments are removed, and code
    is preserved verbatim.
    """
    bodies_df = notes.split_notes(
        ensure_parallelism(inputs.note_files(spark, data_dir))
    )
    plain_text_df = bodies_df.select(
        "file_path", "slug", plain_text("body").alias("plain_text")
    )
    return with_reading_time(plain_text_df, "plain_text")


def note_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed notes, merge the file changes and return each note's merge outcome.

    One row per note that exists before or after the merge: kept, updated, inserted or deleted. The
    latest change takes precedence, regardless of arrival order.
    """
    tables = TableSet(spark, new_scratch_dir(spark, "notes"))
    note_store.store_notes(inputs.note_files(spark, data_dir), tables)
    return note_store.merge_changes(read_table(spark, data_dir, "note_changes"), tables)


def site_incremental_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the site, apply file changes incrementally and return each page's outcome.

    One row per page that exists before or after the update, with its added and removed backlinks.
    An unchanged page is relinked if changes to other files affect how its links resolve.
    """
    tables = TableSet(spark, new_scratch_dir(spark, "site"))
    run_time = inputs.run_time(spark)
    site_update.build_stored_site(
        ensure_parallelism(inputs.note_files(spark, data_dir)), tables, run_time
    )
    return site_update.update_site(
        read_table(spark, data_dir, "note_changes"), tables, run_time
    )
