"""Build the documentation site's content index and listings from a folder of Markdown notes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from sondera.functions.markdown import link_targets
from sondera.functions.plain_text import plain_text
from sondera.functions.text import escape_html
from sondera.runtime import run_concurrently, materialize_table, temporary_tables
from sondera.sinks.tables import replace_parquet
from sondera.site import links, listings, notes
from sondera.sources.note_folder import find_site_files, read_texts

PAGES = "site_pages.parquet"
CONTENT_INDEX = "content_index"
ALIASES = "aliases.parquet"
TAG_PAGES = "tag_pages.parquet"
FOLDERS = "folders.parquet"
INVALID_NOTES = "invalid_front_matter.parquet"

_PAGE_COLUMNS = (
    "slug file_path title links tags page_text modified_at description".split()
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SiteOptions:
    """Configuration for a site build."""

    ignored: Sequence[str] = notes.IGNORED_FOLDERS
    ignore_patterns: Sequence[str] | None = None
    policy: str = notes.REMOVE_DRAFTS
    link_strategy: str = "shortest"
    date_priority: Sequence[str] = notes.DATE_SOURCES
    include_empty: bool = True


def _with_file_timestamps(files: DataFrame, file_times: DataFrame | None) -> DataFrame:
    """Join the supplied file timestamps, which take precedence over file system timestamps."""
    if file_times is None:
        return files
    on_disk = files.withColumnRenamed("modified_at", "_on_disk")
    joined = on_disk.join(file_times, "file_path", "left")
    timestamp_columns = [
        name for name in ("modified_at", "_on_disk") if name in joined.columns
    ]
    return joined.withColumn("modified_at", coalesce(*timestamp_columns)).drop(
        "_on_disk"
    )


def prepare_notes(
    files: DataFrame, run_time: datetime, options: SiteOptions
) -> DataFrame:
    """Extract each note's metadata, text and link targets, so no later step needs its Markdown."""
    parsed = notes.parse_notes(files, options.ignored)
    enriched = parsed.withColumns(
        {"page_text": plain_text("body"), "targets": link_targets("body")}
    )
    return notes.with_dates(enriched, run_time, options.date_priority).drop(
        notes.FIELDS, "body"
    )


def assemble_pages(
    prepared: DataFrame, files: DataFrame, options: SiteOptions
) -> DataFrame:
    """Return one published note per slug, with its resolved outgoing ``links``.

    Deduplication and link resolution use only keys, so the page text is only part of the final join.
    """
    published = prepared.filter(notes.is_published(options.policy))
    deduplicated_paths = (
        published.groupBy("slug")
        .agg(F.max("file_path").alias("file_path"))
        .drop("slug")
    )
    resolved_links = links.resolve_links(
        links.extract_links(published, "targets"), files
    )
    page_links = deduplicated_paths.join(
        links.collect_outgoing_links(resolved_links, options.link_strategy),
        "file_path",
        "left",
    )
    pages = published.join(page_links, "file_path").withColumn(
        "links", coalesce("links", array())
    )
    return pages if options.include_empty else pages.filter(col("page_text") != "")


def content_index(pages: DataFrame) -> DataFrame:
    """Build the per-page records loaded by the site's scripts, with HTML-escaped content."""
    return pages.select(
        "slug",
        "file_path",
        "title",
        "tags",
        "links",
        col("modified_at").alias("modified"),
        escape_html("page_text").alias("content"),
    )


def _report_invalid_notes(parsed: DataFrame, location: str) -> None:
    invalid = replace_parquet(
        parsed.filter(~col("valid")).select("file_path"), location
    )
    if count := invalid.count():
        _log.warning("%d notes have invalid front matter; see %s", count, location)


def publish_site(
    pages: DataFrame,
    prepared: DataFrame,
    folder: str,
    run_time: datetime,
    options: SiteOptions,
) -> DataFrame:
    """Overwrite every output under ``folder`` and return the content index."""
    spark = pages.sparkSession
    published = prepared.filter(notes.is_published(options.policy))
    output_pages = pages.withColumn("modified_at", col("modified")).select(
        *_PAGE_COLUMNS
    )

    def write(name: str, df: DataFrame) -> DataFrame:
        return replace_parquet(df, f"{folder}/{name}")

    stored_pages, *_ = run_concurrently(
        spark,
        lambda: write(PAGES, output_pages),
        lambda: write(ALIASES, notes.build_alias_redirects(published)),
        partial(_report_invalid_notes, prepared, f"{folder}/{INVALID_NOTES}"),
    )
    index = content_index(stored_pages)
    run_concurrently(
        spark,
        lambda: index.drop("modified").write.json(
            f"{folder}/{CONTENT_INDEX}", "overwrite"
        ),
        lambda: write(TAG_PAGES, listings.tag_pages(stored_pages)),
        lambda: write(FOLDERS, listings.folder_listing(stored_pages, run_time)),
    )
    return index


@temporary_tables()
def build_site(
    spark: SparkSession,
    notes_folder: str,
    output_folder: str,
    run_time: datetime,
    file_times: DataFrame | None = None,
    options: SiteOptions = SiteOptions(),
) -> DataFrame:
    """Overwrite the pages table, the JSON content index and the listings; return the content index.

    ``file_times`` may supply ``created_at``, ``modified_at`` or ``committed_at`` per ``file_path``,
    since a copied folder does not preserve them. Every output is fully overwritten, so a rerun
    leaves no stale data.
    """
    files = find_site_files(
        spark, notes_folder, options.ignored, options.ignore_patterns
    )
    texts = read_texts(_with_file_timestamps(files, file_times))
    prepared = materialize_table(prepare_notes(texts, run_time, options))
    pages = assemble_pages(prepared, files, options)
    return publish_site(pages, prepared, output_folder, run_time, options)
