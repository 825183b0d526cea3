"""Parse the files of a documentation folder into notes with keys, metadata, dates and outlines.

The input has ``file_path`` and ``file_text`` columns, plus file timestamps where dates are needed.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from sondera.functions import markdown
from sondera.functions.dates import timestamp_literal, parse_iso_utc
from sondera.functions.front_matter import (
    field_date_text,
    field_flag,
    field_is_false,
    field_list,
    field_text,
    parse_front_matter,
)
from sondera.functions.paths import (
    file_name,
    file_stem,
    parent,
    resolve_path,
    simple_slug,
    slug_path,
    slug_text,
)
from sondera.functions.text import replace_all, trim
from sondera.operators.layout import compute_once
from sondera.operators.skew import with_group_aggregates
from sondera.runtime import materialize

IGNORED_FOLDERS = ("private", "templates")

# Column holding all top-level front-matter fields; see sondera.functions.front_matter.
FIELDS = "fields"

FRONT_MATTER = "frontmatter"
GIT = "git"
FILE_SYSTEM = "filesystem"
DATE_SOURCES = (FRONT_MATTER, GIT, FILE_SYSTEM)

# Front-matter keys for each date, in priority order.
_DATE_KEYS = {
    "created": ("created", "date"),
    "modified": ("modified", "lastmod", "updated", "last-modified", "created", "date"),
    "published": ("published", "publishDate", "date"),
}

# Input columns for each date from sources other than the front matter.
_DATE_COLUMNS = {
    "created": {FILE_SYSTEM: "created_at"},
    "modified": {GIT: "committed_at", FILE_SYSTEM: "modified_at"},
}

REMOVE_DRAFTS = "remove_drafts"
EXPLICIT = "explicit"
POLICIES = (REMOVE_DRAFTS, EXPLICIT)


def is_note() -> Column:
    """Return whether a file is Markdown."""
    return col("file_path").endswith(".md")


def site_files(
    files: DataFrame, ignored_folders: Sequence[str] = IGNORED_FOLDERS
) -> DataFrame:
    """Return the files that belong to the site, each with its ``slug``.

    Excludes hidden paths, top-level ``ignored_folders`` and files without an extension.
    """
    path = col("file_path")
    is_hidden = path.startswith(".") | path.contains("/.")
    is_ignored = substring_index(path, "/", 1).isin(*ignored_folders)
    included_files = files.filter(
        ~is_hidden & ~is_ignored & file_name(path).contains(".")
    )
    return included_files.withColumn("slug", slug_path(path))


def filter_notes(
    files: DataFrame, ignored_folders: Sequence[str] = IGNORED_FOLDERS
) -> DataFrame:
    """Return the Markdown files that belong to the site, each with its ``slug``."""
    return site_files(files, ignored_folders).filter(is_note())


def _note_text() -> Column:
    return trim(regexp_replace("file_text", r"\A\x{FEFF}", ""))


def scan_files(
    files: DataFrame, ignored_folders: Sequence[str] = IGNORED_FOLDERS
) -> DataFrame:
    """Return each site file's keys, length (notes only) and number of files sharing its slug."""
    scanned = site_files(files, ignored_folders).select(
        "file_path",
        is_note().alias("is_note"),
        "slug",
        when(is_note(), length(_note_text())).cast("bigint").alias("n_chars"),
    )
    return with_group_aggregates(
        materialize(scanned), ["slug"], {"n_same_slug": count("*")}
    ).select(
        "file_path",
        "is_note",
        "slug",
        simple_slug("slug").alias("simple_slug"),
        "n_same_slug",
        "n_chars",
    )


def split_notes(
    files: DataFrame,
    ignored_folders: Sequence[str] = IGNORED_FOLDERS,
    fence: str = "---",
) -> DataFrame:
    """Split each note's ``file_text`` into ``front_matter`` and ``body`` at the ``fence`` lines."""
    pattern = rf"(?dms)\A\Q{fence}\E\n(.*?)^\Q{fence}\E(?:\n|\z)"
    text = replace_all(_note_text(), {"\r\n": "\n"})
    notes = compute_once(filter_notes(files, ignored_folders), file_text=text)
    columns = {
        "front_matter": regexp_extract("file_text", pattern, 1),
        "body": regexp_replace("file_text", pattern, ""),
    }
    return notes.withColumns(columns).drop("file_text")


def parse_notes(
    files: DataFrame,
    ignored_folders: Sequence[str] = IGNORED_FOLDERS,
    language: str = "yaml",
    fence: str = "---",
) -> DataFrame:
    """Parse each note's front matter into columns, treating it as empty if it is not ``valid``."""
    fields = parse_front_matter("front_matter", language)
    parsed = compute_once(
        split_notes(files, ignored_folders, fence), **{FIELDS: fields}
    )
    metadata = {
        "valid": isnotnull(FIELDS),
        "title": coalesce(field_text(FIELDS, "title"), file_stem("file_path")),
        "description": col(FIELDS)["description"]["text"],
        "tags": array_distinct(transform(field_list(FIELDS, "tags", "tag"), slug_text)),
        "aliases": field_list(FIELDS, "aliases", "alias"),
        "permalink": field_text(FIELDS, "permalink"),
        "css_classes": field_list(FIELDS, "cssclasses", "cssclass"),
        "social_image": field_text(FIELDS, "socialImage", "image", "cover"),
        "is_draft": field_flag(FIELDS, "draft"),
        "is_marked": field_flag(FIELDS, "publish"),
    }
    return parsed.withColumns(metadata).drop("front_matter")


def with_dates(
    notes: DataFrame, run_time: datetime, priority: Sequence[str] = DATE_SOURCES
) -> DataFrame:
    """Add ``created``, ``modified``, ``published`` and ``modified_source`` to parsed notes.

    Each date comes from the first source in ``priority`` with a non-null value. It defaults to
    ``run_time`` if that value is not a valid date, or if no source has one.
    """

    def get_source_columns(date: str) -> dict[str, str]:
        """Map each available source of ``date`` to its column name, in priority order."""
        columns = {FRONT_MATTER: f"_{date}_text", **_DATE_COLUMNS.get(date, {})}
        return {
            source: columns[source]
            for source in priority
            if columns.get(source) in known_cols
        }

    def coalesce_sources(date: str, value_fn: Callable[[str, str], Column]) -> Column:
        result = lit(None)
        for source, name in reversed(get_source_columns(date).items()):
            result = when(isnotnull(name), value_fn(source, name)).otherwise(result)
        return result

    def to_timestamp(source: str, name: str) -> Column:
        return (
            parse_iso_utc(name)
            if source == FRONT_MATTER
            else col(name).cast("timestamp_ntz")
        )

    raw_dates = {
        f"_{date}_text": field_date_text(FIELDS, *keys)
        for date, keys in _DATE_KEYS.items()
    }
    known_cols = {*notes.columns, *raw_dates}
    fallback = timestamp_literal(run_time)
    dates = {
        date: coalesce(coalesce_sources(date, to_timestamp), fallback)
        for date in _DATE_KEYS
    }
    dates["modified_source"] = coalesce_sources(
        "modified", lambda source, _: lit(source)
    ).cast("string")
    return compute_once(notes, **raw_dates).withColumns(dates).drop(*raw_dates)


def is_published(policy: str = REMOVE_DRAFTS) -> Column:
    """Return whether a parsed note is published under ``policy``.

    ``REMOVE_DRAFTS`` publishes all non-drafts; ``EXPLICIT`` requires the ``publish`` flag.
    """
    if policy not in POLICIES:
        raise ValueError(f"The policy must be one of {POLICIES}, not {policy}")
    return col("is_marked") if policy == EXPLICIT else ~col("is_draft")


def get_published_by_policy(notes: DataFrame) -> DataFrame:
    """Return one row per policy and note published under that policy."""
    policies = array_compact(array(*(when(is_published(p), p) for p in POLICIES)))
    return notes.select(explode(policies).alias("policy"), "file_path", "slug", "title")


def build_alias_redirects(notes: DataFrame) -> DataFrame:
    """Build redirects from the aliases and permalinks of published notes, and flag conflicts.

    ``n_claims`` counts the notes that use an alias; ``shadows_note`` flags a collision with a slug.
    """
    folder = parent(rtrim(col("target"), lit("/")))

    def to_absolute(address: Column) -> Column:
        is_relative = address.startswith("./") | address.startswith("../")
        return when(is_relative, resolve_path(folder, address)).otherwise(address)

    def make_route(address: Column, is_slug: bool = False) -> Column:
        return struct(address.alias("alias"), lit(is_slug).alias("is_slug"))

    slugs = transform("aliases", lambda alias: slug_path(concat(alias, lit(".md"))))
    addresses = transform(
        array_compact(array_append(slugs, col("permalink"))), to_absolute
    )
    aliases = transform(array_distinct(addresses), lambda address: make_route(address))
    routes = notes.withColumn("target", simple_slug("slug")).select(
        "file_path",
        "target",
        inline(array_append(aliases, make_route(col("slug"), True))),
    )
    is_slug = col("is_slug")
    aggregates = {"n_claims": count_if(~is_slug), "shadows_note": F.max(is_slug)}
    flagged_routes = with_group_aggregates(materialize(routes), ["alias"], aggregates)
    return flagged_routes.filter(~is_slug).select(
        "alias", "file_path", "target", *aggregates
    )


def outlines(notes: DataFrame, max_level: int = 3, min_headings: int = 2) -> DataFrame:
    """Build a table of contents for each parsed note with enough headings, unless disabled."""
    toc_enabled = notes.filter(~field_is_false(FIELDS, "enableToc"))
    with_headings = compute_once(
        toc_enabled, headings=markdown.headings("body", max_level)
    )
    anchors = markdown.make_anchors_unique(
        transform("headings.text", markdown.heading_anchor)
    )
    tocs = with_headings.filter(size("headings") >= min_headings).select(
        "file_path",
        "headings",
        anchors.alias("anchors"),
        array_min("headings.level").alias("top"),
    )
    return tocs.select("*", posexplode("headings").alias("index", "entry")).select(
        "file_path",
        (col("index") + 1).alias("position"),
        (col("entry.level") - col("top")).alias("depth"),
        col("entry.text").alias("heading"),
        col("anchors")[col("index")].alias("anchor"),
    )
