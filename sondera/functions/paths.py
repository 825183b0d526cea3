"""Column expressions for file paths and the documentation page slugs derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import SPACE, replace_all

HOME = "/"

# Replacements for characters that are not allowed in a slug.
_SLUG_REPLACEMENTS = {"&": "-and-", "%": "-percent", "?": "", "#": ""}

# A percent-encoded character in well-formed UTF-8 (RFC 3629, section 4).
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER = "|".join(
    (
        "%[0-7][0-9A-F]",
        f"%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}",
        f"%(?:E0%[AB][0-9A-F]|ED%[89][0-9A-F]|E[1-9A-CEF]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}",
        f"%(?:F0%[9AB][0-9A-F]|F4%8[0-9A-F]|F[1-3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    )
)


@reusable
def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(column(path), "/", -1)


@reusable
def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), r"\.[^.]*+\z", "")


def parent(path: ColumnOrName) -> Column:
    """Return the parent path, or an empty string for a root-level path."""
    return regexp_extract(column(path), r"(?s)\A(.*)/", 1)


def segments(path: ColumnOrName) -> Column:
    """Split a path into its non-empty segments."""
    return array_remove(split(column(path), "/"), "")


def prefixes(path: ColumnOrName) -> Column:
    """Return each ancestor of a path, followed by the path itself: ``a``, ``a/b``, ``a/b/c``."""
    path = column(path)
    parts = split(path, "/")
    return transform(parts, lambda _, i: array_join(F.slice(parts, 1, i + 1), "/"))


def slug_text(text: ColumnOrName) -> Column:
    """Slugify a string for use in a page URL, preserving case, accents and slashes."""
    return replace_all(regexp_replace(column(text), SPACE, "-"), _SLUG_REPLACEMENTS)


@reusable
def slug_path(path: ColumnOrName) -> Column:
    """Slugify a file path, stripping ``.md`` or ``.html`` and mapping ``_index`` to ``index``."""
    without_extension = regexp_replace(column(path), r"\.(?:md|html)\z", "")
    return regexp_replace(slug_text(without_extension), r"(?<![^/])_index\z", "index")


def is_index(slug: ColumnOrName) -> Column:
    """Return whether a slug refers to a folder's index page."""
    return file_name(slug) == "index"


@reusable
def simple_slug(slug: ColumnOrName) -> Column:
    """Normalize a slug for use in links: ``a/index`` becomes ``a/`` and ``index`` becomes ``/``."""
    return regexp_replace(column(slug), r"(?:\A|/)index\z", "/")


def resolve_path(folder: ColumnOrName, relative_path: ColumnOrName) -> Column:
    """Resolve a path with ``.`` and ``..`` against ``folder``, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_segments = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent_segments).otherwise(
            array_append(acc, segment)
        )

    relative_segments = array_remove(segments(relative_path), ".")
    return array_join(
        aggregate(relative_segments, segments(folder), apply_segment), "/"
    )


def percent_decode(text: ColumnOrName) -> Column:
    """Decode valid UTF-8 percent escapes in a link, leaving ``+`` and invalid escapes unchanged."""
    invalid_escape_pattern = rf"(?i)\G((?:[^%]++|{_ESCAPED_CHARACTER})*+)%"
    escaped = regexp_replace(column(text), invalid_escape_pattern, "$1%25")
    return url_decode(replace_all(escaped, {"+": "%2B"}))
