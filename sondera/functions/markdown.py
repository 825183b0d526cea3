"""Column expressions for parsing Markdown code, links and headings. Assumes LF line endings."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import SPACE, trim

EXTERNAL = "external"
ANCHOR = "anchor"
INTERNAL = "internal"

FENCED_CODE = r"(?dms:^```.*?(?:\n```[^\n]*+|\z))"
CODE = rf"{FENCED_CODE}|`[^`\n]*+`"

# A link label may contain one level of nested brackets, e.g. for a linked image.
LABEL = r"(?:[^\[\]\n]++|\[[^\[\]\n]*+\])*+"

# Each link pattern has a single capture group: the target.
_WIKI_LINK = r"\[\[([^\[\]|\n]*+)(?:\|[^\]\n]*+)?\]\]"
_INLINE_LINK = rf"\[{LABEL}\]\(([^){SPACE}]*+)\)"
_HTML_LINK = r'<a (?:[^<>\n]*? )?href="([^"\n]*+)"[^<>\n]*+>'
_LINK = f"{_WIKI_LINK}|{_INLINE_LINK}|{_HTML_LINK}"


def with_first_char_guard(first_chars: str, pattern: str) -> str:
    """Add a first-character lookahead so the regex fails fast without trying each alternative."""
    return f"(?=[{re.escape(first_chars)}])(?:{pattern})"


def replace_code(body: ColumnOrName, replacement: str = " ") -> Column:
    """Replace each fenced code block and inline code span with ``replacement``."""
    return regexp_replace(column(body), with_first_char_guard("`", CODE), replacement)


def strip_comments(body: ColumnOrName) -> Column:
    """Remove ``%%``-delimited comments wherever they appear."""
    return regexp_replace(column(body), r"(?s)%%.*?%%", "")


@reusable
def link_targets(body: ColumnOrName) -> Column:
    """Extract wiki, Markdown and HTML link targets in order, ignoring images and code."""
    pattern = with_first_char_guard("![<", rf"(?:!(?=\[))?(?:{_LINK})")
    matches = regexp_extract_all(replace_code(body), lit(pattern), 0)
    links = F.filter(matches, lambda link: ~link.startswith("!"))
    return array_remove(
        transform(links, lambda x: regexp_replace(x, _LINK, "$1$2$3")), ""
    )


def link_kind(target: ColumnOrName) -> Column:
    """Classify a link target as external, a same-page anchor, or internal."""
    target = column(target)
    return (
        when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), EXTERNAL)
        .when(target.startswith("#"), ANCHOR)
        .otherwise(INTERNAL)
    )


def headings(body: ColumnOrName, max_level: int) -> Column:
    """Extract headings up to ``max_level`` as (level, text) structs, ignoring fenced code."""

    def parse_heading(line: Column) -> Column:
        text = regexp_replace(line, rf"\A#++| #++{SPACE}*+\z|[*`]", "")
        return struct((instr(line, " ") - 1).alias("level"), trim(text).alias("text"))

    prose = regexp_replace(column(body), FENCED_CODE, "")
    lines = regexp_extract_all(prose, lit(rf"(?dm)^#{{1,{max_level}}} .*+"), 0)
    return transform(lines, parse_heading)


def heading_anchor(text: Column) -> Column:
    """Slugify heading text into an anchor, without disambiguating duplicates."""
    sanitized = regexp_replace(lower(text), r"[^\p{L}\p{M}\p{Nd}_ -]", "")
    return translate(sanitized, " ", "-")


def number_repeats(anchors: list[str]) -> list[str]:
    """Make duplicate anchors unique by appending the first available numeric suffix."""
    last_suffix = {}
    for base_anchor in anchors:
        anchor = base_anchor
        while anchor in last_suffix:
            last_suffix[base_anchor] += 1
            anchor = f"{base_anchor}-{last_suffix[base_anchor]}"
        last_suffix[anchor] = 0
    return list(last_suffix)


def make_anchors_unique(anchors: ColumnOrName) -> Column:
    """Append ``-1``, ``-2`` and so on to duplicate anchors within a page.

    This is a UDF because each suffix depends on all earlier ones, which takes linear time in Python
    but quadratic time with Spark's immutable arrays.
    """

    def add_suffixes(batch: pa.Array) -> pa.Array:
        return pa.array(map(number_repeats, batch.to_pylist()), pa.list_(pa.string()))

    return arrow_udf(add_suffixes, "array<string>")(column(anchors))
