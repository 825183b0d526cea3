"""Parsing of wiki extensions to Markdown: inline tags, embeds and embeddable parts of a note."""

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sondera.functions import markdown
from sondera.functions.columns import ColumnOrName, column
from sondera.functions.markdown import (
    CODE,
    LABEL,
    number_repeats,
    with_first_char_guard,
    replace_code,
)
from sondera.functions.text import SPACE, WHITE_SPACE

NOTE = "note"
HEADING = "heading"
BLOCK = "block"

# File extensions of embeddable attachments, keyed by media type.
MEDIA = {
    "image": ("png", "jpg", "jpeg", "gif", "bmp", "svg", "webp"),
    "video": ("mp4", "webm", "ogv", "mov", "mkv"),
    "audio": ("mp3", "wav", "m4a", "ogg", "3gp", "flac"),
    "pdf": ("pdf",),
}

# In the wiki, inline and HTML embed patterns, the capture group that matches holds the target.
_WIKI_EMBED = r"!\[\[ *+([^\[\]|\n]*?) *+(?:\\?\|[^\]\n]*+)?\]\]"
_TITLE = r"""(?: ++(?:"[^"\n]*+"|'[^'\n]*+'|\([^()\n]*+\)))?"""
_BARE_TARGET = rf"(?:[^(){SPACE}]++|\([^(){SPACE}]*+\))*+"
_INLINE_EMBED = rf"!\[{LABEL}\]\( *+(?:<([^<>\n]*+)>|({_BARE_TARGET})){_TITLE} *+\)"
_HTML_EMBED = (
    r"<(?i:(?:img|video|audio|source|iframe) (?:[^<>\n]*? )?src)="
    r"""(?:"([^"\n]*+)"|'([^'\n]*+)'|([^\s"'<>]++))[^<>\n]*+>"""
)
_DIRECT_EMBED = f"{_WIKI_EMBED}|{_INLINE_EMBED}|{_HTML_EMBED}"
# A reference embed captures a link definition's name; a definition captures its name and target.
_REFERENCE_EMBED = rf"!\[{LABEL}\]\[([^\[\]\n]++)\]|!\[({LABEL})\](?!\()"
_LINK_DEFINITION = r"(?dm)^ {0,3}\[([^\[\]\n]++)\]: *+(?:<([^<>\n]*+)>|(\S++))"

_BLOCK_MARKER = re.compile(r"\^[A-Za-z0-9_-]+(?=\s*\Z)")
_HEADING_MARKS = re.compile("#{1,6}(?= )")
_PARTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("anchor", "kind", "text"), pa.string()))
)


@cache
def _tag_pattern() -> str:
    """Build the tag regex. Java 17 lacks the Emoji property, so its ranges come from Python."""
    emoji_runs = regex.findall(r"\p{Emoji}+", "".join(map(chr, range(0x80, 0x20000))))
    emoji_ranges = "".join(
        rf"\x{{{ord(run[0]):X}}}-\x{{{ord(run[-1]):X}}}" for run in emoji_runs
    )
    segment = rf"[\p{{L}}\p{{M}}0-9_\-{emoji_ranges}]++"
    return with_first_char_guard("*#", rf"(?<![^ \n])\**+#({segment}(?:/{segment})*+)")


def inline_tags(source: ColumnOrName) -> Column:
    """Extract each ``#tag`` in order, skipping numeric tags and any in code, wiki links or HTML."""
    prose = regexp_replace(
        replace_code(source, "`"), r"\[\[[^\n]*?\]\]|<\p{L}[^>\n]*+>", "`"
    )
    tags = regexp_extract_all(prose, lit(_tag_pattern()), 1)
    return F.filter(tags, lambda tag: tag.rlike("[^0-9/]"))


def link_definitions(source: ColumnOrName) -> Column:
    """Parse ``[name]: target`` lines into structs of lowercased ``name`` and ``target``."""

    def parse_definition(line: Column) -> Column:
        name, target = (
            regexp_replace(line, _LINK_DEFINITION, groups) for groups in ("$1", "$2$3")
        )
        return struct(lower(name).alias("name"), target.alias("target"))

    lines = regexp_extract_all(replace_code(source), lit(_LINK_DEFINITION), 0)
    return transform(lines, parse_definition)


def embeds(source: ColumnOrName) -> Column:
    """Extract the raw text of wiki, Markdown and HTML embeds outside code."""
    pattern = with_first_char_guard("!<", f"{_DIRECT_EMBED}|{_REFERENCE_EMBED}")
    return regexp_extract_all(replace_code(source), lit(pattern), 0)


def embed_target(embed: Column, definitions: Column) -> Column:
    """Resolve the target of an element of :func:`embeds`; null if its reference is undefined."""
    name = lower(regexp_replace(embed, _REFERENCE_EMBED, "$1$2"))
    ref_target = get(
        definitions["target"], array_position(definitions["name"], name).cast("int") - 1
    )
    direct_target = regexp_replace(embed, _DIRECT_EMBED, "$1$2$3$4$5$6")
    return when(embed.rlike(rf"\A(?:{_DIRECT_EMBED})\z"), direct_target).otherwise(
        ref_target
    )


def embed_kind(embed: Column, target: Column) -> Column:
    """Return the ``MEDIA`` type, defaulting to ``NOTE`` for wiki embeds and image otherwise."""
    extension = lower(regexp_extract(target, r"\A[^#]*\.([^.#/]++)(?:#|\z)", 1))
    kinds = (
        when(extension.isin(*extensions), kind) for kind, extensions in MEDIA.items()
    )
    return coalesce(
        *kinds, when(embed.rlike(rf"\A{_WIKI_EMBED}\z"), NOTE), lit("image")
    )


def embed_anchor(target: Column) -> Column:
    """Extract the heading or ``^block`` anchor after a target's ``#``; empty for a whole note."""
    fragment = regexp_extract(target, "(?s)#(.*)", 1)
    return concat(
        regexp_extract(fragment, r"\A\^?", 0), markdown.heading_anchor(fragment)
    )


def split_at_embeds(text: ColumnOrName) -> Column:
    """Split text at wiki embeds into structs of ``prose``, ``written`` and ``target``.

    ``prose`` is the text before the embed and ``written`` is the raw embed. Code and the end of the
    text also act as delimiters, and have an empty target.
    """
    pattern = with_first_char_guard("`!", f"{CODE}|{_WIKI_EMBED}")

    def build_segment(prose: Column, match: Column) -> Column:
        raw_text = coalesce(match, lit(""))
        target = regexp_extract(raw_text, rf"\A{_WIKI_EMBED}", 1)
        return struct(
            prose.alias("prose"), raw_text.alias("written"), target.alias("target")
        )

    text = column(text)
    return zip_with(
        split(text, pattern), regexp_extract_all(text, lit(pattern), 0), build_segment
    )


def _parse_structure(lines: list[str]) -> tuple[list[list[int]], list[list[int]]]:
    """Return the ``[start, end)`` line ranges of sections and paragraphs outside fenced code."""
    sections = []
    paragraphs = []
    section_stack = []
    in_code_fence = False
    for line_idx, line in enumerate(lines):
        if line.startswith("```"):
            in_code_fence = not in_code_fence
        elif in_code_fence or not line.strip(WHITE_SPACE):
            continue
        elif heading_match := _HEADING_MARKS.match(line):
            while section_stack and section_stack[-1][0] >= heading_match.end():
                section_stack.pop()[1][1] = line_idx
            sections.append([line_idx, len(lines)])
            section_stack.append((heading_match.end(), sections[-1]))
        elif paragraphs and paragraphs[-1][1] == line_idx and not line.startswith("- "):
            paragraphs[-1][1] += 1
        else:
            paragraphs.append([line_idx, line_idx + 1])
    return sections, paragraphs


def _extract_blocks(
    lines: list[str], paragraphs: list[list[int]]
) -> Iterator[tuple[str, int, int]]:
    """Strip trailing block markers in place, and yield each with the line range it refers to."""
    prev_span = None
    for start, end in paragraphs:
        if marker := _BLOCK_MARKER.search(last_line := lines[end - 1]):
            lines[end - 1] = last_line[: marker.start()] + last_line[marker.end() :]
            if block_span := (
                (start, end) if lines[start].strip(WHITE_SPACE) else prev_span
            ):
                yield marker[0], *block_span
        continues_list = (
            prev_span
            and all(
                lines[line_idx].startswith("- ") for line_idx in (prev_span[0], start)
            )
            and not "".join(lines[prev_span[1] : start]).strip(WHITE_SPACE)
        )
        prev_span = (prev_span[0] if continues_list else start, end)


def _extract_parts(source: str, anchors: list[str]) -> list[tuple[str, str, str]]:
    lines = source.split("\n")
    sections, paragraphs = _parse_structure(lines)
    spans = {"": (NOTE, 0, len(lines))}
    for anchor, section in zip(number_repeats(anchors), sections, strict=True):
        spans.setdefault(anchor, (HEADING, *section))
    for marker, *block in _extract_blocks(lines, paragraphs):
        spans.setdefault(marker, (BLOCK, *block))
    return [
        (anchor, kind, "\n".join(lines[start:end]).strip(WHITE_SPACE))
        for anchor, (kind, start, end) in spans.items()
    ]


def parts(source: ColumnOrName) -> Column:
    """Return the whole note, its sections and marked blocks as structs of anchor, kind and text.

    Uses a Python UDF because parsing each line depends on the preceding lines.
    """

    def extract_parts_batch(sources: pa.Array, anchors: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_parts, sources.to_pylist(), anchors.to_pylist()), _PARTS_TYPE
        )

    anchors = transform(markdown.headings(source, 6)["text"], markdown.heading_anchor)
    return_type = "array<struct<anchor: string, kind: string, text: string>>"
    return arrow_udf(extract_parts_batch, return_type)(column(source), anchors)
