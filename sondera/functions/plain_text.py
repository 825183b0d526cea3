"""Convert Markdown to plain text, supporting arbitrarily nested markup.

Delimiters are not removed pair by pair. Each delimiter type is stripped in a single pass wherever
it opens or closes a span, so the result does not depend on nesting order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

from sondera.functions.columns import ColumnOrName, reusable
from sondera.functions.markdown import CODE, LABEL, with_first_char_guard
from sondera.functions.text import NON_SPACE, SPACE, map_matches, replace_all, trim

# While markup is stripped, these characters are masked with placeholders if escaped or inside code.
# Unicode reserves the noncharacters starting at U+FDD0 for this kind of internal use.
_MARKUP_CHARS = "\\`*_~=[]()<>!#|+-.:%&^ "
_MARKUP_PLACEHOLDERS = "".join(
    chr(0xFDD0 + offset) for offset in range(len(_MARKUP_CHARS))
)
_LITERAL = with_first_char_guard("`\\", rf"{CODE}|\\[\p{{Punct}}&&[^`]]")
_LITERAL_DELIMITERS = r"\A```[^\n]*+|\n```[^\n]*+\z|\A[`\\]|`\z"

# Removed entirely: comments, images, HTML tags, footnote markers and block markers.
_HIDDEN = (
    r"(?s:<!--.*?-->|%%.*?%%)",
    r"!\[\[[^\]\n]*+\]\]",
    rf"!\[{LABEL}\](?:\([^)\n]*+\)|\[[^\[\]\n]*+\])?",
    r"</?[A-Za-z][A-Za-z0-9-]*+(?: [^<>\n]*+)?/?>",
    r"(?dm:^\[\^[^\]\s]++\]: *+)|\[\^[^\]\s]++\]",
    r"(?<!\S)\^[A-Za-z0-9_-]++(?![^\n])",
)

# Start-of-line syntax: a horizontal rule, a link definition, or blockquote markers and a list
# marker or callout, optionally followed by a heading.
_HORIZONTAL_RULE = r"[ |:]*+[-*_=]{3}[-*_=|: ]*+$"
_LINK_DEFINITION = (
    r""" {0,3}\[[^\]\n]++\]: *+(?:<[^<>\n]*+>|\S++)(?: ++["'(].*+)? *+$"""
)
_LINE_MARKERS = (
    r"(?: *+>)*+ *+(?:(?:[-*+]|\d++[.)]) ++(?:\[[ xX]\] )?|\[!\w++\][-+]? *+)?"
)
_HEADING = r"#{1,6} ++(.*?)(?: ++#++ *+)?$"

# Each link pattern captures only the display text. Inside tables, a wiki link's pipe is escaped.
_PIPE_CHARS = "|" + _MARKUP_PLACEHOLDERS[_MARKUP_CHARS.index("|")]
_LINKS = (
    rf"\[\[(?:[^\]{_PIPE_CHARS}\n]*+[{_PIPE_CHARS}]|#)?([^\]\n]*+)\]\]",
    rf"\[({LABEL})\]\([^)\n]*+\)",
    rf"(?<![\p{{L}}\p{{N}}\]])\[({LABEL})\]\[[^\[\]\n]*+\]",
    r"<([A-Za-z][A-Za-z0-9+.-]++:[^<>\s]*+)>",
)

# Commonly handwritten HTML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}


def _delimiter_pattern(chars: str, least: int = 1, within_words: bool = True) -> str:
    """Build a regex for runs of ``chars`` that open or close spans; two groups capture other text.

    The first run on a line must have a closing run. From there, ``\\G`` chains from run to run. If
    it is never closed, the rest of the line is consumed in one match to keep the time linear.
    """
    word_chars = "" if within_words else r"\p{L}\p{N}"
    run = f"[{chars}]{{{least},}}+"
    opener = f"(?=[{chars}])(?<![{chars}{word_chars}]){run}(?={NON_SPACE})"
    closer = f"(?=[{chars}])(?<=[^{chars}{SPACE}]){run}(?![{chars}{word_chars}])"
    continuation = rf"\G(?!\A)([^\n]*?)(?:{closer}|{opener}(?=[^{chars}\n]*+[{chars}]))"
    return rf"{continuation}|(?=[{chars}])(?:{opener}(?=[^\n]*?{closer})|({opener}[^\n]*+))"


_REPLACEMENTS = (
    (with_first_char_guard("<%![^", "|".join(_HIDDEN)), ""),
    (
        f"(?dm)^(?:{_HORIZONTAL_RULE}|{_LINK_DEFINITION}|{_LINE_MARKERS}(?:{_HEADING})?)",
        "$1",
    ),
    (with_first_char_guard("[<", "|".join(_LINKS)), "$1$2$3$4"),
    # Match each table cell and its trailing pipe.
    (r"(?dm)(?:^\||\G(?!\A)) *+([^|\n]*?) *+\|", "$1 "),
    (_delimiter_pattern("*"), "$1$2"),
    (_delimiter_pattern("_", within_words=False), "$1$2"),
    (_delimiter_pattern("~=", least=2), "$1$2"),
    (r"(?<! ) *+\n\s*\n|(?<! ) ++\n", "\n"),
)


@reusable
def plain_text(body: ColumnOrName) -> Column:
    """Strip markup, images and comments, replacing links with labels and keeping code verbatim."""

    def mask_literal(literal: Column) -> Column:
        return translate(
            regexp_replace(literal, _LITERAL_DELIMITERS, ""),
            _MARKUP_CHARS,
            _MARKUP_PLACEHOLDERS,
        )

    text = map_matches(body, _LITERAL, mask_literal)
    for pattern, replacement in _REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    text = replace_all(text, _ENTITIES)
    placeholder_pattern = f"[{_MARKUP_PLACEHOLDERS[0]}-{_MARKUP_PLACEHOLDERS[-1]}]++"
    return trim(
        map_matches(
            text,
            placeholder_pattern,
            lambda x: translate(x, _MARKUP_PLACEHOLDERS, _MARKUP_CHARS),
        )
    )
