"""Unicode-aware trimming, normalization and tokenization, all evaluated in the JVM."""

import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    str_to_map,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from sondera.functions.columns import ColumnOrName, column, or_empty, reusable

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}

_DECOMPOSABLE_END = 0x30000

# Matches text with all code points below the first combining mark, which covers Latin alphabets.
_BELOW_COMBINING_MARKS = r"\A[\x00-\x{2FF}]*+\z"

# Hangul syllables decompose algorithmically into leading, vowel and optional trailing jamo.
_HANGUL = range(0xAC00, 0xD7A4)
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


@reusable
def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Most values start and end in visible ASCII, and checking that costs a third as much as trimming.
    This fast path applies only to column names, since it would evaluate an expression repeatedly.
    """
    value = column(text)
    trimmed = btrim(value, lit(WHITE_SPACE))
    if isinstance(text, Column):
        return trimmed
    last_code = F.ascii(substring(value, -1, 1))
    is_trimmed = value.between("!", "~") & last_code.between(ord("!"), ord("~"))
    return when(is_trimmed, value).otherwise(trimmed)


@reusable
def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return nullif(trim(text), lit(""))


@reusable
def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or whitespace-only."""
    return or_empty(trim(text)) == ""


@cache
def _build_unaccent_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Build single- and multi-character NFD lookup tables, with non-spacing marks removed."""
    single_char, multi_char = {}, {}
    for code in chain(range(_HANGUL.start), range(_HANGUL.stop, _DECOMPOSABLE_END)):
        if not unicodedata.is_normalized("NFD", chr(code)):
            decomposed = unicodedata.normalize("NFD", chr(code))
            if letters := "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            ):
                (single_char if len(letters) == 1 else multi_char)[chr(code)] = letters
    return single_char, multi_char


def _decompose_character(character: Column, decompositions: dict[str, str]) -> Column:
    """Decompose a character into multiple letters, which ``translate`` cannot do."""
    offset = F.ascii(character) - _HANGUL.start
    n_tails = len(_HANGUL_TAILS) + 1
    n_vowels = len(_HANGUL_VOWELS)
    lead_vowel_idx = floor(offset / n_tails)
    tail_idx = offset % n_tails
    jamo = concat(
        substring(lit(_HANGUL_LEADS), (lead_vowel_idx / n_vowels).cast("int") + 1, 1),
        substring(lit(_HANGUL_VOWELS), (lead_vowel_idx % n_vowels).cast("int") + 1, 1),
        substring(lit(_HANGUL_TAILS), tail_idx, least(tail_idx, lit(1))),
    )
    map_entries = ",".join(
        f"{source}:{target}" for source, target in decompositions.items()
    )
    return coalesce(
        when(offset.between(0, len(_HANGUL) - 1), jamo),
        try_element_at(str_to_map(lit(map_entries)), character),
        character,
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Apply NFD and drop non-spacing marks: ``ñ`` becomes ``n``; ``ß`` and ``ø`` are unchanged.

    Spark has no Unicode normalizer, so the mapping is generated from Python's. ASCII text passes
    through unchanged. Text is split into characters only if it needs a multi-character expansion.
    """
    text = column(text)
    single_char, multi_char = _build_unaccent_tables()
    translated = translate(text, "".join(single_char), "".join(single_char.values()))
    stripped = regexp_replace(translated, r"\p{Mn}", "")
    expanded = array_join(
        transform(split(stripped, ""), lambda c: _decompose_character(c, multi_char)),
        "",
    )
    composite_pattern = f"[{''.join(multi_char)}{chr(_HANGUL[0])}-{chr(_HANGUL[-1])}]"
    return (
        when(length(text) == octet_length(text), text)
        .when(text.rlike(_BELOW_COMBINING_MARKS), translated)
        .when(text.rlike(composite_pattern), expanded)
        .otherwise(stripped)
    )


@reusable
def fold_letters(text: ColumnOrName) -> Column:
    """Strip accents and lowercase text. Equivalent to :func:`fold` without trimming."""
    return lower(strip_accents(text))


@reusable
def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by trimming, stripping accents and lowercasing."""
    return fold_letters(trim(column(text)))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(column(text), lit(f"{NON_SPACE}+"), 0)


@reusable
def terms(text: ColumnOrName) -> Column:
    """Tokenize normalized text into runs of letters, splitting on digits, punctuation and emoji."""
    return regexp_extract_all(fold_letters(text), lit(r"\p{L}+"), 0)


@reusable
def adjacent_pairs(tokens: ColumnOrName) -> Column:
    """Return the bigrams of a token array, each joined with a space."""
    tokens = column(tokens)
    n_pairs = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_pairs),
        F.slice(tokens, 2, n_pairs),
        lambda first, second: concat_ws(" ", first, second),
    )


def replace_all(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    text = column(text)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


@reusable
def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use in HTML content or attribute values."""
    return replace_all(text, _HTML_ENTITIES)


def map_matches(
    text: ColumnOrName, pattern: str, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each match with ``replacer(match)``. The pattern must not match the empty string."""

    def replace_matches(value: Column) -> Column:
        replacements = transform(
            regexp_extract_all(value, lit(pattern), 0), lambda m: replacer(m)
        )
        segments = zip_with(
            split(value, pattern), replacements, lambda a, b: concat_ws("", a, b)
        )
        return array_join(segments, "")

    # Wrap ``text`` in a single-element array so it is evaluated only once.
    return transform(array(column(text)), replace_matches)[0]
