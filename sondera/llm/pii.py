"""Replace PII with format-preserving pseudonyms, using only column expressions.

For a given secret, the mapping from values to pseudonyms is deterministic and one-to-one across
documents, so records remain linkable without a lookup table or a shuffle. Anyone with the secret
can restore the values. The secret appears in the query plan, so Spark logs are equally sensitive.

Null text stays null and has no findings; empty text, or text with no valid PII value, is unchanged.
Long texts are scanned in full, in linear time. Overlapping matches are resolved by leftmost
position, then by format order. Rows are processed independently, and empty input returns no rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from sondera.llm.corpus import unique_column_name
from sondera.llm.feistel import let, permute
from sondera.llm.pii_formats import FORMATS, PiiFormat, interleave
from sondera.operators.layout import compute_once

# A match must not be part of a longer word or dotted number, although a time may follow a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|(?<=\d)\.\d)|(?=T\d))"

# Cheap prefilter: every PII value contains one of these characters, and most texts contain none.
_PREFILTER_PATTERN = "[0-9@]"


def _pseudonymise_match(
    value: Column, formats: Sequence[PiiFormat], secret: str, restore: bool
) -> Column:
    """Return the ``kind`` and ``pseudonym`` of a match, using the first format it is valid in."""

    def try_format(pii_format: PiiFormat) -> Column:
        key = sha2(lit(f"{pii_format.kind}|{secret}"), 256)
        rewritten = pii_format.rewrite(
            value, partial(permute, key=key, inverse=restore)
        )

        def build_finding(pseudonym: Column) -> Column:
            finding = struct(
                lit(pii_format.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            return when(pseudonym.isNotNull(), finding)

        return when(
            value.rlike(f"^(?:{pii_format.pattern})$"), let(rewritten, build_finding)
        )

    fallback = struct(lit(None).cast("string").alias("kind"), value.alias("pseudonym"))
    return coalesce(*map(try_format, formats), fallback)


def pseudonymise(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    report: str = "findings",
    restore: bool = False,
) -> DataFrame:
    """Pseudonymise each valid match of ``formats`` in ``text``, preserving all rows and columns.

    The column named by ``report`` lists the ``kind`` and ``pseudonym`` of each replacement in
    order, overwriting any existing column of that name. Set ``restore`` to map pseudonyms back to
    their original values.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    pii_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    text = col("text")
    findings_col = unique_column_name(docs, f"{report}_found")
    matches = when(
        text.rlike(_PREFILTER_PATTERN), regexp_extract_all(text, lit(pii_pattern), 0)
    )
    findings = transform(
        matches.otherwise(array()),
        lambda value: _pseudonymise_match(value, formats, secret, restore),
    )
    rewritten = interleave(split(text, pii_pattern, -1), col(findings_col)["pseudonym"])
    output_cols = {
        "text": when(size(findings_col) > 0, rewritten).otherwise(text),
        report: F.filter(findings_col, lambda finding: finding["kind"].isNotNull()),
    }
    return (
        compute_once(docs, **{findings_col: findings})
        .withColumns(output_cols)
        .drop(findings_col)
    )
