"""Satisfaction score range, labels and non-response handling."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, lit, rint, when

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import fold

SCORES = range(1, 11)
NO_ANSWER = "NS/NC"
LABELS = (*map(str, SCORES), NO_ANSWER)

# A customer who gives this score or less is dissatisfied.
LOW_SCORE = 5

# Normalized phrases that indicate the respondent declined to give a score.
NO_ANSWER_PHRASES = (
    "no sabe/no contesta",
    "no se/no contesta",
    "ns/nc",
    "nsnc",
    "no sabe",
    "no contesta",
)

# Histogram column names, one per entry in LABELS.
HISTOGRAM = (*(f"n_{score}" for score in SCORES), "n_nsnc")


@reusable
def is_on_scale(number: ColumnOrName) -> Column:
    """Check whether a double is an integer in the score range. Returns null for null input."""
    number = column(number)
    return number.between(SCORES[0], SCORES[-1]) & (number == rint(number))


@reusable
def is_no_answer(text: ColumnOrName) -> Column:
    """Check whether the normalized score text matches a "don't know / no answer" phrase."""
    return fold(text).isin(*NO_ANSWER_PHRASES)


@reusable
def no_answer_to_null(text: ColumnOrName) -> Column:
    """Replace no-answer phrases with null, leaving other values unchanged."""
    return when(~is_no_answer(text), column(text))


def score_label(score: ColumnOrName) -> Column:
    """Convert a cleaned score to one of ``LABELS``, mapping null to ``NO_ANSWER``."""
    return coalesce(column(score).cast("string"), lit(NO_ANSWER))


@reusable
def histogram(score: ColumnOrName) -> tuple[Column, ...]:
    """Return one row count aggregate per label, aliased to the ``HISTOGRAM`` column names."""
    score = column(score)
    conditions = [*(score == value for value in SCORES), score.isNull()]
    return tuple(
        count(when(cond, 1)).alias(name) for cond, name in zip(conditions, HISTOGRAM)
    )
