"""Page summaries and reading-time estimates for listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_replace,
    split,
    struct,
    when,
)

from sondera.functions.columns import ColumnOrName, column, or_empty
from sondera.functions.text import NON_SPACE, SPACE, escape_html

WORDS_PER_MINUTE = 200


def shorten_urls(text: ColumnOrName) -> Column:
    """Shorten each URL in ``text`` to its host and path."""
    return regexp_replace(column(text), rf"https?://([^?{SPACE}]*+){NON_SPACE}*+", "$1")


def extract_leading_sentences(text: ColumnOrName, length: int) -> Column:
    """Return the leading sentences that fit in ``length`` characters, always keeping the first."""

    def make_state(summary: Column, is_complete: bool) -> Column:
        return struct(summary.alias("summary"), lit(is_complete).alias("is_complete"))

    def append_sentence(acc: Column, chunk: Column) -> Column:
        summary = acc["summary"]
        sentence = when(chunk.endswith("."), chunk).otherwise(concat(chunk, lit(".")))
        candidate = concat_ws(" ", summary, sentence)
        exceeds_length = summary.isNotNull() & (F.length(candidate) > length)
        return (
            when(acc["is_complete"], acc)
            .when((chunk == "") | exceeds_length, make_state(summary, True))
            .otherwise(make_state(candidate, False))
        )

    chunks = split(regexp_replace(column(text), f"{SPACE}++", " "), r"\. ")
    initial_state = make_state(lit(None).cast("string"), False)
    return or_empty(aggregate(chunks, initial_state, append_sentence)["summary"])


def build_page_summaries(
    pages: DataFrame, length: int = 150, max_length: int = 300
) -> DataFrame:
    """Return each page's description, falling back to its HTML-escaped leading sentences."""
    has_description = or_empty("description") != ""
    excerpt = extract_leading_sentences(shorten_urls(escape_html("page_text")), length)
    truncated = regexp_replace(excerpt, rf"(?s)\A(.{{{max_length}}}).++", "$1...")
    summary = when(has_description, shorten_urls("description")).otherwise(truncated)
    return pages.select(
        "slug", summary.alias("summary"), has_description.alias("is_stated")
    )


def with_reading_time(
    df: DataFrame, text_col: str, wpm: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Add the word count ``n_words`` and rounded-up reading time ``minutes`` for ``text_col``."""
    n_words = regexp_count(or_empty(text_col), lit(f"{NON_SPACE}++")).cast("bigint")
    minutes = ceil(col("n_words") / wpm)
    return df.withColumn("n_words", n_words).withColumn("minutes", minutes)
