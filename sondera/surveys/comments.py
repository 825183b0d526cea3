"""Analyze how terms and phrases in survey comments relate to satisfaction scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
)

from sondera.functions.scores import LOW_SCORE
from sondera.functions.text import adjacent_pairs, terms
from sondera.operators.layout import compute_once

# With this many counters, the frequent-items sketch has an error below 0.04% of all occurrences.
_TRACKED_PHRASES = 10_000
_SKETCH_ERROR = 0.0004


def compute_term_scores(clean_df: DataFrame, min_responses: int = 5) -> DataFrame:
    """Compute satisfaction metrics for each term that appears in at least ``min_responses`` responses."""
    terms_df = clean_df.select(
        explode(array_distinct(terms("comentario"))).alias("term"), "satisfaccion"
    )
    return (
        terms_df.groupBy("term")
        .agg(
            count("*").alias("n_responses"),
            count("satisfaccion").alias("n_scored"),
            count_if(col("satisfaccion") <= LOW_SCORE).alias("n_low"),
            avg("satisfaccion").alias("mean_score"),
        )
        .filter(col("n_responses") >= min_responses)
    )


def find_frequent_complaints(
    clean_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find bigrams that account for at least ``min_share`` of all bigrams in low-score comments.

    Each task keeps a bounded-size sketch, so the long tail of bigrams is never shuffled. The
    threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = min_share - _SKETCH_ERROR
    if threshold < _SKETCH_ERROR:
        raise ValueError(f"min_share must be at least {2 * _SKETCH_ERROR}")
    low_score_df = clean_df.filter(col("satisfaccion") <= LOW_SCORE)
    bigrams_df = compute_once(low_score_df, terms=terms("comentario")).select(
        explode(adjacent_pairs("terms")).alias("phrase")
    )
    max_items_tracked = lit(_TRACKED_PHRASES)
    sketch = call_function(
        "approx_top_k", col("phrase"), max_items_tracked, max_items_tracked
    )
    return (
        bigrams_df.agg(sketch.alias("top"), count("*").alias("n_phrases"))
        .select("n_phrases", inline("top"))
        .filter(col("count") >= threshold * col("n_phrases"))
        .select(col("item").alias("phrase"), col("count").alias("approx_count"))
    )
