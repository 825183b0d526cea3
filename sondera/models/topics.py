"""Discover topics in customer comments.

A topic is a community of terms that co-occur in comments more often than expected by chance.
Sentiment terms are excluded, since they would cluster comments by sentiment instead of by subject.
The vocabulary, co-occurrence graph and topics are all DataFrames, so none has a size limit.
"""

import unicodedata

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from sondera.functions.columns import or_empty, total
from sondera.functions.scores import HISTOGRAM, LOW_SCORE, histogram
from sondera.functions.text import terms
from sondera.operators.communities import detect_communities, with_expected_weights
from sondera.operators.ranking import POSITION, number_rows, top_n_per_group
from sondera.operators.skew import salted_join
from sondera.runtime import materialize, materialize_table, temporary_tables

# Topic ID for comments that contain no term from any topic.
NO_TOPIC = 0

_MIN_COMMENTS = 5
_MIN_LETTERS = 3

# A term is a sentiment term if the total variation distance between its score distribution and the
# overall distribution exceeds this threshold plus an allowance for sampling noise.
_SENTIMENT_THRESHOLD = 0.1

# Each term is paired with this many following terms, so cost is linear in comment length.
_COOCCURRENCE_WINDOW = 10
# Two terms are related if their co-occurrence count exceeds _MIN_LIFT times the expected count by
# _MIN_Z_SCORE standard deviations. Without the lift, a large corpus would link filler words to
# every term.
_MIN_LIFT = 1.5
_MIN_Z_SCORE = 3.0

_TOP_TERMS_PER_TOPIC = 8


def _extract_content_words(language: str) -> Column:
    """Return a comment's distinct terms in order, excluding stop words and short terms."""
    decomposed = unicodedata.normalize(
        "NFD", " ".join(StopWordsRemover.loadDefaultStopWords(language))
    )
    stop_words = "".join(c for c in decomposed if not unicodedata.combining(c)).split()
    tokens = array_distinct(terms("comentario"))
    return F.filter(
        tokens, lambda term: (length(term) >= _MIN_LETTERS) & ~term.isin(stop_words)
    )


def _build_vocabulary(comments: DataFrame, overall_histogram: list[int]) -> DataFrame:
    """Return each frequent, non-sentiment ``term`` with its document frequency ``n``."""
    n = col("n")
    n_comments = max(sum(overall_histogram), 1)
    diffs = (
        F.abs(col(name) / n - count / n_comments)
        for name, count in zip(HISTOGRAM, overall_histogram)
    )
    return (
        comments.select(explode("terms").alias("term"), "satisfaccion")
        .groupBy("term")
        .agg(F.count("*").alias("n"), *histogram("satisfaccion"))
        .filter(
            (n >= _MIN_COMMENTS)
            & (total(diffs) / 2 <= _SENTIMENT_THRESHOLD + 1 / sqrt(n))
        )
        .select("term", n)
    )


def _build_cooccurrence_edges(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build bidirectional edges between related terms, weighted by excess co-occurrence."""
    exploded = comments.select("terms", posexplode("terms").alias("place", "first"))
    context_term = explode(
        F.slice("terms", col("place") + 2, _COOCCURRENCE_WINDOW)
    ).alias("second")
    pairs = exploded.select("first", context_term).groupBy("first", "second").count()
    for term_col in ("first", "second"):
        pairs = pairs.join(
            vocabulary.select(col("term").alias(term_col)), term_col, "left_semi"
        )
    symmetric = pairs.select("first", "second", "count").union(
        pairs.select("second", "first", "count")
    )
    edges = (
        symmetric.groupBy("first", "second").sum().toDF("source", "target", "weight")
    )
    expected = col("expected")
    excess = col("weight") - _MIN_LIFT * expected - _MIN_Z_SCORE * sqrt(expected + 1)
    return (
        with_expected_weights(edges).withColumn("weight", excess).filter("weight > 0")
    )


def _label_topics(members: DataFrame) -> DataFrame:
    """Number each ``community`` by descending term frequency and label it with its top terms."""
    top_terms = top_n_per_group(
        members, ["community"], [desc("n"), "term"], _TOP_TERMS_PER_TOPIC
    )
    label = array_join(sort_array(collect_list(struct(POSITION, "term")))["term"], ", ")
    labels = top_terms.groupBy("community").agg(label.alias("top_terms"))
    counts = members.groupBy("community").agg(F.sum("n").alias("n_uses"))
    order_by = [desc("n_uses"), "top_terms"]
    return number_rows(
        materialize_table(labels.join(counts, "community")), [], order_by, "topic"
    )


def _assign_communities(comments: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each comment the ``community`` with most of its terms; the earliest wins ties."""
    exploded = comments.select("comment", posexplode("terms").alias("place", "term"))
    votes = salted_join(
        exploded, members.select("term", "community"), ["term"], ["comment"]
    )
    support = struct(F.count("*"), -F.min("place")).alias("support")
    vote_counts = (
        votes.repartition("comment").groupBy("comment", "community").agg(support)
    )
    return vote_counts.groupBy("comment").agg(
        max_by("community", "support").alias("community")
    )


@temporary_tables()
def comment_topics(clean: DataFrame, language: str = "spanish") -> DataFrame:
    """Return one row per topic with its top terms, comment volume and score statistics.

    Each comment is counted once, under the topic that contains most of its terms.
    """
    comments = materialize_table(
        clean.filter(col("comentario") != "").select(
            monotonically_increasing_id().alias("comment"),
            "satisfaccion",
            _extract_content_words(language).alias("terms"),
        )
    )
    overall_histogram = list(comments.agg(*histogram("satisfaccion")).first())
    vocabulary = materialize_table(_build_vocabulary(comments, overall_histogram))
    communities = detect_communities(
        _build_cooccurrence_edges(comments, vocabulary)
    ).withColumnRenamed("node", "term")
    members = materialize_table(communities.join(vocabulary, "term"))
    score = col("satisfaccion")
    return materialize(
        comments.join(_assign_communities(comments, members), "comment", "left")
        .groupBy("community")
        .agg(
            F.count("*").alias("n_comments"),
            avg(score).alias("mean_score"),
            avg((score <= LOW_SCORE).cast("int")).alias("low_share"),
        )
        .join(_label_topics(members), "community", "left")
        .select(
            coalesce("topic", lit(NO_TOPIC)).cast("int").alias("topic"),
            or_empty("top_terms").alias("top_terms"),
            "n_comments",
            try_divide("n_comments", lit(sum(overall_histogram))).alias("share"),
            "mean_score",
            "low_share",
        )
    )
