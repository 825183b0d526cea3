"""Text analysis of customer comments."""

from pyspark.sql import DataFrame, SparkSession

from sondera.models import topics
from sondera.queries import inputs, sql
from sondera.surveys import comments


def comment_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate satisfaction scores by comment term.

    One row per normalized term found in at least five clean responses; a response counts once per
    term.
    """
    return comments.compute_term_scores(inputs.clean(spark, data_dir))


COMMENT_TERM_SCORES_SQL = rf"""
WITH {sql.LAYER_CTES},
used AS (
    SELECT DISTINCT id_respuesta, satisfaccion,
        unnest(regexp_extract_all({sql.normalize_text("comentario")}, '\pL+')) AS term
    FROM clean)
SELECT term, count(*) AS n_responses, count(satisfaccion) AS n_scored,
    count(*) FILTER (satisfaccion <= 5) AS n_low, avg(satisfaccion) AS mean_score
FROM used GROUP BY term HAVING n_responses >= 5
"""


def approx_frequent_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in comments from dissatisfied customers.

    One row per bigram that accounts for roughly 0.5% or more of all bigrams, with its estimated
    count.
    """
    return comments.find_frequent_complaints(inputs.clean(spark, data_dir))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group comments into topics and compute each topic's volume and mean score.

    One row per topic, labelled with its most frequent terms. Topic 0 holds unassigned comments.
    """
    return topics.comment_topics(inputs.clean(spark, data_dir))
