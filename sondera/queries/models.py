"""Customer satisfaction modeling queries."""

from pyspark.sql import DataFrame, SparkSession

from sondera.models import effects, prediction, segments
from sondera.queries import inputs


def comment_dissatisfaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a dissatisfaction classifier on customer comments and score the holdout set.

    One row per holdout response, with its true label and the predicted probability of a score of 5
    or less.
    """
    return prediction.dissatisfaction_probabilities(inputs.clean(spark, data_dir))


def no_answer_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores for no-answer responses and predict scores for a holdout set.

    One row per no-answer or holdout response. Holdout rows include their actual score so that
    imputation accuracy can be evaluated.
    """
    return prediction.imputed_scores(inputs.clean(spark, data_dir))


def score_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel, product and shop effects on satisfaction, each adjusted for the other two.

    One row per dimension value. A gap between the raw and adjusted means indicates confounding by
    the other dimensions.
    """
    return effects.compute_dimension_effects(inputs.clean(spark, data_dir))


def shop_score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments by score distribution.

    One row per shop with at least 30 responses. Unlike a mean, the distribution distinguishes
    polarized scores from consistently mid-range ones.
    """
    return segments.segment_shops(inputs.clean(spark, data_dir))
