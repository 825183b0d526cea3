"""Predict satisfaction from a response's comment and categorical features, using MLlib.

Features are hashed into fixed-size vectors, so the models stay small regardless of the number of
words and shops. Responses dated on every fifth day of the month are held out from training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    day,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    var_pop,
    when,
)

from sondera.functions.columns import or_empty
from sondera.functions.dates import month_label
from sondera.functions.scores import LOW_SCORE, SCORES
from sondera.functions.text import adjacent_pairs, terms
from sondera.operators.layout import compute_once
from sondera.runtime import materialize
from sondera.schema import DIMENSIONS, KEY

N_FEATURES = 1 << 16

# L2 regularisation strength, as an equivalent number of responses. It limits overfitting on small
# samples and has less influence as the training set grows.
_SMOOTHING_WEIGHT = 20.0

# Training stops when the loss converges to this tolerance. MLlib also requires an iteration limit,
# so use the largest value it accepts.
_CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}


def is_holdout() -> Column:
    """Return whether a response is in the holdout set used for model evaluation."""
    return day(col("fecha").cast("date")) % 5 == 0


def _with_features(df: DataFrame, *categorical_tokens: Column) -> DataFrame:
    """Hash the comment's unigrams, its bigrams (to capture negation) and ``categorical_tokens``."""
    terms_df = compute_once(df, terms=terms(or_empty("comentario")))
    tokens = concat(
        "terms",
        adjacent_pairs("terms"),
        array(*categorical_tokens).cast("array<string>"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df.withColumn("tokens", tokens))


def dissatisfaction_probabilities(clean: DataFrame) -> DataFrame:
    """Predict the low-score probability of each holdout response with a comment, from text alone."""
    commented_df = clean.filter(isnotnull("satisfaccion") & (col("comentario") != ""))
    is_low = col("satisfaccion") <= LOW_SCORE
    examples = materialize(
        _with_features(commented_df).select(
            KEY, is_low.alias("is_low"), is_holdout().alias("held_out"), "features"
        )
    )
    train_df = examples.filter(~col("held_out"))
    holdout_df = examples.filter("held_out")
    n_rows, n_low = train_df.agg(count("*"), count_if("is_low")).first()
    if not 0 < n_low < n_rows:
        return holdout_df.select(KEY, "is_low", lit(0.5).alias("probability"))
    model = LogisticRegression(
        regParam=_SMOOTHING_WEIGHT / n_rows,
        standardization=False,
        **_CONVERGENCE_PARAMS,
    ).fit(train_df.withColumn("label", col("is_low").cast("double")))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(holdout_df).select(KEY, "is_low", probability)


def imputed_scores(clean: DataFrame) -> DataFrame:
    """Impute missing scores, and predict the scores of holdout responses for evaluation."""
    categorical_cols = {
        "mes": month_label("fecha"),
        **{name: or_empty(name) for name in DIMENSIONS},
    }
    categorical_tokens = (
        concat(lit(f"{name}="), value) for name, value in categorical_cols.items()
    )
    role = when(isnull("satisfaccion"), "no_answer").when(is_holdout(), "holdout")
    examples = materialize(
        _with_features(clean, *categorical_tokens).select(
            KEY, role.alias("role"), "satisfaccion", "features"
        )
    )
    train_df = examples.filter(isnull("role"))
    inference_df = examples.filter(isnotnull("role"))
    min_score = lit(float(SCORES[0]))
    max_score = lit(float(SCORES[-1]))
    n_rows, mean, variance = train_df.agg(
        count("*"), avg("satisfaccion"), var_pop("satisfaccion")
    ).first()
    if variance:
        regression = LinearRegression(
            labelCol="satisfaccion",
            regParam=_SMOOTHING_WEIGHT / n_rows,
            standardization=False,
            **_CONVERGENCE_PARAMS,
        )
        predictions = regression.fit(train_df).transform(inference_df)
    else:
        predictions = inference_df.withColumn(
            "prediction", coalesce(lit(mean), (min_score + max_score) / 2)
        )
    clipped_prediction = least(greatest("prediction", min_score), max_score)
    return predictions.select(
        KEY, "role", "satisfaccion", clipped_prediction.alias("predicted")
    )
