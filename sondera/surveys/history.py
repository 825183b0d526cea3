"""Analyze response version history, revisions and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from sondera.functions.dates import month_index, month_start, parse_day_first
from sondera.functions.numbers import parse_number
from sondera.functions.scores import NO_ANSWER, is_on_scale
from sondera.functions.text import trim
from sondera.operators.layout import compute_once
from sondera.operators.ranking import NEXT, PREVIOUS, latest_per_key, number_rows
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table
from sondera.schema import (
    CANONICAL_COLUMNS,
    KEY,
    INGEST_TS,
    QUARANTINE_REASON,
    SOURCE_FILE,
    get_version_columns,
)
from sondera.surveys.cleaning import (
    DATE,
    select_clean_rows,
    clean_score,
    validate,
    with_trimmed_key,
)
from sondera.surveys.indicators import (
    TOTALS_COLUMNS,
    merge_totals,
    signed_totals,
    mean_from_totals,
)


def _keyed(raw_df: DataFrame) -> DataFrame:
    return with_trimmed_key(raw_df).filter(col(KEY) != "")


def get_latest_per_load(raw_df: DataFrame) -> DataFrame:
    """Deduplicate responses within each load, keeping the latest version per key and load."""
    return latest_per_key(
        with_trimmed_key(raw_df),
        [KEY, INGEST_TS],
        get_version_columns(raw_df.columns)[1:],
    )


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Return every version of each response, with its validity interval and changed columns."""
    tracked_cols = [name for name in CANONICAL_COLUMNS if name != KEY]
    trimmed_cols = [trim(name).alias(name) for name in tracked_cols]
    version_cols = get_version_columns(raw_df.columns)
    versions_df = _keyed(raw_df).select(KEY, *version_cols, *trimmed_cols)
    numbered_df = number_rows(
        versions_df,
        [KEY],
        version_cols,
        "version",
        neighbours=struct(INGEST_TS, *tracked_cols),
        skip_copies=True,
    )
    changed_cols = (
        when(~col(name).eqNullSafe(col(PREVIOUS)[name]), name) for name in tracked_cols
    )
    return numbered_df.select(
        KEY,
        "version",
        col(INGEST_TS).alias("valid_from"),
        col(NEXT)[INGEST_TS].alias("valid_to"),
        *version_cols[1:],
        when(col("version") > 1, concat_ws(",", *changed_cols)).alias("changed"),
    )


def find_masked_responses(raw_df: DataFrame) -> DataFrame:
    """Find responses that are quarantined because an invalid resend superseded a valid version."""
    version = struct(*get_version_columns(raw_df.columns)).alias("version")
    validated_df = validate(_keyed(raw_df)).select(
        KEY, version, QUARANTINE_REASON, DATE, clean_score().alias("score")
    )
    versions_df = materialize_table(validated_df)
    masked_df = (
        versions_df.groupBy(KEY)
        .agg(
            max_by(QUARANTINE_REASON, "version").alias(QUARANTINE_REASON),
            F.max(
                when(isnull(QUARANTINE_REASON), struct("version", DATE, "score"))
            ).alias("valid"),
        )
        .dropna()
    )
    # Every version after the latest valid one is invalid, so only invalid rows need to be joined.
    invalid_df = versions_df.filter(isnotnull(QUARANTINE_REASON)).select(KEY, "version")
    return (
        salted_join(
            invalid_df.distinct(),
            masked_df,
            [KEY],
            spread_by=["version"],
            skewed_like=invalid_df,
        )
        .filter(col("version") > col("valid.version"))
        .groupBy(
            KEY,
            QUARANTINE_REASON,
            col("valid.version")[INGEST_TS].alias("valid_ingest_ts"),
            col("valid.version")[SOURCE_FILE].alias("valid_source_file"),
            col("valid")[DATE].alias("valid_fecha"),
            col("valid.score").alias("valid_score"),
        )
        .agg(count("*").alias("n_later"))
    )


def compute_score_revisions(raw_df: DataFrame) -> DataFrame:
    """Count score transitions between the first and latest versions of resent responses."""

    def get_score_label(version_col: str) -> Column:
        score = parse_number(col(version_col)["satisfaccion"])
        valid_label = when(is_on_scale(score), score).cast("int").cast("string")
        fallback_label = when(score.isNull(), NO_ANSWER).otherwise("fuera_rango")
        return coalesce(valid_label, fallback_label).alias(f"{version_col}_label")

    version = struct(*get_version_columns(raw_df.columns), "satisfaccion")
    return (
        _keyed(raw_df)
        .groupBy(KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(col("first") != col("last"))
        .groupBy(get_score_label("first"), get_score_label("last"))
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("first_label"))
        )
    )


def compute_trend_restatements(raw_df: DataFrame) -> DataFrame:
    """Compute each month's metrics as of every load that changed them.

    A version is effective from its own load until the next load that contains its key. Running sums
    of these additions and retractions give the state after every load without replaying any of them.
    """
    next_load_ts = lead(INGEST_TS).over(Window.partitionBy(KEY).orderBy(INGEST_TS))
    versions_df = select_clean_rows(
        validate(get_latest_per_load(raw_df).withColumn("replaced_in", next_load_ts))
    )
    addition = struct(col(INGEST_TS).alias("load"), lit(1).alias("sign"))
    retraction = struct(col("replaced_in").alias("load"), lit(-1).alias("sign"))
    deltas_df = (
        versions_df.select("fecha", "satisfaccion", inline(array(addition, retraction)))
        .filter(isnotnull("load"))
        .select("load", month_start("fecha").alias("mes"), *signed_totals(col("sign")))
        .groupBy(col("load").alias(INGEST_TS), "mes")
        .agg(*merge_totals())
        .filter(greatest(*(F.abs(name) for name in TOTALS_COLUMNS)) > 0)
        .withColumn("delta_encuestas", col("encuestas"))
    )
    cumulative_window = Window.partitionBy("mes").orderBy(INGEST_TS)
    return deltas_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in TOTALS_COLUMNS}
    ).select(
        INGEST_TS,
        "mes",
        "encuestas",
        "n_scored",
        mean_from_totals().alias("mean_score"),
        "delta_encuestas",
    )


def count_late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Count clean responses by survey month and the lag to their first load, in calendar months."""
    version = struct(*get_version_columns(raw_df.columns))
    responses_df = (
        _keyed(raw_df)
        .groupBy(KEY)
        .agg(
            F.min(INGEST_TS).alias("first_load"),
            max_by(struct("fecha", "satisfaccion"), version).alias("last"),
        )
        .select(KEY, "first_load", "last.*")
    )
    arrivals_df = compute_once(
        select_clean_rows(validate(responses_df)), arrival=parse_day_first("first_load")
    )
    lag_months = month_index("arrival") - month_index("fecha")
    month_window = Window.partitionBy("mes")
    cumulative_share = F.sum("n").over(month_window.orderBy("months_after")) / F.sum(
        "n"
    ).over(month_window)
    return (
        arrivals_df.filter(isnotnull("arrival"))
        .groupBy(month_start("fecha").alias("mes"), lag_months.alias("months_after"))
        .agg(count("*").alias("n"))
        .withColumn("share_arrived", cumulative_share)
    )
