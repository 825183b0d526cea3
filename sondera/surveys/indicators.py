"""Satisfaction KPIs and their breakdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from sondera.functions.columns import or_zero, reusable
from sondera.functions.dates import month_label, month_start
from sondera.functions.numbers import percentage, round_half_even
from sondera.functions.scores import HISTOGRAM, LABELS, histogram, score_label
from sondera.operators.profile import null_counts
from sondera.schema import QUARANTINE_REASON
from sondera.surveys.cleaning import DATE, clean_score

# Sections of the published report that contain metrics; section 3 is the glossary.
COUNTS_SECTION = 1
INDICATORS_SECTION = 2
DISTRIBUTION_SECTION = 4
TREND_SECTION = 5
QUARANTINE_SECTION = 6

UNDEFINED = "NA"

NULLS_SHEET = "nulos_por_campo"
QUARANTINE_SHEET = "quarantine_resumen"

# Additive totals used to derive all means and no-answer counts.
TOTALS_COLUMNS = ("encuestas", "n_scored", "score_sum")


@reusable
def tally(score: Column | str = "satisfaccion") -> tuple[Column, ...]:
    """Return aggregate expressions that compute ``TOTALS_COLUMNS`` from responses."""
    totals = (F.count("*"), F.count(score), or_zero(F.sum(score)))
    return tuple(value.alias(name) for value, name in zip(totals, TOTALS_COLUMNS))


def merge_totals() -> list[Column]:
    """Return aggregate expressions that sum each of ``TOTALS_COLUMNS``."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def signed_totals(sign: Column, score: Column | str = "satisfaccion") -> list[Column]:
    """Return one response's contribution to ``TOTALS_COLUMNS``, negated if ``sign`` is -1."""
    deltas = (lit(1), isnotnull(score).cast("int"), or_zero(score))
    return [
        (delta * sign).cast("bigint").alias(name)
        for delta, name in zip(deltas, TOTALS_COLUMNS)
    ]


def mean_from_totals() -> Column:
    """Return the mean score from the totals columns, or null if there are no scores."""
    return try_divide("score_sum", "n_scored")


def no_answers_from_totals() -> Column:
    """Return the number of unscored responses from the totals columns."""
    return col("encuestas") - col("n_scored")


def compute_kpi_summary(validated_df: DataFrame) -> DataFrame:
    """Return one row with layer row counts and the clean date range, no-answer rate and mean."""
    clean_date = when(isnull(QUARANTINE_REASON), col(DATE).cast("date"))
    n_clean = F.count(clean_date)
    n_no_answer = n_clean - F.count(clean_score())
    return validated_df.agg(
        F.count("*").alias("n_total"),
        n_clean.alias("n_clean"),
        F.count(QUARANTINE_REASON).alias("n_quarantine"),
        F.min(clean_date).alias("first_day"),
        F.max(clean_date).alias("last_day"),
        n_no_answer.alias("n_nsnc"),
        percentage(n_no_answer, n_clean, 1).alias("pct_nsnc"),
        round_half_even(avg(clean_score()), 2).alias("media_satisf"),
    )


def compute_score_distribution(clean_df: DataFrame) -> DataFrame:
    """Count responses per score, always returning all eleven labels with "no answer" last."""
    rows = (
        struct(
            lit(label).alias("valor"), lit(i).alias("position"), col(name).alias("n")
        )
        for i, (label, name) in enumerate(zip(LABELS, HISTOGRAM), start=1)
    )
    return clean_df.agg(*histogram("satisfaccion")).select(inline(array(*rows)))


def monthly_trend(clean_df: DataFrame) -> DataFrame:
    """Return the response count and mean score for each month that has responses."""
    return clean_df.groupBy(month_start("fecha").alias("mes")).agg(
        F.count("*").alias("encuestas"),
        round_half_even(avg("satisfaccion"), 2).alias("media_satisf"),
    )


def quarantine_by_reason(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined responses per combination of reasons."""
    return quarantine_df.groupBy(col(QUARANTINE_REASON).alias("causa")).agg(
        F.count("*").alias("n")
    )


def satisfaction_cube(clean_df: DataFrame) -> DataFrame:
    """Compute volume, no-answer count and mean by month, channel and product, with all subtotals.

    The cube runs on pre-aggregated groups rather than individual responses, so it adds little cost.
    """
    totals_df = clean_df.groupBy(
        month_start("fecha").alias("mes"), "canal", "producto"
    ).agg(*tally())
    cube = totals_df.cube("mes", "canal", "producto")
    return cube.agg(
        grouping_id().cast("int").alias("rolled_up"), *merge_totals()
    ).select(
        "rolled_up",
        "mes",
        "canal",
        "producto",
        "encuestas",
        no_answers_from_totals().alias("n_nsnc"),
        mean_from_totals().alias("mean_score"),
    )


def _make_metric(
    section: int,
    label: Column | str,
    count: Column | None = None,
    value: Column | None = None,
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(label).alias("label"),
        lit(count).cast("bigint").alias("n"),
        lit(value).cast("double").alias("value"),
    )


def _overall_metrics() -> Column:
    """Return the metrics common to all reports as one aggregate over the cells of both layers."""

    def count_responses(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("encuestas"))))

    def format_date(timestamp: Column) -> Column:
        return coalesce(timestamp.cast("date").cast("string"), lit(UNDEFINED))

    is_clean = isnull(QUARANTINE_REASON)
    n_clean = count_responses(is_clean)
    n_quarantine = count_responses(~is_clean)
    n_no_answer = count_responses(is_clean & isnull("satisfaccion"))
    mean = round_half_even(try_divide(F.sum("score_sum"), F.sum("n_scored")), 2)
    label = when(is_clean, score_label("satisfaccion"))
    return array(
        _make_metric(
            COUNTS_SECTION,
            concat_ws("/", format_date(F.min("first")), format_date(F.max("last"))),
        ),
        _make_metric(COUNTS_SECTION, "total", n_clean + n_quarantine),
        _make_metric(COUNTS_SECTION, "clean", n_clean),
        _make_metric(COUNTS_SECTION, "cuarentena", n_quarantine),
        _make_metric(
            INDICATORS_SECTION, "nsnc", n_no_answer, percentage(n_no_answer, n_clean, 1)
        ),
        _make_metric(INDICATORS_SECTION, "media", value=mean),
        *(
            _make_metric(DISTRIBUTION_SECTION, name, count_responses(label == name))
            for name in LABELS
        ),
    )


def aggregate_report_cells(responses_df: DataFrame) -> DataFrame:
    """Pre-aggregate clean and quarantined responses into the few groups a full report needs.

    ``responses_df`` has the cleaned ``fecha`` and ``satisfaccion`` columns plus
    ``QUARANTINE_REASON``, which is null for clean rows.
    """
    month = when(isnull(QUARANTINE_REASON), month_start("fecha")).alias("mes")
    return responses_df.groupBy(QUARANTINE_REASON, month, "satisfaccion").agg(
        *tally(), F.min("fecha").alias("first"), F.max("fecha").alias("last")
    )


def compute_report_metrics(cells_df: DataFrame) -> DataFrame:
    """Return all metrics of the published report as rows of section, label, count and value."""
    mean = round_half_even(mean_from_totals(), 2)
    month_metric = _make_metric(
        TREND_SECTION, month_label("mes"), col("encuestas"), mean
    )
    reason_metric = _make_metric(
        QUARANTINE_SECTION, col(QUARANTINE_REASON), col("encuestas")
    )
    totals_df = cells_df.groupBy(QUARANTINE_REASON, "mes").agg(*merge_totals())
    breakdown_df = totals_df.select(
        array(when(isnull(QUARANTINE_REASON), month_metric).otherwise(reason_metric))
    )
    return (
        cells_df.agg(_overall_metrics().alias("figures"))
        .union(breakdown_df)
        .select(inline("figures"))
    )


def compute_quality_metrics(responses_df: DataFrame) -> DataFrame:
    """Count nulls per clean column and quarantined rows per reason for the quality workbook.

    ``responses_df`` has the clean layer's columns plus ``QUARANTINE_REASON``, which is null for
    clean rows.
    """
    is_clean = isnull(QUARANTINE_REASON)
    metrics_df = (
        null_counts(responses_df, by=[QUARANTINE_REASON])
        .filter(is_clean | (col("columna") == "fecha"))
        .select(
            when(is_clean, NULLS_SHEET).otherwise(QUARANTINE_SHEET).alias("sheet"),
            coalesce(QUARANTINE_REASON, "columna").alias("label"),
            when(is_clean, col("n_nulos")).otherwise(col("n_rows")).alias("n"),
        )
    )
    rank_window = Window.partitionBy("sheet").orderBy(desc("n"), "label")
    return metrics_df.withColumn("position", row_number().over(rank_window))
