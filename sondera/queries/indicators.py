"""Satisfaction KPIs and reports."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.refresh import publish_quality, publish_report
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.surveys import indicators
from sondera.surveys.cleaning import (
    combine_layers,
    validate_latest_responses,
    select_quarantine_rows,
    blank_unused_texts,
)

_MEAN_SCORE_EXPR = sql.round_half_even("avg(satisfaccion)", 2)
_NO_ANSWER_COUNT_EXPR = "count(*) - count(satisfaccion)"
_NO_ANSWER_RATE_EXPR = f"coalesce({sql.round_half_even(f'({_NO_ANSWER_COUNT_EXPR}) / nullif(count(*), 0) * 100', 1)}, 0)"


def survey_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row KPI summary: counts, date range, no-answer rate and mean score.

    Superseded and duplicate rows are excluded. Apart from the counts, all metrics use only clean
    responses.
    """
    return indicators.compute_kpi_summary(inputs.validated_responses(spark, data_dir))


SURVEY_KPI_SUMMARY_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT (SELECT count(*) FROM kept) AS n_total, count(*) AS n_clean,
    (SELECT count(*) FROM quarantine) AS n_quarantine,
    min(fecha)::DATE AS first_day, max(fecha)::DATE AS last_day,
    {_NO_ANSWER_COUNT_EXPR} AS n_nsnc, {_NO_ANSWER_RATE_EXPR} AS pct_nsnc, {_MEAN_SCORE_EXPR} AS media_satisf
FROM clean
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean responses per score, including zero counts and a final no-answer bucket.

    Always returns eleven rows; sort them by ``position``.
    """
    return indicators.compute_score_distribution(inputs.clean(spark, data_dir))


SCORE_DISTRIBUTION_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT if(place = 11, 'NS/NC', place::VARCHAR) AS valor, place::INT AS position,
    count(id_respuesta) AS n
FROM range(1, 12) AS scale(place) LEFT JOIN clean ON coalesce(satisfaccion, 11) = place
GROUP BY place
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valid response count and mean score by month.

    One row per non-empty month. A resent response counts only in the month of its latest version.
    """
    return indicators.monthly_trend(inputs.clean(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS encuestas, {_MEAN_SCORE_EXPR} AS media_satisf
FROM clean GROUP BY mes
"""


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined responses for each combination of reasons.

    A response that fails two rules counts once, under both names joined by a semicolon.
    """
    return indicators.quarantine_by_reason(
        select_quarantine_rows(inputs.validated_responses(spark, data_dir))
    )


QUARANTINE_BY_REASON_SQL = f"""
WITH {sql.LAYER_CTES} SELECT reason AS causa, count(*) AS n FROM quarantine GROUP BY reason
"""


def satisfaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of month, channel and product, with all subtotals.

    ``rolled_up`` is a grouping ID bitmask that distinguishes subtotals from actual nulls. Its bits
    mark the rolled-up dimensions: 4 for month, 2 for channel and 1 for product.
    """
    return indicators.satisfaction_cube(inputs.clean(spark, data_dir))


SATISFACTION_CUBE_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT grouping(mes, canal, producto)::INT AS rolled_up, mes, canal, producto,
    count(*) AS encuestas, {_NO_ANSWER_COUNT_EXPR} AS n_nsnc, avg(satisfaccion) AS mean_score
FROM (SELECT *, date_trunc('month', fecha)::TIMESTAMP AS mes FROM clean)
GROUP BY CUBE (mes, canal, producto) HAVING count(*) > 0
"""


def survey_markdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report and return all of its metrics.

    One row per section and label, so that the published numbers can be checked or charted.
    """
    responses = combine_layers(inputs.validated_responses(spark, data_dir))
    return publish_report(responses, new_scratch_dir(spark, "report"))


SURVEY_MARKDOWN_REPORT_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT 1 AS section, 'clean' AS label, count(*) AS n, NULL::DOUBLE AS value FROM clean
UNION ALL SELECT 1, 'cuarentena', count(*), NULL FROM quarantine
UNION ALL SELECT 1, 'total', count(*), NULL FROM kept
UNION ALL SELECT 1, coalesce(min(fecha)::DATE || '/' || max(fecha)::DATE, 'NA/NA'), NULL, NULL
    FROM clean
UNION ALL SELECT 2, 'nsnc', {_NO_ANSWER_COUNT_EXPR}, {_NO_ANSWER_RATE_EXPR} FROM clean
UNION ALL SELECT 2, 'media', NULL, {_MEAN_SCORE_EXPR} FROM clean
UNION ALL SELECT 4, valor, n, NULL FROM ({SCORE_DISTRIBUTION_SQL})
UNION ALL SELECT 5, strftime(fecha, '%Y-%m'), count(*), {_MEAN_SCORE_EXPR} FROM clean GROUP BY 2
UNION ALL SELECT 6, reason, count(*), NULL FROM quarantine GROUP BY reason
"""


def survey_quality_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality workbook and return its column null and quarantine reason counts.

    One row per sheet and label, ranked by descending count.
    """
    validated = validate_latest_responses(
        blank_unused_texts(inputs.raw(spark, data_dir))
    )
    return publish_quality(combine_layers(validated), new_scratch_dir(spark, "quality"))


SURVEY_QUALITY_WORKBOOK_SQL = f"""
WITH {sql.LAYER_CTES},
nulls AS (SELECT count(*) - count(COLUMNS('(.*)')) AS "\\1" FROM clean HAVING count(*) > 0),
figures AS (
    SELECT 'nulos_por_campo' AS sheet, * FROM (UNPIVOT nulls ON * INTO NAME label VALUE n)
    UNION ALL SELECT 'quarantine_resumen', reason, count(*) FROM quarantine GROUP BY reason)
SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY n DESC, label)::INT AS position
FROM figures
"""
