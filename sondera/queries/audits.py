"""Profiling and data quality audits for the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from sondera.operators import profile
from sondera.operators.conform import trim_columns
from sondera.queries import inputs, sql
from sondera.schema import BATCH_ID, SURVEY_COLUMNS
from sondera.surveys import audits
from sondera.surveys.cleaning import select_quarantine_rows, cast_for_export

_SURVEY_COLUMN_LIST = ", ".join(SURVEY_COLUMNS)


def _lenient_number_sql(expr: str) -> str:
    return sql.number(f"replace(replace({expr}, ',', '.'), ' ', '')")


_TYPED_CELLS_CTES = rf"""
printed AS (
    SELECT * REPLACE (moment::VARCHAR AS fecha,
        regexp_replace(({_lenient_number_sql("satisfaccion")})::VARCHAR, '\.0$', '') AS satisfaccion)
    FROM validated),
cells AS (
    SELECT *, nullif(text, '') AS value
    FROM printed UNPIVOT INCLUDE NULLS (text FOR columna IN ({_SURVEY_COLUMN_LIST})))
"""


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of each batch: data type, null and distinct counts, first values.

    One row per batch and column, with the same metrics as a workbook's profile sheet. Values are
    cast first, so an unparseable date or score counts as null.
    """
    return audits.profile_batches(inputs.raw(spark, data_dir))


BATCH_COLUMN_PROFILE_SQL = f"""
WITH {sql.LAYER_CTES}, {_TYPED_CELLS_CTES}
SELECT _batch_id, columna,
    CASE columna WHEN 'fecha' THEN 'timestamp_ntz' WHEN 'satisfaccion' THEN 'double'
        ELSE 'string' END AS dtype,
    count(*) - count(value) AS n_nulos, {sql.round_half_even("n_nulos / count(*) * 100", 2)} AS pct_nulos,
    count(DISTINCT value) AS n_distintos,
    array_to_string(list(coalesce(value, '<NA>') ORDER BY {sql.OLDEST_FIRST})[:3], '; ')
        AS muestra_valores
FROM cells GROUP BY _batch_id, columna
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and distinct counts for each typed column across all batches.

    One row per column. This shuffles every distinct value; ``approx_column_distincts`` is a cheaper
    alternative.
    """
    return profile.distinct_counts(
        cast_for_export(inputs.raw(spark, data_dir)), SURVEY_COLUMNS
    )


DISTINCT_COUNTS_SQL = f"""
WITH {sql.LAYER_CTES}, {_TYPED_CELLS_CTES}
SELECT columna, count(*) - count(value) AS n_nulos, count(DISTINCT value) AS n_distintos
FROM cells GROUP BY columna
"""


def batch_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's maximum string length and worksheet column width per batch.

    One row per batch and column. An unusual length often indicates shifted columns or malformed
    quoting.
    """
    trimmed = trim_columns(inputs.raw(spark, data_dir), skip=[BATCH_ID])
    return profile.column_widths(trimmed, BATCH_ID, SURVEY_COLUMNS)


BATCH_COLUMN_WIDTHS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT _batch_id, columna, coalesce(max(length(text)), 0)::INT AS max_length,
    least(greatest(max_length, length(columna)) + 2, 60)::INT AS width
FROM trimmed UNPIVOT INCLUDE NULLS (text FOR columna IN ({_SURVEY_COLUMN_LIST}))
GROUP BY _batch_id, columna
"""


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spelling variants of each channel, product, shop and agent.

    One row per dimension and normalized value. Use it to see what normalization merges, and which
    spelling to show in a report.
    """
    return audits.count_spelling_variants(inputs.raw(spark, data_dir))


DIMENSION_SPELLING_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT dimension, spelling, count(*) AS n
    FROM raw_encuestas UNPIVOT (spelling FOR dimension IN (canal, producto, tienda, agente))
    WHERE {sql.trim("spelling")} <> '' GROUP BY ALL)
SELECT dimension, {sql.normalize_text("spelling")} AS folded, sum(n)::BIGINT AS n_rows,
    count(*) AS n_spellings, first(spelling ORDER BY n DESC, spelling) AS top_spelling,
    max(n) AS n_top
FROM spellings GROUP BY ALL
"""


def score_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw score values as valid, no answer, out of range, repairable, blank or junk.

    One row per normalized value. Cleaning treats all non-numeric values as no answer, so use this
    audit to find lost scores such as ``7,5``.
    """
    return audits.classify_score_values(inputs.raw(spark, data_dir))


SCORE_VALUE_AUDIT_SQL = f"""
WITH texts AS (
    SELECT coalesce({sql.normalize_text("satisfaccion")}, '') AS score_text, count(*) AS n_rows,
        count(DISTINCT _batch_id) AS n_batches
    FROM raw_encuestas GROUP BY ALL)
SELECT score_text,
    CASE WHEN score_text = '' THEN 'blank' WHEN score_text IN {sql.NO_ANSWER_PHRASES_SQL} THEN 'no_answer'
        WHEN as_written IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'valid'
        WHEN as_written IS NOT NULL THEN 'out_of_range'
        WHEN number IS NOT NULL THEN 'repairable' ELSE 'junk' END AS kind,
    number, n_rows, n_batches
FROM (SELECT *, {sql.number("score_text")} AS as_written, {_lenient_number_sql("score_text")} AS number
    FROM texts)
"""


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in each batch and count dates with ambiguous day/month order.

    One row per batch and format. A batch with many invalid and many ambiguous dates was probably
    exported in a month-first format.
    """
    return audits.profile_date_formats(inputs.raw(spark, data_dir))


DATE_FORMAT_AUDIT_SQL = rf"""
WITH {sql.LAYER_CTES}
SELECT _batch_id,
    CASE WHEN coalesce(fecha, '') = '' THEN 'missing' WHEN moment IS NULL THEN 'invalid'
        WHEN regexp_matches(fecha, '^\d\d\d\d') THEN 'iso' WHEN fecha LIKE '%/%' THEN 'slash'
        WHEN fecha LIKE '%-%' THEN 'dash' ELSE 'dot' END AS spelling,
    count(*) AS n_rows, count(moment) FILTER (length(fecha) > 10) AS n_with_time,
    count(*) FILTER (day(moment) <= 12 AND day(moment) <> month(moment)) AS n_ambiguous,
    min(moment)::DATE AS first_day, max(moment)::DATE AS last_day
FROM validated GROUP BY ALL
"""


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts against duplicate, superseded, clean and quarantined counts.

    One row per batch; the four counts sum to its raw row count. ``n_keyless_lost`` counts rows
    dropped because deduplication treats all rows with a missing key as one response.
    """
    return audits.batch_reconciliation(inputs.raw(spark, data_dir))


BATCH_RECONCILIATION_SQL = f"""
WITH {sql.LAYER_CTES},
fates AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY {sql.OLDEST_FIRST}) > 1 THEN 'repeated'
        WHEN rank() OVER (PARTITION BY id_respuesta ORDER BY {sql.NEWEST_FIRST}) > 1
            THEN 'superseded'
        WHEN reason IS NULL THEN 'clean' ELSE 'quarantine' END AS fate
    FROM validated)
SELECT _batch_id, count(*) AS n_raw, count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'superseded' AND coalesce(id_respuesta, '') = '') AS n_keyless_lost,
    count(*) FILTER (fate = 'clean') AS n_clean,
    count(*) FILTER (fate = 'quarantine') AS n_quarantine
FROM fates GROUP BY ALL
"""


def shop_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined responses by shop and reason.

    One row per shop and combination of reasons, with its share of all the shop's responses.
    """
    return audits.shop_quarantine_reasons(inputs.validated_responses(spark, data_dir))


SHOP_QUARANTINE_REASONS_SQL = f"""
WITH {sql.LAYER_CTES},
by_shop AS (
    SELECT coalesce({sql.normalize_text("tienda")}, '') AS shop, reason,
        count(*) OVER (PARTITION BY shop) AS n_kept
    FROM kept)
SELECT shop AS tienda, reason AS causa, count(*) AS n, n_kept, n / n_kept AS share,
    row_number() OVER (PARTITION BY shop ORDER BY n DESC, reason)::INT AS position
FROM by_shop WHERE reason IS NOT NULL GROUP BY shop, reason, n_kept
"""


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate responses submitted under different keys.

    One row per response that has a comment and matches another apart from its key. Filter out
    ``is_extra`` rows to count each customer once.
    """
    return audits.repeated_submissions(inputs.clean(spark, data_dir))


REPEATED_SUBMISSIONS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT id_respuesta, min(id_respuesta) OVER alike AS first_id, count(*) OVER alike AS group_size,
    id_respuesta <> first_id AS is_extra
FROM clean WHERE comentario <> ''
WINDOW alike AS (PARTITION BY fecha, canal, producto, tienda, agente, satisfaccion, comentario)
QUALIFY group_size > 1
"""


def batch_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's score distribution from all other batches combined.

    One row per batch. The total variation distance ranges from 0 (identical distributions) to 1
    (no scores in common).
    """
    return audits.compute_score_drift(inputs.clean(spark, data_dir))


BATCH_SCORE_DRIFT_SQL = f"""
WITH {sql.LAYER_CTES},
counts AS (SELECT _batch_id AS batch, satisfaccion, count(*) AS n FROM clean GROUP BY ALL),
sides AS (
    SELECT own.batch, satisfaccion, sum(if(own.batch = counts.batch, n, 0)) AS here,
        sum(if(own.batch = counts.batch, 0, n)) AS there,
        abs(here / sum(here) OVER w - there / nullif(sum(there) OVER w, 0)) AS gap
    FROM (SELECT DISTINCT batch FROM counts) AS own, counts
    GROUP BY own.batch, satisfaccion WINDOW w AS (PARTITION BY own.batch))
SELECT batch AS _batch_id, sum(here)::BIGINT AS n, sum(gap) / 2 AS distance,
    sum(here * satisfaccion) / nullif(sum(here * sign(satisfaccion)), 0) AS mean_score,
    sum(there * satisfaccion) / nullif(sum(there * sign(satisfaccion)), 0) AS others_mean_score
FROM sides GROUP BY ALL
"""


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of five quarantined rows per batch and reason.

    Each sampled row is identified by its lineage columns and includes its stratum size for
    weighting the review results.
    """
    return audits.sample_for_review(
        select_quarantine_rows(inputs.validated_responses(spark, data_dir))
    )
