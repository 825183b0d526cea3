"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.response_store import ResponseStore
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.schema import (
    CHANGES_SCHEMA,
    KEY,
    RAW_TABLE,
    QUARANTINE_REASON,
    VERSION_COLUMNS,
)
from sondera.sinks.table_set import TableSet
from sondera.sources.tables import infer_raw_schema, stream_table
from sondera.streaming import monitors, responses, tags
from sondera.streaming.control import drain_and_stop


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, RAW_TABLE, infer_raw_schema(spark, data_dir))


def stream_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw rows into the clean and quarantine tables.

    One row per response, with its layer. The result matches a full rebuild regardless of arrival
    order.
    """
    output_dir = new_scratch_dir(spark, "layers")
    drain_and_stop(
        responses.maintain_layers(_read_raw_stream(spark, data_dir), output_dir)
    )
    responses_df = ResponseStore(spark, output_dir).responses()
    return responses_df.select(
        KEY, "layer", "fecha", "satisfaccion", QUARANTINE_REASON, *VERSION_COLUMNS
    )


STREAM_SURVEY_UPSERT_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT id_respuesta, if(reason IS NULL, 'clean', 'quarantine') AS layer, moment AS fecha,
    if(reason IS NULL, try_cast(number AS BIGINT), NULL) AS satisfaccion,
    reason AS _quarantine_reason, _ingest_ts, _source_file, _row_ord
FROM kept
"""


def stream_channel_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly satisfaction per channel from a stream of responses and corrections.

    One row per month and channel. A correction retracts the previous version's contribution.
    """
    output_dir = new_scratch_dir(spark, "trend")
    drain_and_stop(
        responses.maintain_channel_trend(_read_raw_stream(spark, data_dir), output_dir)
    )
    trend_df = TableSet(spark, output_dir).read(responses.TREND_TABLE)
    return trend_df.select("mes", "canal", "encuestas", "n_nsnc", "media_satisf")


STREAM_CHANNEL_MONTHLY_TREND_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT date_trunc('month', fecha)::TIMESTAMP AS mes, canal, count(*) AS encuestas,
    count(*) - count(satisfaccion) AS n_nsnc, {sql.round_half_even("avg(satisfaccion)", 2)} AS media_satisf
FROM clean GROUP BY mes, canal
"""


def stream_load_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per incoming file and alert when more than half its rows fail.

    One row per load and file. Each input row is validated independently and counted once, even if
    it is redelivered.
    """
    output_dir = new_scratch_dir(spark, "monitor")
    drain_and_stop(
        monitors.monitor_load_quality(_read_raw_stream(spark, data_dir), output_dir)
    )
    return (
        TableSet(spark, output_dir)
        .read(monitors.MONITOR_TABLE)
        .drop(monitors.LOAD_MONTH)
    )


STREAM_LOAD_QUALITY_MONITOR_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT _ingest_ts, _source_file, count(*) AS n_rows,
    count(*) FILTER (reason LIKE '%fecha%') AS n_bad_date,
    count(*) FILTER (reason LIKE '%rango%') AS n_bad_score,
    count(*) FILTER (reason LIKE '%vacio%') AS n_no_key,
    count(reason) AS n_failing, 2 * n_failing > n_rows AS alert
FROM versions GROUP BY _ingest_ts, _source_file
"""


def stream_shop_week_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate weekly low-score alerts per shop from a stream of responses.

    One row per shop and week with at least three scores and a mean below 5. Weeks are based on
    event time (the response date).
    """
    output_dir = new_scratch_dir(spark, "alerts")
    drain_and_stop(
        monitors.monitor_shop_weeks(_read_raw_stream(spark, data_dir), output_dir)
    )
    return TableSet(spark, output_dir).read(monitors.ALERT_TABLE).drop("month")


STREAM_SHOP_WEEK_ALERTS_SQL = f"""
WITH {sql.LAYER_CTES},
scores AS (
    SELECT DISTINCT id_respuesta, {sql.normalize_text("tienda")} AS shop, moment::DATE AS day, number
    FROM validated WHERE reason IS NULL AND number IS NOT NULL AND tienda <> '')
SELECT shop AS tienda, date_trunc('week', day)::DATE AS week_start, count(*) AS n_scores,
    avg(number) AS mean_score
FROM scores GROUP BY ALL HAVING n_scores >= 3 AND mean_score < 5
"""


def stream_note_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of published notes per tag from a stream of file changes.

    One row per tag in use, including parents of nested tags. Drafts and deleted notes are excluded.
    """
    output_dir = new_scratch_dir(spark, "tags")
    changes_df = stream_table(spark, data_dir, "note_changes", CHANGES_SCHEMA)
    drain_and_stop(
        tags.maintain_tag_counts(
            inputs.note_files(spark, data_dir), changes_df, output_dir
        )
    )
    return TableSet(spark, output_dir).read(tags.TAG_COUNTS_TABLE)
