"""Queries that build and maintain the clean and quarantine layers."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans import month_refresh
from sondera.plans.backfill import backfill
from sondera.plans.date_replay import replay_dates
from sondera.plans.refresh import publish_layers
from sondera.plans.response_store import ResponseStore
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.schema import (
    BATCH_ID,
    KEY,
    INGEST_TS,
    QUARANTINE_TABLE,
    QUARANTINE_REASON,
    SOURCE_FILE,
    SURVEY_COLUMNS,
    VERSION_COLUMNS,
)
from sondera.sinks.table_set import TableSet
from sondera.sinks.tables import Warehouse
from sondera.surveys.cleaning import (
    get_latest_responses,
    build_quarantine_layer,
    find_rule_violations,
    strict_rules,
)

_KEY_FIRST_COLUMNS = (KEY, *(name for name in SURVEY_COLUMNS if name != KEY))


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw responses, keeping the latest version of each without validating it.

    One row per trimmed key. Versions are ordered by ingestion time, then file name, then row order.
    """
    return get_latest_responses(inputs.raw(spark, data_dir))


DEDUP_LAST_WINS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({sql.trim("id_respuesta")} AS id_respuesta) FROM raw_encuestas)
QUALIFY row_number() OVER (PARTITION BY id_respuesta ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def survey_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers and return the clean layer: responses whose latest version is valid.

    One row per response, with typed date and score and normalized dimensions. Each layer overwrites
    its catalog table and its Parquet output.
    """
    warehouse = Warehouse(spark, new_scratch_dir(spark, "layers"))
    layers = publish_layers(inputs.raw(spark, data_dir), warehouse)
    return layers.clean.select(*_KEY_FIRST_COLUMNS, SOURCE_FILE, INGEST_TS, BATCH_ID)


SURVEY_CLEAN_ROWS_SQL = f"""
WITH {sql.LAYER_CTES} SELECT id_respuesta, * EXCLUDE id_respuesta FROM clean
"""


def survey_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine layer: responses whose latest version fails validation.

    One row per response, with all failure reasons. Values are minimally transformed, and the
    lineage columns identify the source row to fix.
    """
    warehouse = Warehouse(spark, new_scratch_dir(spark, "layers"))
    quarantine_df = warehouse.replace(
        QUARANTINE_TABLE, build_quarantine_layer(inputs.raw(spark, data_dir))
    )
    diagnostic_cols = ("_satisfaccion_norm", "satisfaccion_num", QUARANTINE_REASON)
    return quarantine_df.select(
        *VERSION_COLUMNS, BATCH_ID, *_KEY_FIRST_COLUMNS, *diagnostic_cols
    )


SURVEY_QUARANTINE_ROWS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT _ingest_ts, _source_file, _row_ord, _batch_id, id_respuesta, moment AS fecha,
    canal, producto,
    CASE WHEN {sql.normalize_text("satisfaccion")} NOT IN {sql.NO_ANSWER_PHRASES_SQL} THEN satisfaccion END
        AS satisfaccion,
    comentario, tienda, agente, idioma, {sql.normalize_text("quarantine.satisfaccion")} AS _satisfaccion_norm,
    CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS satisfaccion_num,
    reason AS _quarantine_reason
FROM quarantine
"""


def custom_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that fail a standard validation rule or one of three stricter rules.

    One row per failing response. ``was_clean`` flags responses that only the stricter rules reject.
    """
    return find_rule_violations(inputs.raw(spark, data_dir), strict_rules())


CUSTOM_RULE_VALIDATION_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT _ingest_ts, _source_file, _row_ord, id_respuesta,
    concat_ws(';', reason,
        CASE WHEN moment > {sql.date("_ingest_ts")} THEN 'fecha_futura' END,
        CASE WHEN coalesce(tienda, '') = '' THEN 'tienda_vacia' END,
        CASE WHEN satisfaccion <> '' AND number IS NULL
            AND {sql.normalize_text("satisfaccion")} NOT IN {sql.NO_ANSWER_PHRASES_SQL} THEN 'satisf_no_numerica' END
    ) AS reasons,
    len(string_split(reasons, ';'))::INT AS n_failed, reason IS NULL AS was_clean
FROM kept WHERE reasons <> ''
"""


def survey_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both layers from historical loads and return per-load statistics.

    One row per load, with its new and resent response counts and the size of both layers after it.
    """
    store = ResponseStore(spark, new_scratch_dir(spark, "backfill"))
    return backfill(inputs.raw(spark, data_dir), store)


SURVEY_LOAD_BACKFILL_SQL = f"""
WITH {sql.LAYER_CTES},
loads AS (SELECT _ingest_ts AS load, count(*) AS n_rows FROM versions GROUP BY ALL),
states AS (
    SELECT load, n_rows, id_respuesta, min(_ingest_ts) AS first_seen, max(_ingest_ts) AS last_seen,
        first(reason IS NULL ORDER BY {sql.NEWEST_FIRST}) AS is_clean
    FROM loads JOIN versions ON _ingest_ts <= load GROUP BY ALL)
SELECT load AS _ingest_ts, n_rows, count(*) FILTER (first_seen = load) AS n_new_keys,
    count(*) FILTER (first_seen < load AND last_seen = load) AS n_resent_keys,
    count(*) FILTER (is_clean) AS n_clean, count(*) FILTER (NOT is_clean) AS n_quarantine
FROM states GROUP BY load, n_rows
"""


def clean_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-partitioned clean layer from earlier loads, then apply the latest load.

    One row per month, with added and removed response counts and whether it was rewritten.
    """
    tables = TableSet(spark, new_scratch_dir(spark, "months"))
    return month_refresh.catch_up(inputs.raw(spark, data_dir), tables)


CLEAN_MONTH_REFRESH_SQL = f"""
WITH {sql.LAYER_CTES},
latest AS (SELECT * FROM kept WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM kept)),
earlier AS (
    SELECT * FROM validated WHERE _ingest_ts < (SELECT max(_ingest_ts) FROM kept)
    QUALIFY row_number() OVER (PARTITION BY id_respuesta ORDER BY {sql.NEWEST_FIRST}) = 1),
movements AS (
    SELECT moment, true AS is_old, EXISTS (
        FROM latest WHERE latest.id_respuesta = earlier.id_respuesta) AS is_resent
    FROM earlier WHERE reason IS NULL
    UNION ALL SELECT moment, false, false FROM latest WHERE reason IS NULL)
SELECT date_trunc('month', moment)::TIMESTAMP AS mes, count(*) FILTER (is_old) AS n_before,
    count(*) FILTER (NOT is_old) AS n_added, count(*) FILTER (is_resent) AS n_removed,
    count(*) FILTER (NOT is_resent) AS n_after, bool_or(is_resent OR NOT is_old) AS rewritten
FROM movements GROUP BY ALL
"""


def quarantine_date_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers, then reparse invalid dates in quarantine using fallback formats.

    One row per recovered response, with the matching format and whether it moved to the clean
    layer.
    """
    store = ResponseStore(spark, new_scratch_dir(spark, "replay"))
    store.rebuild(inputs.raw(spark, data_dir))
    return replay_dates(store)


QUARANTINE_DATE_REPLAY_SQL = rf"""
WITH {sql.LAYER_CTES},
shaped AS (
    SELECT *, CASE WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d{{4}}') THEN 'month_first'
        WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d\d') THEN 'short_year'
        WHEN regexp_full_match(fecha, '\d{{5}}') THEN 'serial' END AS spelling,
        CASE spelling WHEN 'month_first' THEN try_strptime(fecha, '%m/%d/%Y')
        WHEN 'short_year' THEN try_strptime(fecha[:-3] || '20' || fecha[-2:], '%d/%m/%Y')
        WHEN 'serial' THEN DATE '1899-12-30' + try_cast(fecha AS INT) END AS recovered
    FROM quarantine WHERE moment IS NULL)
SELECT _ingest_ts, _source_file, _row_ord, id_respuesta, recovered AS fecha, spelling,
    nullif(regexp_replace(reason, 'fecha_invalida;?', ''), '') AS remaining_reason,
    remaining_reason IS NULL AS released
FROM shaped WHERE year(recovered) > 0
"""
