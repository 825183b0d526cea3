"""Response history queries: resends, corrections and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.refresh import publish_history
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.schema import CANONICAL_COLUMNS
from sondera.sinks.tables import Warehouse
from sondera.surveys import history


def response_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each response, with validity periods (SCD Type 2).

    One row per version, numbered from 1, listing the columns that changed since the previous
    version.
    """
    warehouse = Warehouse(spark, new_scratch_dir(spark, "history"))
    return publish_history(inputs.raw(spark, data_dir), warehouse)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER w THEN '{name}' END"
    for name in CANONICAL_COLUMNS
)

RESPONSE_VERSION_HISTORY_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT id_respuesta, row_number() OVER w AS version, _ingest_ts AS valid_from,
    lead(_ingest_ts) OVER w AS valid_to, _source_file, _row_ord,
    CASE WHEN version > 1 THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed
FROM versions WHERE id_respuesta <> ''
WINDOW w AS (PARTITION BY id_respuesta ORDER BY {sql.OLDEST_FIRST})
"""


def masked_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid responses missing from the clean layer because an invalid resend superseded them.

    One row per response, with its latest valid version for manual review and possible restoration.
    """
    return history.find_masked_responses(inputs.raw(spark, data_dir))


MASKED_VALID_RESPONSES_SQL = f"""
WITH {sql.LAYER_CTES},
aged AS (
    SELECT *, row_number() OVER w - 1 AS n_later, first_value(reason) OVER w AS last_reason
    FROM versions WINDOW w AS (PARTITION BY id_respuesta ORDER BY {sql.NEWEST_FIRST}))
SELECT id_respuesta, last_reason AS _quarantine_reason, _ingest_ts AS valid_ingest_ts,
    _source_file AS valid_source_file, moment AS valid_fecha,
    try_cast(number AS BIGINT) AS valid_score, n_later
FROM aged WHERE reason IS NULL AND last_reason IS NOT NULL
QUALIFY n_later = min(n_later) OVER (PARTITION BY id_respuesta)
"""


def score_revision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score transition matrix from the first to the latest version of resent responses.

    One row per pair of labels. Frequent low-to-high revisions may indicate score manipulation.
    """
    return history.compute_score_revisions(inputs.raw(spark, data_dir))


SCORE_REVISION_MATRIX_SQL = f"""
WITH {sql.LAYER_CTES},
labelled AS (
    SELECT *, CASE WHEN number IS NULL THEN 'NS/NC' WHEN reason LIKE '%rango%' THEN 'fuera_rango'
        ELSE try_cast(number AS INT)::VARCHAR END AS label
    FROM versions WHERE id_respuesta <> ''),
resent AS (
    SELECT first(label ORDER BY {sql.OLDEST_FIRST}) AS first_label,
        first(label ORDER BY {sql.NEWEST_FIRST}) AS last_label
    FROM labelled GROUP BY id_respuesta HAVING count(*) > 1)
SELECT first_label, last_label, count(*) AS n, n / sum(n) OVER (PARTITION BY first_label) AS share
FROM resent GROUP BY first_label, last_label
"""


def monthly_trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track restatements of the published monthly metrics across loads.

    One row per load and affected month, with the metrics as of that load.
    """
    return history.compute_trend_restatements(inputs.raw(spark, data_dir))


MONTHLY_TREND_RESTATEMENTS_SQL = f"""
WITH {sql.LAYER_CTES},
loads AS (SELECT DISTINCT _ingest_ts AS load FROM versions),
states AS (
    SELECT load, date_trunc('month', moment)::TIMESTAMP AS mes, id_respuesta, number
    FROM loads JOIN versions ON _ingest_ts <= load
    QUALIFY row_number() OVER (PARTITION BY load, id_respuesta ORDER BY {sql.NEWEST_FIRST}) = 1
        AND reason IS NULL),
figures AS (
    SELECT load, mes, [count(id_respuesta), count(number), coalesce(sum(number), 0)] AS now,
        lag(now, 1, [0, 0, 0]) OVER (PARTITION BY mes ORDER BY load) AS before
    FROM (FROM loads, (SELECT DISTINCT mes FROM states)) LEFT JOIN states USING (load, mes)
    GROUP BY load, mes)
SELECT load AS _ingest_ts, mes, now[1]::BIGINT AS encuestas, now[2]::BIGINT AS n_scored,
    now[3] / nullif(now[2], 0) AS mean_score, (now[1] - before[1])::BIGINT AS delta_encuestas
FROM figures WHERE now <> before
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival lag, in months, for each month's responses.

    One row per month and lag, with the cumulative share received. Use it to decide when a month's
    metrics can be considered final.
    """
    return history.count_late_arrivals(inputs.raw(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {sql.LAYER_CTES},
firsts AS (SELECT id_respuesta, min(_ingest_ts) AS first_load FROM trimmed GROUP BY ALL),
delays AS (
    SELECT date_trunc('month', fecha)::TIMESTAMP AS mes,
        date_diff('month', fecha, {sql.date("first_load")})::INT AS months_after
    FROM clean JOIN firsts USING (id_respuesta))
SELECT mes, months_after, count(*) AS n,
    sum(n) OVER (PARTITION BY mes ORDER BY months_after) / sum(n) OVER (PARTITION BY mes)
        AS share_arrived
FROM delays WHERE months_after IS NOT NULL GROUP BY mes, months_after
"""
