"""Incrementally maintain the clean layer as Parquet partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from sondera.functions.dates import month_label
from sondera.operators.conform import union_by_name
from sondera.operators.merge import merge_versions
from sondera.plans.response_store import prepare_responses
from sondera.runtime import cached, materialize, materialize_table, temporary_tables
from sondera.schema import FULL_VERSION_COLUMNS, KEY, INGEST_TS, QUARANTINE_REASON
from sondera.sinks.keyed_table import Upsert
from sondera.sinks.table_set import NO_CHANGES, TableOverwrite, TableChanges, TableSet
from sondera.surveys.cleaning import DATE, select_clean_rows
from sondera.surveys.loads import filter_by_loads

MONTHLY_TABLE = "clean_by_month"
MONTH = "_mes"

# The latest version and month of every response. Quarantined responses have no month, but are
# tracked so that a late-arriving older version cannot replace them.
VERSIONS_TABLE = "clean_by_month_versions"
# The applied loads, with their row counts at the time they were applied.
LOADS_TABLE = "clean_by_month_loads"


def _validate_with_month(raw: DataFrame) -> DataFrame:
    return prepare_responses(raw).withColumn(
        MONTH, when(isnull(QUARANTINE_REASON), month_label(DATE))
    )


def _select_versions(validated: DataFrame) -> DataFrame:
    return validated.select(KEY, *FULL_VERSION_COLUMNS, MONTH)


def overwrite_monthly_tables(
    raw: DataFrame, tables: TableSet, extra_changes: TableChanges = NO_CHANGES
) -> None:
    """Overwrite all months with the clean layer of ``raw``, in one commit with ``extra_changes``."""
    with cached(_validate_with_month(raw)) as validated:
        monthly_overwrite = TableOverwrite(select_clean_rows(validated), MONTH)
        versions_upsert = Upsert(KEY, _select_versions(validated))
        tables.commit(
            {
                MONTHLY_TABLE: monthly_overwrite,
                VERSIONS_TABLE: versions_upsert,
                **extra_changes,
            }
        )


def refresh_months(
    raw: DataFrame, tables: TableSet, extra_changes: TableChanges = NO_CHANGES
) -> DataFrame:
    """Merge raw rows of any age, rewriting only affected partitions; return row counts per month.

    A resent response is removed from its old month even if its new version is invalid or belongs to
    another month.
    """
    stored = tables.read(VERSIONS_TABLE)
    merge = merge_versions(
        stored, _validate_with_month(raw), [KEY], FULL_VERSION_COLUMNS
    )
    added = merge.accepted
    removed = merge.displaced.dropna(subset=MONTH)
    rows_by_metric = {"n_before": stored, "n_added": added, "n_removed": removed}
    tagged_rows = union_by_name(
        df.select(MONTH, lit(True).alias(name)) for name, df in rows_by_metric.items()
    )
    counts = (count(name).alias(name) for name in rows_by_metric)
    monthly_counts = materialize(
        tagged_rows.dropna(subset=MONTH).groupBy(MONTH).agg(*counts)
    )
    monthly_rewrite = tables.rewrite(
        MONTHLY_TABLE, [KEY], MONTH, removed, select_clean_rows(added)
    )
    versions_upsert = tables.upsert(
        VERSIONS_TABLE, KEY, merge.displaced, _select_versions(added)
    )
    tables.commit(
        {
            MONTHLY_TABLE: monthly_rewrite,
            VERSIONS_TABLE: versions_upsert,
            **extra_changes,
        }
    )
    n_before, n_added, n_removed = map(col, rows_by_metric)
    return monthly_counts.select(
        col(MONTH).cast("timestamp_ntz").alias("mes"),
        *rows_by_metric,
        (n_before + n_added - n_removed).alias("n_after"),
        (n_added + n_removed > 0).alias("rewritten"),
    )


@temporary_tables()
def catch_up(raw: DataFrame, tables: TableSet) -> DataFrame:
    """Apply loads in ``raw`` that are new or have grown, however old; return row counts per month.

    The first run bulk-writes all loads except the latest, then applies the latest incrementally.
    """
    load_counts = materialize_table(raw.groupBy(INGEST_TS).count())
    if LOADS_TABLE not in tables:
        is_earlier = col(INGEST_TS) < load_counts.agg(F.max(INGEST_TS)).first()[0]
        overwrite_monthly_tables(
            raw.filter(is_earlier),
            tables,
            {LOADS_TABLE: TableOverwrite(load_counts.filter(is_earlier))},
        )
    pending = load_counts.join(
        tables.read(LOADS_TABLE), load_counts.columns, "left_anti"
    )
    return refresh_months(
        filter_by_loads(raw, pending),
        tables,
        {LOADS_TABLE: TableOverwrite(load_counts)},
    )
