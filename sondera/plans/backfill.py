"""Resumable backfill of the clean and quarantine tables from the load history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, isnull, lag, lit, when

from sondera.functions.columns import or_zero
from sondera.operators.conform import union_by_name
from sondera.plans.response_store import ResponseStore
from sondera.runtime import materialize_table, temporary_tables
from sondera.schema import KEY, INGEST_TS, QUARANTINE_REASON, get_file_key_columns
from sondera.sinks.table_set import TableOverwrite
from sondera.surveys.audits import row_bitmap, row_block
from sondera.surveys.cleaning import validate
from sondera.surveys.history import get_latest_per_load
from sondera.surveys.loads import filter_by_loads, with_running_totals

LEDGER_TABLE = "load_ledger"

# Smaller batches are not worth a separate commit: they take only minutes to reprocess.
ROWS_PER_COMMIT = 100_000_000


def load_ledger(raw: DataFrame) -> DataFrame:
    """Return each load's row count, new and resent key counts, and resulting size of both layers.

    Each version is compared with the one it replaces, so all loads are accounted for in one pass.
    The running totals are then computed over one row per load.
    """
    is_clean = isnull(QUARANTINE_REASON).cast("int")
    was_clean = lag(is_clean).over(Window.partitionBy(KEY).orderBy(INGEST_TS))
    key_changes = validate(get_latest_per_load(raw)).select(
        INGEST_TS,
        was_clean.isNull().cast("int").alias("new"),
        was_clean.isNotNull().cast("int").alias("resent"),
        (is_clean - or_zero(was_clean)).alias("clean_change"),
    )
    row_counts = raw.groupBy(
        *get_file_key_columns(raw.columns), row_block().alias("block")
    ).agg(bit_count(row_bitmap(lit(True))).alias("rows"))
    sums = (
        or_zero(F.sum(name)).alias(name)
        for name in ("rows", "new", "resent", "clean_change")
    )
    load_stats = materialize_table(
        union_by_name([key_changes, row_counts]).groupBy(INGEST_TS).agg(*sums)
    )
    return with_running_totals(
        load_stats, {"new": "n_keys", "clean_change": "n_clean"}
    ).select(
        INGEST_TS,
        col("rows").alias("n_rows"),
        col("new").alias("n_new_keys"),
        col("resent").alias("n_resent_keys"),
        "n_clean",
        (col("n_keys") - col("n_clean")).alias("n_quarantine"),
    )


def _select_next_loads(
    ledger: DataFrame, applied: DataFrame, min_rows: int
) -> DataFrame | None:
    """Select the next batch of pending loads, oldest first, or return None if there are none.

    The batch must have at least ``min_rows`` rows and double the store; otherwise all pending loads
    are selected. A large merge scans every key in the store, so doubling keeps the total scanned
    below the size of the final tables, regardless of the number of loads.
    """
    pending = ledger.join(applied, INGEST_TS, "left_anti")
    target_rows = max(min_rows, applied.agg(or_zero(F.sum("n_rows"))).first()[0])
    running_totals = with_running_totals(pending, {"n_rows": "n_so_far"})
    cutoff_expr = coalesce(
        F.min(when(col("n_so_far") >= target_rows, col(INGEST_TS))), F.max(INGEST_TS)
    )
    cutoff_ts = running_totals.agg(cutoff_expr).first()[0]
    return None if cutoff_ts is None else pending.filter(col(INGEST_TS) <= cutoff_ts)


@temporary_tables()
def backfill(
    raw: DataFrame, store: ResponseStore, rows_per_commit: int = ROWS_PER_COMMIT
) -> DataFrame:
    """Apply the loads in ``raw`` missing from the store's ledger, oldest first; return the ledger.

    Loads and their ledger rows are committed atomically, so none is lost or applied twice after an
    interruption.
    """
    ledger = materialize_table(load_ledger(raw))
    applied = store.tables.read(LEDGER_TABLE, like=ledger)
    while (loads := _select_next_loads(ledger, applied, rows_per_commit)) is not None:
        entries = ledger.join(
            applied.unionByName(loads).select(INGEST_TS), INGEST_TS, "left_semi"
        )
        with temporary_tables():
            store.add(
                filter_by_loads(raw, loads), {LEDGER_TABLE: TableOverwrite(entries)}
            )
        applied = store.tables.read(LEDGER_TABLE)
    return applied
