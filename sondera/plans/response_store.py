"""Maintain the clean and quarantine tables with incremental merges instead of full rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from sondera.operators.conform import add_missing_columns, union_by_name
from sondera.operators.merge import Merge, merge_versions
from sondera.runtime import cached
from sondera.schema import (
    CLEAN_TABLE,
    FULL_VERSION_COLUMNS,
    KEY,
    QUARANTINE_TABLE,
    QUARANTINE_REASON,
    SOURCE_PATH,
)
from sondera.sinks.keyed_table import Upsert
from sondera.sinks.table_set import NO_CHANGES, TableChanges, TableSet
from sondera.surveys.cleaning import (
    validate_latest_responses,
    select_clean_rows,
    layer,
    select_quarantine_rows,
)


def prepare_responses(raw: DataFrame) -> DataFrame:
    """Return the latest validated responses, with version columns comparable across loads."""
    return add_missing_columns(validate_latest_responses(raw), [SOURCE_PATH])


def _union_layers(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    clean, quarantine = (
        add_missing_columns(df, [SOURCE_PATH]) for df in (clean, quarantine)
    )
    common_columns = [KEY, "fecha", *FULL_VERSION_COLUMNS]
    layers = [
        clean.select(*common_columns, "satisfaccion"),
        quarantine.select(*common_columns, QUARANTINE_REASON),
    ]
    return union_by_name(layers).withColumn("layer", layer())


class ResponseStore:
    """Two tables in one folder that together hold the latest version of each response exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = TableSet(spark, folder)

    def clean(self) -> DataFrame:
        """Read the clean table."""
        return self.tables.read(CLEAN_TABLE)

    def quarantine(self) -> DataFrame:
        """Read the quarantine table."""
        return self.tables.read(QUARANTINE_TABLE)

    def responses(self) -> DataFrame:
        """Return each response's key, version, date, ``layer``, and score or quarantine reasons."""
        return _union_layers(self.clean(), self.quarantine())

    def rebuild(self, raw: DataFrame, extra_changes: TableChanges = NO_CHANGES) -> None:
        """Rebuild both tables from ``raw``, in one commit with ``extra_changes``."""
        with cached(prepare_responses(raw)) as validated:
            layers = {
                CLEAN_TABLE: Upsert(KEY, select_clean_rows(validated)),
                QUARANTINE_TABLE: Upsert(KEY, select_quarantine_rows(validated)),
            }
            self.tables.commit({**layers, **extra_changes})

    def merge(
        self,
        raw: DataFrame,
        extra_changes: TableChanges = NO_CHANGES,
        overrule: bool = False,
    ) -> Merge:
        """Upsert new and resent responses, moving them between the tables as needed.

        A row older than the stored version is ignored unless ``overrule`` is set.
        The merge is idempotent.
        """
        validated = prepare_responses(raw)
        stored = _union_layers(
            self.tables.read(CLEAN_TABLE, like=select_clean_rows(validated)),
            self.tables.read(QUARANTINE_TABLE, like=select_quarantine_rows(validated)),
        )
        merge = merge_versions(stored, validated, [KEY], FULL_VERSION_COLUMNS, overrule)
        accepted = merge.accepted
        self.exchange(
            merge.displaced,
            select_clean_rows(accepted),
            select_quarantine_rows(accepted),
            extra_changes,
        )
        return merge

    def add(self, raw: DataFrame, extra_changes: TableChanges = NO_CHANGES) -> None:
        """Merge ``raw``, or build the tables from it if this is the initial load."""
        if CLEAN_TABLE in self.tables:
            self.merge(raw, extra_changes)
        else:
            self.rebuild(raw, extra_changes)

    def exchange(
        self,
        removed: DataFrame,
        clean: DataFrame,
        quarantine: DataFrame,
        extra_changes: TableChanges = NO_CHANGES,
    ) -> None:
        """Delete the ``removed`` responses and insert the new rows in a single commit."""
        deltas = {
            CLEAN_TABLE: (removed.filter(isnull(QUARANTINE_REASON)), clean),
            QUARANTINE_TABLE: (
                removed.filter(isnotnull(QUARANTINE_REASON)),
                quarantine,
            ),
        }
        changes = {
            name: self.tables.upsert(name, KEY, *delta)
            for name, delta in deltas.items()
        }
        self.tables.commit({**changes, **extra_changes})
