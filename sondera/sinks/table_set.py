"""Atomic commits across Parquet tables, with crash recovery.

Parquet has no transactions, so changes are staged first and committed by a write to a small journal.
Keyed tables need no further step, since an ``Upsert`` only appends a part. A ``TableOverwrite`` of an
unkeyed table is then published by overwriting its partitions. Publishing is idempotent, so the next
job to open the folder completes an interrupted commit. Only one job may use a folder at a time.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sondera import filesystem
from sondera.operators.conform import union_by_name
from sondera.operators.skew import null_safe_join
from sondera.runtime import run_concurrently
from sondera.sinks.keyed_table import KeyedTable, Upsert

_OVERWRITE_MODE_OPTION = "partitionOverwriteMode"


class TableOverwrite(NamedTuple):
    """New ``rows`` that overwrite a whole table, or only its ``partitions`` if given.

    Partition values must be short strings that need no escaping in a directory name.
    """

    rows: DataFrame
    partition_by: str | None = None
    partitions: Sequence[str] | None = None

    def is_void(self) -> bool:
        """Return whether the overwrite is a no-op."""
        return self.partitions == []


TableChanges = Mapping[str, TableOverwrite | Upsert]
NO_CHANGES: TableChanges = MappingProxyType({})


def get_partition_values(df: DataFrame, partition_by: str) -> list[str]:
    """Collect the sorted distinct partition values of ``df``, at most one per table partition."""
    return sorted(row[0] for row in df.select(partition_by).distinct().collect())


class TableSet:
    """The tables under one folder, which share a commit journal."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self._journal = f"{self.folder}/_journal.json"
        self._schemas: dict[str, dict] = {}
        self._keyed: dict[str, KeyedTable] = {}
        if filesystem.exists(self._journal):
            journal = json.loads(filesystem.read_text(self._journal))
            self._schemas = journal["schemas"]
            self._keyed = {
                name: KeyedTable(*t) for name, t in journal.get("keyed", {}).items()
            }
            self._finish(journal["pending"])

    def __contains__(self, name: str) -> bool:
        return name in self._schemas

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """A table's rows; if it does not exist yet, none, with the columns of ``like``."""
        if name in self._keyed:
            return self._keyed[name].read(
                self.spark, self._location(name), self._schema(name)
            )
        if name in self:
            return self._scan(name, self._location(name))
        if like is None:
            raise FileNotFoundError(f"There is no table {name} under {self.folder}")
        return like.limit(0)

    def upsert(
        self, name: str, key: str, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> Upsert:
        """Build an upsert that deletes the keys in ``deletes_df`` and inserts ``inserts_df``.

        A table that is missing or not yet keyed gets a one-time full write.
        """
        if name in self._keyed:
            return Upsert(key, inserts_df, deletes_df)
        retained_df = null_safe_join(
            self.read(name, inserts_df), deletes_df.select(key), [key], "left_anti"
        )
        return Upsert(key, union_by_name([retained_df, inserts_df]))

    def rewrite(
        self,
        name: str,
        key: Sequence[str],
        partition_by: str,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
    ) -> TableOverwrite:
        """Like :meth:`upsert`, but build an overwrite of an unkeyed table's affected partitions."""
        if name not in self:
            return TableOverwrite(inserts_df, partition_by)
        changed_df = deletes_df.select(partition_by).union(
            inserts_df.select(partition_by)
        )
        affected_partitions = get_partition_values(changed_df, partition_by)
        existing_df = self.read(name).filter(
            col(partition_by).isin(affected_partitions)
        )
        retained_df = null_safe_join(
            existing_df, deletes_df.select(*key), key, "left_anti"
        )
        return TableOverwrite(
            union_by_name([retained_df, inserts_df]), partition_by, affected_partitions
        )

    def commit(self, changes: TableChanges) -> None:
        """Commit changes to several tables atomically: after a crash, all or none take effect."""
        changes = {
            name: c
            for name, c in changes.items()
            if name not in self or not c.is_void()
        }
        if not changes:
            return
        pending = {
            name: {"partition_by": change.partition_by, "partitions": change.partitions}
            for name, change in changes.items()
            if name in self and isinstance(change, TableOverwrite)
        }
        keyed_tables = run_concurrently(
            self.spark, *(partial(self._prepare, *c) for c in changes.items())
        )
        self._keyed |= {
            name: table for name, table in zip(changes, keyed_tables) if table
        }
        self._schemas |= {
            name: self._schema_after(name, c) for name, c in changes.items()
        }
        self._record(pending)
        self._finish(pending)

    def _schema(self, name: str) -> StructType | None:
        return StructType.fromJson(self._schemas[name]) if name in self else None

    def _schema_after(self, name: str, change: TableOverwrite | Upsert) -> dict:
        """Return the new schema, merged for incremental upserts, which may add or omit columns."""
        merge_schema = isinstance(change, Upsert) and change.removed is not None
        fields = {}
        for field in (
            *(self._schema(name) if merge_schema else ()),
            *change.rows.schema,
        ):
            fields.setdefault(field.name.lower(), field)
        return StructType(list(fields.values())).jsonValue()

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _staging(self, name: str) -> str:
        return f"{self.folder}/_staged/{name}"

    def _scan(self, name: str, location: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(location)

    def _record(self, pending: Mapping[str, dict]) -> None:
        journal = {"schemas": self._schemas, "keyed": self._keyed, "pending": pending}
        filesystem.write_text(self._journal, json.dumps(journal))

    def _prepare(self, name: str, change: TableOverwrite | Upsert) -> KeyedTable | None:
        """Stage a change. New tables are written in place, as they are invisible until committed."""
        if isinstance(change, Upsert):
            table = self._keyed.get(name, KeyedTable(change.key))
            return table.updated(self._location(name), self._schema(name), change)
        df, partition_by, _ = change
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        rebalanced_df = df.hint("rebalance", partition_by) if partition_by else df
        location = self._staging(name) if name in self else self._location(name)
        rebalanced_df.write.option(_OVERWRITE_MODE_OPTION, "static").parquet(
            location, "overwrite", partition_by
        )

    def _finish(self, pending: Mapping[str, dict]) -> None:
        if pending:
            publish_args = (
                (name, spec["partition_by"], spec["partitions"])
                for name, spec in pending.items()
            )
            run_concurrently(
                self.spark, *(partial(self._publish, *args) for args in publish_args)
            )
            self._record({})

    def _publish(
        self, name: str, partition_by: str | None, partitions: list[str] | None
    ) -> None:
        staging_path = self._staging(name)
        table_path = self._location(name)
        staged_df = self._scan(name, staging_path)
        overwrite_mode = "static" if partitions is None else "dynamic"
        staged_df.write.option(_OVERWRITE_MODE_OPTION, overwrite_mode).parquet(
            table_path, "overwrite", partition_by
        )
        if partitions:
            # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
            staged_entries = dict(filesystem.entries(staging_path, recursive=False))
            for empty_partition in {
                f"{partition_by}={value}" for value in partitions
            } - staged_entries.keys():
                empty_df = staged_df.drop(partition_by).limit(0)
                empty_df.write.parquet(f"{table_path}/{empty_partition}", "overwrite")
