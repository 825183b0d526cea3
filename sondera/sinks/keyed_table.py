"""A merge-on-read table with one row per key and write cost proportional to the change size.

Each update appends a *part* containing new rows and tombstones for deleted or replaced keys. Reads
apply the tombstones with a single anti-join. A part is compacted with all later parts once their
combined size exceeds its own, so both the part count and the rewrites per row stay logarithmic.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sondera import filesystem
from sondera.operators.conform import union_by_name
from sondera.runtime import run_concurrently

_UPDATE = "_update"
_TOMBSTONE_SCHEMA = "_removed_key string, _removed_in bigint"


class Upsert(NamedTuple):
    """A change that deletes the keys in ``removed`` and inserts ``rows``.

    If ``removed`` is None, ``rows`` overwrites the entire table.
    """

    key: str
    rows: DataFrame
    removed: DataFrame | None = None

    def is_void(self) -> bool:
        """Return whether this upsert is a no-op."""
        return (
            self.removed is not None and self.rows.isEmpty() and self.removed.isEmpty()
        )


class KeyedTable(NamedTuple):
    """A table snapshot whose ``parts`` are (subdirectory ID, size in bytes) pairs, oldest first.

    The first part has no tombstones. Unreferenced subdirectories are reused by later writes.
    """

    key: str
    n_updates: int = 0
    parts: Sequence[Sequence[int]] = ()

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        """Read the current rows, with tombstones applied."""
        df, tombstones_df = self._scan(spark, location, schema, 0)
        return (self._living(df, tombstones_df) if self.parts[1:] else df).drop(_UPDATE)

    def updated(
        self, location: str, schema: StructType | None, upsert: Upsert
    ) -> "KeyedTable":
        """Write ``upsert`` as a part and return the new snapshot. This snapshot stays readable."""
        spark = upsert.rows.sparkSession
        update_id = lit(self.n_updates).cast("bigint")
        df = upsert.rows.withColumn(_UPDATE, update_id)
        start_index = 0
        outputs = {"rows": df}
        if upsert.removed is not None:
            sizes = [size for _, size in self.parts]
            start_index = next(
                (i for i, n in enumerate(sizes) if n < sum(sizes[i + 1 :])), len(sizes)
            )
            tombstones_df = upsert.removed.select(self.key, update_id).toDF(
                "_removed_key", "_removed_in"
            )
            if self.parts[start_index:]:
                existing_df, existing_tombstones_df = self._scan(
                    spark, location, schema, start_index
                )
                tombstones_df = existing_tombstones_df.union(tombstones_df)
                df = self._living(union_by_name([existing_df, df]), tombstones_df)
                latest_removal = F.max("_removed_in").alias("_removed_in")
                tombstones_df = tombstones_df.groupBy("_removed_key").agg(
                    latest_removal
                )
            outputs = {"rows": df.hint("rebalance")} | (
                {"removed": tombstones_df} if start_index else {}
            )

        new_part_id = next(
            part_id for part_id in count() if part_id not in dict(self.parts)
        )
        folder = f"{location}/{new_part_id}"
        run_concurrently(
            spark, *(partial(self._write, folder, *item) for item in outputs.items())
        )
        size = sum(
            info.size or 0 for _, info in filesystem.entries(folder, recursive=True)
        )
        return KeyedTable(
            self.key,
            self.n_updates + 1,
            [*self.parts[:start_index], (new_part_id, size)],
        )

    def _write(self, folder: str, name: str, df: DataFrame) -> None:
        """Write Parquet with Bloom filters on the key so that point lookups can skip row groups."""
        bloom_options = (
            f"parquet.bloom.filter.{suffix}"
            for suffix in (f"enabled#{self.key}", "adaptive.enabled")
        )
        df.write.options(**dict.fromkeys(bloom_options, True)).parquet(
            f"{folder}/{name}", "overwrite"
        )

    def _scan(
        self, spark: SparkSession, location: str, schema: StructType, start_index: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the rows and tombstones of all parts from ``start_index`` onward."""
        data_paths = [
            f"{location}/{part_id}/rows" for part_id, _ in self.parts[start_index:]
        ]
        tombstone_paths = [
            f"{location}/{part_id}/removed"
            for part_id, _ in self.parts[max(start_index, 1) :]
        ]
        return (
            spark.read.schema(StructType([*schema]).add(_UPDATE, "long")).parquet(
                *data_paths
            ),
            spark.read.schema(_TOMBSTONE_SCHEMA).parquet(*tombstone_paths),
        )

    def _living(self, df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
        keys_match = col(self.key).eqNullSafe(col("_removed_key"))
        return df.join(
            tombstones_df, keys_match & (col(_UPDATE) < col("_removed_in")), "left_anti"
        )
