"""List folders of arbitrary files as DataFrames with one row per file.

A *file table* has a relative ``file_path`` and either the file's location in ``file_uri`` or, for
an archive of small files, its content in ``file_bytes``. Every reader in this package accepts both.

Spark's built-in file sources skip empty files and names that start with an underscore. Both occur
in drop folders and documentation sites and must be included, so tasks list the folder instead.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sondera import filesystem
from sondera.functions.columns import or_zero
from sondera.operators.layout import ensure_parallelism
from sondera.runtime import materialize_table

Record = dict[str, Any]

BYTES_PER_TASK = 128 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST = 64 << 10

# Beyond this folder depth, a single task lists each subtree recursively.
_FAN_OUT_LEVELS = 2

_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size bigint, modified_at timestamp_ntz"
)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, buffering ``batch_size`` output rows at a time."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        )
        for chunk in batched(output_rows, batch_size):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def _list_entries(entry: Record, root: str, recursive: bool) -> Iterator[Record]:
    if not entry["is_folder"]:
        yield entry
        return
    prefix = entry["file_path"] and entry["file_path"] + "/"
    for name, info in filesystem.entries(f"{root}/{prefix}", recursive):
        yield {
            "file_path": prefix + name,
            "is_folder": not info.is_file,
            "size": info.size,
            "modified_at": info.mtime_ns and info.mtime_ns // 1000,
        }


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recursive snapshot of the files under ``folder``; empty if it does not exist.

    The top levels are listed one at a time, redistributing subfolders across all tasks, so that
    no single task has to list an entire branch of the tree.
    """
    root = filesystem.qualify_path(spark, folder)
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "true AS is_folder"
    )
    for level in range(_FAN_OUT_LEVELS + 1):
        if level:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
        list_children = partial(
            _list_entries, root=root, recursive=level == _FAN_OUT_LEVELS
        )
        entries_df = flat_map_rows(entries_df, list_children, _LISTING_SCHEMA, 10_000)
    # A checkpoint would keep the size estimate of the single seed row, so Spark would broadcast it.
    files_df = materialize_table(entries_df.where(~col("is_folder")).drop("is_folder"))
    return files_df.withColumn("file_uri", concat(lit(f"{root}/"), "file_path"))


def is_archive(files_df: DataFrame) -> bool:
    """Return whether a file table holds file contents rather than file locations."""
    return "file_bytes" in files_df.columns


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed when each row represents a read of ``size`` bytes.

    The rows themselves are tiny, so by default Spark would assign them all to one task.
    """
    total_bytes = df.agg(or_zero(F.sum(col("size") + _OPEN_COST))).first()[0]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(total_bytes / BYTES_PER_TASK))


def repartition_by_size(
    files_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a file table so that each task reads roughly the same amount of data.

    If ``files_df`` is expensive to compute, pass a plain listing as ``like`` to supply the sizes.
    """
    if is_archive(files_df):
        return ensure_parallelism(files_df)
    return files_df.repartition(
        estimate_task_count(files_df if like is None else like), "file_path"
    )


def open_content(file: Record) -> BinaryIO:
    """Open the content of a file table row as a binary stream."""
    if "file_bytes" in file:
        return io.BytesIO(file["file_bytes"])
    return filesystem.open_file(file["file_uri"])
