"""Helpers for fault-tolerant intermediate results and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_COALESCE_CACHED_PARTITIONS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

# Cleanup callback for each table created by this process. Only these tables are ever deleted.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_temp_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="sondera-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating its lineage.

    Spark still estimates the result's size from the original plan, so use this only if the result
    is no larger than that plan's input.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` as Parquet to a new scratch directory.

    This enables column pruning downstream and gives Spark accurate size statistics for broadcast
    decisions. The directory is deleted by :func:`release`, on exit from :func:`temporary_tables`,
    or otherwise when the process ends.
    """
    spark = rows.sparkSession
    table_dir = new_scratch_dir(spark, "table")
    rows.write.parquet(table_dir)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.deleteOnExit(path)

    def cleanup() -> None:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    table = spark.read.schema(rows.schema).parquet(table_dir)
    _cleanup_callbacks[table] = cleanup
    if (scoped_tables := _temp_tables.get()) is not None:
        scoped_tables.append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing the given :func:`materialize_table` results.

    Call this only once no plan depends on them. Other DataFrames are ignored.
    """
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables materialized in this context and release them on exit.

    Yields a function that retains a table by moving it to the enclosing scope, if any.
    """
    outer_tables = _temp_tables.get()
    scoped_tables = []

    def retain(table: DataFrame) -> DataFrame:
        scoped_tables.remove(table)
        if outer_tables is not None:
            outer_tables.append(table)
        return table

    token = _temp_tables.set(scoped_tables)
    try:
        yield retain
    finally:
        _temp_tables.reset(token)
        release(*scoped_tables)


@contextmanager
def by_default(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist it on exit. Lost partitions are recomputed."""
    with by_default(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF, "true"):
        rows.persist()
    try:
        # Populate the cache first so that concurrent actions don't compute the same partitions.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
