"""Start and stop streaming jobs.

Every job writes through ``foreachBatch``, which can replay the last micro-batch after a restart.
Each job therefore applies its batches idempotently to provide exactly-once semantics.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sondera.runtime import by_default, temporary_tables
from sondera.sinks.table_set import TableSet

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def open_stream(
    spark: SparkSession,
    read_stream: Callable[[SparkSession], DataFrame],
    default_conf: Mapping[str, str],
) -> DataFrame:
    """Open a stream with ``read_stream``, using ``default_conf`` for keys unset in the session.

    A source reads its session's config for as long as it runs, so it gets a cloned session.
    The stream is returned through a global temp view, so its query still belongs to ``spark``.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in default_conf.items():
        cloned_session.conf.set(key, spark.conf.get(key, value))
    view_name = f"stream_{uuid.uuid4().hex}"
    read_stream(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
    backlog_only: bool = False,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``apply_batch``.

    Batches run every ``trigger_interval`` (e.g. ``"1 minute"``), or back to back by default. With
    ``backlog_only``, the query processes the currently available data back to back and then stops.

    These jobs never drop late data, so their state is unbounded. It is stored in RocksDB rather
    than on the heap, unless the session configures its own state store provider. Temporary tables
    are deleted after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            apply_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if backlog_only
        else {"processingTime": trigger_interval or "0 seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
    )
    with by_default(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return writer.start()


def get_checkpoint_location(folder: str, job_name: str) -> str:
    """Return the checkpoint location for a job that writes to ``folder``."""
    return f"{folder}/_progress/{job_name}"


def start_foreach_batch(
    stream_df: DataFrame,
    update_tables: Callable[[DataFrame, TableSet], None],
    folder: str,
    job_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query in which ``update_tables`` applies each batch to the tables in ``folder``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_tables(batch_df, TableSet(batch_df.sparkSession, folder))

    return start(
        stream_df,
        process_batch,
        get_checkpoint_location(folder, job_name),
        trigger_interval,
    )


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query. Query failures propagate to the caller."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
