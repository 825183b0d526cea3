"""Ingest CSV drops into the raw table as they arrive, exactly once per file.

Spark's file source discovers the drops and limits the number of files per micro-batch. It skips
empty files and paths with a component that starts with an underscore or a dot. A separate directory
scan picks those up at stream startup and periodically during later micro-batches.
"""

import re
import time
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    regexp_replace,
    substr,
)
from pyspark.sql.streaming import StreamingQuery

from sondera import filesystem
from sondera.plans.ingest import DROP_MANIFEST
from sondera.runtime import materialize_table, temporary_tables
from sondera.schema import KEY, RAW_TABLE, SOURCE_PATH
from sondera.sinks.tables import replace_parquet
from sondera.sources import csv_drops
from sondera.sources.folders import list_files
from sondera.sources.records import collect_extra_headers, build_raw_layer
from sondera.sources.tables import read_table
from sondera.streaming.control import open_stream, get_checkpoint_location, start
from sondera.surveys.cleaning import cast_for_export

# Partition column: micro-batch IDs count up from 0, and skipped-file batch IDs count down from -1.
ARRIVAL = "_arrival"

FILES_PER_BATCH = 10_000
SECONDS_BETWEEN_SWEEPS = 60

_FILE_SYSTEM = r"\A[^:/]+:(?://[^/]*)?"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"
_WHOLE_BACKLOG = 2**31 - 1


def _is_skipped_by_stream() -> Column:
    return (col("size") == 0) | col("file_path").rlike(r"(?:\A|/)[._]")


def _stream_drop_files(
    spark: SparkSession, root: str, files_per_batch: int
) -> DataFrame:
    """Stream metadata for the drops under ``root``, regardless of age, without opening the files.

    A single cached listing covers the whole backlog. By default, Spark would relist the folder every
    other micro-batch and launch one task per selected file to fetch its status and block locations.
    """

    def read_stream(session: SparkSession) -> DataFrame:
        return session.readStream.load(
            root,
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{csv_drops.EXTENSION}",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="100000d",
            maxCachedFiles=_WHOLE_BACKLOG,
            discardCachedInputRatio=0,
        )

    parallelism = spark.sparkContext.defaultParallelism
    files_df = open_stream(
        spark, read_stream, {_LISTING_TASKS: str(parallelism), _IGNORE_LOCALITY: "true"}
    )
    prefix_length = len(re.sub(_FILE_SYSTEM, "", root)) + 1
    relative_path = substr(
        regexp_replace("path", _FILE_SYSTEM, ""), lit(prefix_length + 1)
    )
    metadata_df = files_df.select(relative_path, "path", "length").toDF(
        "file_path", "file_uri", "size"
    )
    return metadata_df.filter(~_is_skipped_by_stream()).coalesce(parallelism)


def _manifest_path(folder: str) -> str:
    return f"{folder}/{DROP_MANIFEST}.parquet"


def _load_arrival(files_df: DataFrame, arrival_id: int, folder: str) -> None:
    """Write a batch of files to its own partitions, overwriting them so that replays are idempotent."""
    manifest_df = csv_drops.validate_drops(files_df)
    extra_headers = collect_extra_headers(csv_drops.accepted(manifest_df))
    raw_df = build_raw_layer(
        csv_drops.read_drop_records(files_df, manifest_df),
        datetime.now(UTC),
        extra_headers,
    )
    replace_parquet(raw_df, f"{folder}/{RAW_TABLE}.parquet/{ARRIVAL}={arrival_id}")
    # Write the manifest last, as a single file, so it only lists drops whose raw rows are fully written.
    status_df = manifest_df.select(*csv_drops.VERDICT).coalesce(1)
    replace_parquet(status_df, f"{_manifest_path(folder)}/{ARRIVAL}={arrival_id}")


@temporary_tables()
def _load_skipped_files(
    spark: SparkSession, root: str, folder: str, files_per_batch: int
) -> None:
    """Load the drops that Spark's file source skips and that are not yet in the manifest."""
    skipped_df = csv_drops.filter_drops(list_files(spark, root)).filter(
        _is_skipped_by_stream()
    )
    while True:
        pending_df, min_arrival_id = skipped_df, 0
        if filesystem.exists(_manifest_path(folder)):
            manifest_df = spark.read.schema(f"file_path string, {ARRIVAL} int").parquet(
                _manifest_path(folder)
            )
            # Use a sort-merge join: the manifest lists every drop and is too large to broadcast on each scan.
            pending_df = skipped_df.join(
                manifest_df.hint("merge"), "file_path", "left_anti"
            )
            min_arrival_id = min(manifest_df.agg(F.min(ARRIVAL)).first()[0] or 0, 0)
            if pending_df.isEmpty():
                return
        _load_arrival(
            materialize_table(pending_df.limit(files_per_batch)),
            min_arrival_id - 1,
            folder,
        )


def ingest_arriving_drops(
    spark: SparkSession,
    drop_folder: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    backlog_only: bool = False,
) -> StreamingQuery:
    """Append valid drops to the raw table under ``folder`` and record every drop in a manifest.

    Files are validated independently, so two files with the same stem are both loaded. Senders must
    move complete files into the drop folder rather than write them in place. The trigger interval
    defaults to one second. With ``backlog_only``, the stream loads the existing drops and then stops.
    """
    root, folder = filesystem.qualify_path(spark, drop_folder), filesystem.qualify_path(
        spark, folder
    )
    files_df = _stream_drop_files(spark, root, files_per_batch)
    _load_skipped_files(spark, root, folder, files_per_batch)
    last_scan_time = time.monotonic()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_scan_time
        _load_arrival(materialize_table(batch_df), batch_id, folder)
        if time.monotonic() - last_scan_time >= SECONDS_BETWEEN_SWEEPS:
            _load_skipped_files(batch_df.sparkSession, root, folder, files_per_batch)
            last_scan_time = time.monotonic()

    return start(
        files_df,
        process_batch,
        get_checkpoint_location(folder, "drops"),
        every or "1 second",
        backlog_only,
    )


def read_streamed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table written by the stream, including the extra columns from all source files."""
    return read_table(spark, folder, RAW_TABLE)


def get_ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and raw table counts for every drop in the manifest."""
    file_stats_df = (
        cast_for_export(read_streamed_raw(spark, folder))
        .groupBy(col(SOURCE_PATH).alias("file_path"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(KEY).alias("n_keys"),
            count_if(isnull("fecha")).alias("n_no_date"),
            count_if(isnull("satisfaccion")).alias("n_no_score"),
        )
    )
    manifest_df = spark.read.parquet(_manifest_path(folder)).select(
        "file_path", "status"
    )
    return manifest_df.join(file_stats_df, "file_path", "left").fillna(0)
