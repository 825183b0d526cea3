"""Validate and read CSV drops, whose separator, column order and data quality vary by file.

Spark's CSV source applies one dialect to all files, maps columns by position and cannot reject an
entire file. Drops are therefore validated first from their quote, separator and line break offsets,
and only accepted files are parsed, once. Both passes split large files across multiple tasks.
"""

import csv
import io
import sys
import warnings
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched, product
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from sondera import filesystem
from sondera.functions.paths import file_stem
from sondera.operators.skew import with_group_aggregates
from sondera.runtime import materialize
from sondera.sources import csv_layout
from sondera.sources.folders import (
    Record,
    repartition_by_size,
    flat_map_rows,
    is_archive,
    list_files,
    open_content,
    estimate_task_count,
)
from sondera.sources.records import (
    BLOCK,
    BLOCKS_PER_BATCH,
    NULL_TOKENS,
    RECORDS_PER_BLOCK,
    bind_records,
    missing_columns,
)

EXTENSION = ".csv"

# Supported separators, in detection order.
SEPARATORS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
REPEATED_STEM = "repeated_stem"

# User-facing manifest columns. The remaining columns are used by the parsing pass.
VERDICT = ("file_path", "status", "separator", "n_rows", "missing", "problem")

CHUNK_BYTES = 8 << 20

_INSPECTION = (
    "file_path string, file_uri string, separator string, header array<string>, n_rows bigint, "
    "problem string, chunks array<struct<start: bigint, size: bigint, rows_before: bigint>>"
)
_OUTLINE = "file_path string, separator string, start bigint, is_quoted boolean, found array<bigint>"

_UNREADABLE = (UnicodeDecodeError, FileNotFoundError, PermissionError)
_HEAD_BYTES = 64 << 10


def _parse_records(text: str, separator: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=SEPARATORS[separator])
    )


def _summarize_file_range(part: Record, chunk_bytes: int) -> Iterator[Record]:
    """Summarize a byte range for both quote states and each separator in the file's first line."""
    span = range(part["start"], part["start"] + chunk_bytes)
    # Errors suppressed here recur, and are reported, when the summaries are merged.
    with suppress(*_UNREADABLE), open_content(part) as stream:
        header = (
            stream.read(_HEAD_BYTES).lstrip(b"\xef\xbb\xbf\r\n").partition(b"\n")[0]
        )
        candidates = (
            name for name, symbol in SEPARATORS.items() if symbol.encode() in header
        )
        for name, is_quoted in product(candidates, (False, True)):
            summary = csv_layout.outline(
                stream, span, part["size"], SEPARATORS[name], is_quoted
            )
            yield {
                **part,
                "separator": name,
                "is_quoted": is_quoted,
                "found": [*map(int, summary)],
            }


def summarize_ranges(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split the listed files into byte ranges and summarize the ranges in parallel."""
    start_offsets = sequence(lit(0), col("size") - 1, lit(chunk_bytes).cast("bigint"))
    ranges_df = files_df.select(
        "file_path", "file_uri", "size", explode(start_offsets).alias("start")
    )
    repartitioned_df = ranges_df.repartition(
        estimate_task_count(files_df), "file_path", "start"
    )
    return flat_map_rows(
        repartitioned_df,
        partial(_summarize_file_range, chunk_bytes=chunk_bytes),
        _OUTLINE,
        1000,
    )


def _with_range_summaries(files_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add range summaries as ``outlines`` for files larger than one chunk.

    Archives are skipped because each file's content is already in a single row.
    """
    if (
        is_archive(files_df)
        or (large_files_df := files_df.filter(col("size") > chunk_bytes)).isEmpty()
    ):
        return files_df
    summaries = collect_list(struct("separator", "start", "is_quoted", "found")).alias(
        "outlines"
    )
    summaries_df = (
        summarize_ranges(large_files_df, chunk_bytes)
        .groupBy("file_path")
        .agg(summaries)
    )
    return files_df.join(summaries_df, "file_path", "left")


def _inspect_file(
    file: Record, stream: BinaryIO, separator: str, chunk_bytes: int
) -> Record | None:
    """Return a file's header and layout, or ``None`` if ``separator`` does not split the header."""
    size = stream.seek(0, io.SEEK_END)
    precomputed = {
        (s["separator"], s["start"], s["is_quoted"]): s
        for s in file.get("outlines") or ()
    }

    def get_summary(span: range, is_quoted: bool) -> csv_layout.RangeSummary:
        if summary := precomputed.get((separator, span.start, is_quoted)):
            return csv_layout.RangeSummary(*summary["found"])
        return csv_layout.outline(stream, span, size, SEPARATORS[separator], is_quoted)

    spans = (range(start, start + chunk_bytes) for start in range(0, size, chunk_bytes))
    if layout := csv_layout.build_layout(spans, get_summary):
        stream.seek(0)
        header = next(
            _parse_records(
                stream.read(layout.header_end).decode("utf-8-sig"), separator
            )
        )
        return {"separator": separator, "header": header, **layout._asdict()}
    return None


def inspect_drop(file: Record, chunk_bytes: int = CHUNK_BYTES) -> list[Record]:
    """Return the file table row with its detected layout, or with an error in ``problem``."""
    error_message = "no separator splits the header"
    try:
        with open_content(file) as stream:
            for separator in SEPARATORS:
                try:
                    if layout := _inspect_file(file, stream, separator, chunk_bytes):
                        return [{**file, **layout}]
                except csv_layout.MalformedCsvError as error:
                    error_message = f"split at each {separator}, {error}"
    except _UNREADABLE as error:
        error_message = str(error)
    return [{**file, "problem": error_message}]


def read_chunk(chunk: Record) -> Iterator[Record]:
    """Parse one chunk of an accepted file and yield blocks of records."""
    with open_content(chunk) as stream:
        stream.seek(chunk["start"])
        records = _parse_records(
            stream.read(chunk["size"]).decode(), chunk["separator"]
        )
    for i, block in enumerate(batched(records, RECORDS_PER_BLOCK)):
        rows_before = chunk["rows_before"] + i * RECORDS_PER_BLOCK
        yield {**chunk, "rows_before": rows_before, "records": block}


def filter_drops(files_df: DataFrame) -> DataFrame:
    """Filter a file table to CSV files."""
    return files_df.filter(col("file_path").endswith(EXTENSION))


def find_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the CSV files in a drop folder. Warn rather than fail if it is missing."""
    if not filesystem.exists(filesystem.qualify_path(spark, folder)):
        warnings.warn(f"The drop folder does not exist: {folder}", stacklevel=2)
    return filter_drops(list_files(spark, folder))


def validate_drops(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Validate each CSV file and return a manifest. An invalid file does not affect the others."""
    drops_df = filter_drops(files_df)
    inspect_fn = partial(inspect_drop, chunk_bytes=chunk_bytes)
    summarized_df = repartition_by_size(
        _with_range_summaries(drops_df, chunk_bytes), like=drops_df
    )
    inspected_df = materialize(
        flat_map_rows(summarized_df, inspect_fn, _INSPECTION, 1000)
    )
    missing = nullif(array_join(missing_columns(col("header")), ","), lit(""))
    status = (
        when(isnull("separator"), UNREADABLE)
        .when(isnotnull("missing"), MISSING_COLUMNS)
        .otherwise(ACCEPTED)
    )
    return inspected_df.withColumn("missing", missing).withColumn("status", status)


def drop_manifest(files_df: DataFrame) -> DataFrame:
    """Build the manifest for one delivery, flagging duplicate file stems.

    The stem identifies the batch, so only the last valid file per stem, by path, is accepted.
    """
    is_accepted = col("status") == ACCEPTED
    aggregates = {"winner": F.max(when(is_accepted, col("file_path")))}
    validated_df = validate_drops(files_df).withColumn("stem", file_stem("file_path"))
    candidates_df = with_group_aggregates(validated_df, ["stem"], aggregates)
    is_duplicate = is_accepted & (col("file_path") != col("winner"))
    status = when(is_duplicate, REPEATED_STEM).otherwise(col("status"))
    return materialize(
        candidates_df.withColumn("status", status).drop("stem", "winner")
    )


def accepted(manifest_df: DataFrame) -> DataFrame:
    """Filter a manifest to the files accepted for loading."""
    return manifest_df.filter(col("status") == ACCEPTED)


def read_drop_records(
    files_df: DataFrame,
    manifest_df: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read accepted drops as untrimmed strings, mapping fields to columns by header name."""
    chunks_df = input_df = (
        accepted(manifest_df).select("*", inline("chunks")).drop("chunks")
    )
    if is_archive(files_df):
        chunk_content = col("file_bytes").substr(col("start") + 1, col("size"))
        joined_df = chunks_df.join(
            files_df.select("file_path", "file_bytes"), "file_path"
        )
        input_df = joined_df.withColumns({"file_bytes": chunk_content, "start": lit(0)})
    repartitioned_df = input_df.repartition(
        estimate_task_count(chunks_df), "file_path", "rows_before"
    )
    return bind_records(
        flat_map_rows(repartitioned_df, read_chunk, BLOCK, BLOCKS_PER_BATCH),
        null_tokens,
    )
