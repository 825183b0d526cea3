"""Jobs that ingest, convert and export survey rows between files and the raw layer."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, url_encode, when

from sondera.functions.paths import file_stem
from sondera.operators.layout import ensure_parallelism
from sondera.runtime import (
    run_concurrently,
    materialize,
    materialize_table,
    temporary_tables,
)
from sondera.schema import (
    BATCH_ID,
    CANONICAL_COLUMNS,
    RAW_TABLE,
    ROW_ORDINAL,
    get_version_columns,
)
from sondera.sinks.survey_workbooks import (
    ROWS_PER_SHEET,
    assign_workbooks,
    write_survey_workbooks,
)
from sondera.sinks.tables import Warehouse
from sondera.sinks.xlsx import WORKBOOK
from sondera.sources import csv_drops, workbooks
from sondera.sources.records import collect_extra_headers, build_raw_layer
from sondera.surveys.cleaning import cast_for_export

DROP_MANIFEST = "drop_manifest"
WORKBOOK_MANIFEST = "workbook_manifest"
CONVERTED_FOLDER = "xlsx"

_log = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """The validation status of every drop, and a file table of the workbooks written."""

    manifest: DataFrame
    workbooks: DataFrame


def _write_drop_manifest(manifest: DataFrame, output: Warehouse) -> DataFrame:
    stored = output.replace(DROP_MANIFEST, manifest)
    if n_rejected := stored.filter(col("status") != csv_drops.ACCEPTED).count():
        _log.warning(
            "%d drops were rejected; see %s.%s",
            n_rejected,
            output.database,
            DROP_MANIFEST,
        )
    return stored


def _write_workbook_manifest(manifest: DataFrame, output: Warehouse) -> None:
    stored = output.replace(WORKBOOK_MANIFEST, manifest)
    if n_corrupt := stored.filter(~col("readable")).count():
        _log.warning(
            "%d damaged workbooks; see %s.%s",
            n_corrupt,
            output.database,
            WORKBOOK_MANIFEST,
        )


@temporary_tables()
def ingest_drops(drop_folder: str, output: Warehouse, run_time: datetime) -> DataFrame:
    """Overwrite the raw table with the CSV drops and record each file's status in the manifest."""
    files = csv_drops.find_drops(output.spark, drop_folder)
    manifest = csv_drops.drop_manifest(files)

    def write_raw() -> DataFrame:
        extra_headers = collect_extra_headers(csv_drops.accepted(manifest))
        records = csv_drops.read_drop_records(files, manifest)
        return output.replace(
            RAW_TABLE, build_raw_layer(records, run_time, extra_headers)
        )

    file_statuses = manifest.select(*csv_drops.VERDICT)
    raw, _ = run_concurrently(
        output.spark, write_raw, lambda: _write_drop_manifest(file_statuses, output)
    )
    return raw


@temporary_tables()
def load_workbooks(
    files: DataFrame, output: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the raw table with rows from the workbooks in ``files``, reporting corrupt files."""
    blocks = materialize_table(workbooks.read_workbook_blocks(files))
    manifest = workbooks.workbook_manifest(blocks)

    def write_raw() -> DataFrame:
        records = workbooks.parse_workbook_records(blocks)
        return output.replace(
            RAW_TABLE,
            build_raw_layer(records, run_time, collect_extra_headers(manifest)),
        )

    raw, _ = run_concurrently(
        output.spark, write_raw, lambda: _write_workbook_manifest(manifest, output)
    )
    return raw


def ingest_workbooks(
    workbook_folder: str, output: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the raw table with rows from a folder's workbooks. At least one must exist."""
    return load_workbooks(
        workbooks.find_workbooks(output.spark, workbook_folder), output, run_time
    )


@temporary_tables()
def convert_drops(drop_folder: str, output: Warehouse) -> ConversionResult:
    """Convert each accepted CSV drop to ``<stem>.xlsx`` under the output's ``xlsx`` folder."""
    files = csv_drops.find_drops(output.spark, drop_folder)
    manifest = csv_drops.drop_manifest(files)
    workbook_name = concat(file_stem("file_path"), lit(workbooks.EXTENSION))

    def convert() -> DataFrame:
        typed = cast_for_export(
            csv_drops.read_drop_records(files, manifest), keep=["file_path"]
        )
        rows = assign_workbooks(typed, workbook_name, [ROW_ORDINAL])
        return write_survey_workbooks(
            rows, CANONICAL_COLUMNS, [ROW_ORDINAL], output.location(CONVERTED_FOLDER)
        )

    target_workbook = when(col("status") == csv_drops.ACCEPTED, workbook_name).alias(
        "workbook"
    )
    file_statuses = manifest.select(*csv_drops.VERDICT, target_workbook)
    return ConversionResult(
        *run_concurrently(
            output.spark, lambda: _write_drop_manifest(file_statuses, output), convert
        )
    )


@temporary_tables()
def export_batches(
    raw: DataFrame, folder: str, rows_per_sheet: int = ROWS_PER_SHEET
) -> DataFrame:
    """Cast and export every raw row to its batch's workbook, and return per-batch statistics."""
    typed = cast_for_export(ensure_parallelism(raw))
    sort_columns = get_version_columns(raw.columns)
    columns = [name for name in typed.columns if not name.startswith("_")]
    workbook_name = concat(url_encode(BATCH_ID), lit(workbooks.EXTENSION))
    rows = assign_workbooks(typed, workbook_name, sort_columns, rows_per_sheet)
    written_files = write_survey_workbooks(rows, columns, sort_columns, folder)
    workbook_stats = rows.groupBy(BATCH_ID, col(WORKBOOK).alias("file_path")).agg(
        count("fecha").alias("n_dates"),
        count("satisfaccion").alias("n_scores"),
        count("comentario").alias("n_comments"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.sum("satisfaccion").alias("score_sum"),
    )
    return materialize(
        workbook_stats.join(written_files, "file_path")
        .groupBy(BATCH_ID)
        .agg(
            count("*").alias("n_workbooks"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_dates", "n_scores", "n_comments")
            ),
            F.min("first_fecha").alias("first_fecha"),
            F.max("last_fecha").alias("last_fecha"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
