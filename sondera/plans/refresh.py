"""The full refresh job and its stages, which rebuild every survey output from scratch.

Each output is fully overwritten and depends only on the inputs and the run time, so the job is
idempotent and safe to rerun after an interruption.
"""

import json
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sondera import filesystem
from sondera.functions.dates import format_load_timestamp
from sondera.operators.conform import union_by_name
from sondera.plans.ingest import convert_drops, load_workbooks
from sondera.runtime import cached, run_concurrently, materialize
from sondera.schema import (
    CLEAN_TABLE,
    HISTORY_TABLE,
    QUARANTINE_TABLE,
    QUARANTINE_REASON,
    ROW_ORDINAL,
    SOURCE_PATH,
)
from sondera.sinks.reports import write_markdown_report, write_quality_workbook
from sondera.sinks.tables import Warehouse
from sondera.sources.folders import list_files
from sondera.sources.workbooks import filter_workbooks
from sondera.surveys.cleaning import (
    validate_latest_responses,
    select_clean_rows,
    select_quarantine_rows,
)
from sondera.surveys.history import build_version_history
from sondera.surveys.indicators import (
    compute_quality_metrics,
    aggregate_report_cells,
    compute_report_metrics,
)

# Status file that records whether all outputs come from the same completed run.
RUN_STATUS = "run.json"


class Layers(NamedTuple):
    """The stored clean and quarantine tables."""

    clean: DataFrame
    quarantine: DataFrame


def publish_layers(raw: DataFrame, output: Warehouse) -> Layers:
    """Overwrite the clean and quarantine tables and their Parquet output, using a single shuffle."""
    with cached(validate_latest_responses(raw)) as validated:
        layers = {
            CLEAN_TABLE: select_clean_rows(validated).drop(ROW_ORDINAL, SOURCE_PATH),
            QUARANTINE_TABLE: select_quarantine_rows(validated),
        }
        writes = (partial(output.replace, name, df) for name, df in layers.items())
        return Layers(*run_concurrently(output.spark, *writes))


def publish_history(raw: DataFrame, output: Warehouse) -> DataFrame:
    """Overwrite the response version history table, which is the input to layer audits."""
    return output.replace(HISTORY_TABLE, build_version_history(raw))


def publish_report(responses: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Markdown report and return its metrics.

    See ``aggregate_report_cells`` for the expected input.
    """
    metrics = compute_report_metrics(materialize(aggregate_report_cells(responses)))
    write_markdown_report(metrics, folder)
    return metrics


def publish_quality(responses: DataFrame, folder: str) -> DataFrame:
    """Overwrite the quality workbook and return its rows.

    See ``compute_quality_metrics`` for the expected input.
    """
    metrics = materialize(compute_quality_metrics(responses))
    write_quality_workbook(metrics, folder)
    return metrics


def _workbooks_to_load(
    drop_folder: str, workbook_folder: str, output: Warehouse
) -> DataFrame:
    """Convert the drops and return their workbooks, plus any supplied ones they do not supersede.

    The supplied folder is never written to, and stale workbooks from earlier runs are not read.
    """
    spark = output.spark
    conversion, supplied_files = run_concurrently(
        spark,
        lambda: convert_drops(drop_folder, output),
        lambda: list_files(spark, workbook_folder),
    )
    supplied_only = filter_workbooks(supplied_files).join(
        conversion.workbooks, "file_path", "left_anti"
    )
    return materialize(union_by_name([conversion.workbooks, supplied_only]))


def run_full_refresh(
    spark: SparkSession,
    drop_folder: str,
    workbook_folder: str,
    output_folder: str,
    run_time: datetime,
    database: str | None = None,
) -> Layers:
    """Convert drops to workbooks, then rebuild raw, clean, quarantine, Parquet and both reports.

    Invalid files are listed in the manifest tables and skipped. Fails if there are no workbooks.
    """
    output = Warehouse(spark, output_folder, database)

    def write_status(status: str) -> None:
        entry = {"run_time": format_load_timestamp(run_time), "status": status}
        filesystem.write_text(output.location(RUN_STATUS), json.dumps(entry))

    write_status("running")
    files = _workbooks_to_load(drop_folder, workbook_folder, output)
    if files.isEmpty():
        raise FileNotFoundError(
            f"Nothing to load in {workbook_folder} or {drop_folder}"
        )
    layers = publish_layers(load_workbooks(files, output, run_time), output)
    responses = union_by_name(
        [layers.clean, layers.quarantine.select(QUARANTINE_REASON)]
    )
    run_concurrently(
        spark,
        lambda: publish_report(responses, output.folder),
        lambda: publish_quality(responses, output.folder),
    )
    write_status("complete")
    return layers
