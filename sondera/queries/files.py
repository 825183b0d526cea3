"""Queries for CSV drops and workbooks. Input tables hold the binary content of one file per row."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.ingest import export_batches
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.schema import ROW_ORDINAL, SOURCE_FILE, SURVEY_COLUMNS
from sondera.sources import csv_drops, workbooks
from sondera.sources.records import build_raw_layer
from sondera.sources.tables import read_table
from sondera.surveys.cleaning import cast_for_export


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, reporting whether each CSV drop would load and what its sender must fix.

    One row per CSV file. Nothing is ingested or written.
    """
    files = read_table(spark, data_dir, "csv_drops")
    return csv_drops.drop_manifest(files).select(*csv_drops.VERDICT)


def csv_drop_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted CSV drops into rows with trimmed text, day-first dates and numeric scores.

    One row per record, as it would appear in a converted workbook. Values that fail to cast become
    null; no rows are dropped.
    """
    files = read_table(spark, data_dir, "csv_drops")
    records = csv_drops.read_drop_records(files, csv_drops.drop_manifest(files))
    typed = cast_for_export(build_raw_layer(records, inputs.run_time(spark)))
    return typed.select(SOURCE_FILE, ROW_ORDINAL, *SURVEY_COLUMNS)


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each input workbook's header with the canonical columns.

    One row per workbook. Ingestion tolerates missing, extra and reordered columns, so they are only
    reported here.
    """
    files = read_table(spark, data_dir, "xlsx_batches")
    return workbooks.audit_headers(workbooks.read_workbook_blocks(files))


def batch_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw layer as one typed workbook per batch and return an export summary.

    One row per batch, with control totals that the recipient can use to verify the files.
    """
    return export_batches(inputs.raw(spark, data_dir), new_scratch_dir(spark, "export"))


BATCH_WORKBOOK_EXPORT_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT _batch_id, ceil(count(*) / 1048575)::BIGINT AS n_workbooks, count(*) AS n_rows,
    count(moment) AS n_dates, count(score) AS n_scores, count(nullif(comentario, '')) AS n_comments,
    min(moment) AS first_fecha, max(moment) AS last_fecha, sum(score) AS score_sum
FROM (SELECT *, {sql.number("replace(replace(satisfaccion, ',', '.'), ' ', '')")} AS score
    FROM validated)
GROUP BY _batch_id
"""
