"""Decode survey workbooks in parallel. XLSX limits sheet size, so a sheet fits in one task."""

import json
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    col,
    isnull,
    lit,
    lower,
    transform,
)

from sondera.functions.paths import file_name
from sondera.functions.text import is_blank, trim
from sondera.schema import CANONICAL_COLUMNS
from sondera.sources import sheet_cells
from sondera.sources.folders import (
    Record,
    repartition_by_size,
    flat_map_rows,
    list_files,
    open_content,
)
from sondera.sources.records import (
    BLOCK,
    BLOCKS_PER_BATCH,
    NULL_TOKENS,
    RECORDS_PER_BLOCK,
    bind_records,
    missing_columns,
)

EXTENSION = ".xlsx"

# Spreadsheet applications create a lock file with this prefix next to each open workbook.
_LOCK_PREFIX = "~$"


def _read_sheet(content: bytes) -> tuple[list[str | None], list[str], int]:
    """Return a sheet's header (padded to the widest row), record blocks and row count.

    Corruption may only surface in the last row, so blocks are buffered until the sheet is fully
    read. They are serialized as JSON, which uses far less memory than Python lists and strings.
    """
    rows = sheet_cells.read_first_sheet(content)
    header, blocks, n_rows = next(rows, []), [], 0
    for block in batched(rows, RECORDS_PER_BLOCK):
        header += [""] * (max(map(len, block)) - len(header))
        blocks.append(json.dumps(block))
        n_rows += len(block)
    return header, blocks or ["[]"], n_rows


def _decode_workbook(file: Record) -> Iterator[Record]:
    """Yield a workbook's blocks. The first block is always emitted and carries the read status.

    Storage errors other than a missing file or denied permission fail the task so it is retried.
    """
    try:
        with open_content(file) as stream:
            header, blocks, n_rows = _read_sheet(stream.read())
    except (
        sheet_cells.CorruptWorkbookError,
        FileNotFoundError,
        PermissionError,
    ) as error:
        yield {"file_path": file["file_path"], "rows_before": 0, "problem": str(error)}
        return
    for block_index, block in enumerate(blocks):
        yield {
            "file_path": file["file_path"],
            "header": header,
            "rows_before": block_index * RECORDS_PER_BLOCK,
            "records": json.loads(block),
            "n_rows": n_rows,
        }


def filter_workbooks(files_df: DataFrame) -> DataFrame:
    """Filter a file table to XLSX workbooks, excluding lock files."""
    name = file_name("file_path")
    return files_df.filter(name.endswith(EXTENSION) & ~name.startswith(_LOCK_PREFIX))


def find_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the workbooks in a folder. Raise if it is missing or contains none."""
    files_df = filter_workbooks(list_files(spark, folder))
    if files_df.isEmpty():
        raise FileNotFoundError(f"There is no workbook under {folder}")
    return files_df


def read_workbook_blocks(files_df: DataFrame) -> DataFrame:
    """Decode the first sheet of each workbook. Materialize the result to use it more than once."""
    schema = f"{BLOCK}, n_rows bigint, problem string"
    return flat_map_rows(
        repartition_by_size(filter_workbooks(files_df)),
        _decode_workbook,
        schema,
        BLOCKS_PER_BATCH,
    )


def _normalize_header(header: Column) -> Column:
    return lower(trim(header))


def workbook_manifest(blocks_df: DataFrame) -> DataFrame:
    """Return one row per workbook with its column names and row count, or its read error."""
    return blocks_df.filter(col("rows_before") == 0).select(
        "file_path",
        isnull("problem").alias("readable"),
        transform("header", _normalize_header).alias("header"),
        "n_rows",
        "problem",
    )


def parse_workbook_records(
    blocks_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return sheet rows as strings, mapping cells to columns by trimmed, lowercased header."""
    return bind_records(
        blocks_df.withColumn("header", transform("header", _normalize_header)),
        null_tokens,
    )


def audit_headers(blocks_df: DataFrame) -> DataFrame:
    """Report how each workbook's header differs from the canonical columns."""
    canonical = lit(list(CANONICAL_COLUMNS))
    headers = F.filter("header", lambda cell: ~is_blank(cell))
    names = transform(headers, _normalize_header)
    extra_names = F.filter(names, lambda name: ~name.isin(*CANONICAL_COLUMNS))
    return blocks_df.filter(col("rows_before") == 0).select(
        "file_path",
        isnull("problem").alias("readable"),
        array_size(
            F.filter(headers, lambda cell: cell != _normalize_header(cell))
        ).alias("n_renamed"),
        array_join(missing_columns(names), ",").alias("missing"),
        array_join(extra_names, ",").alias("extras"),
        (array_intersect(names, canonical) != array_intersect(canonical, names)).alias(
            "reordered"
        ),
    )
