"""Write any number of XLSX files (ECMA-376) in one Spark job.

Cells are rendered by column expressions. Rows are partitioned by workbook and sorted, and each
task streams them into the ZIP archive without holding a whole sheet in memory.
"""

import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, islice, pairwise, starmap
from operator import attrgetter
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nanvl,
    struct,
    transform,
    when,
)

from sondera import filesystem
from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.dates import SERIAL_EPOCH
from sondera.functions.numbers import plain_decimal
from sondera.functions.text import replace_all
from sondera.runtime import materialize

WORKBOOK = "_workbook"

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Characters that are illegal in XML are escaped as _xHHHH_, as is the first "_" of a literal _xHHHH_.
_FORBIDDEN = "[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]"
_NEEDS_CODE = re.compile(_FORBIDDEN + "|_(?=x[0-9A-Fa-f]{4}_)")
_MAY_NEED_CODE = _FORBIDDEN + "|_x"

# Namespaces and media types defined by ECMA-376.
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PART_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
_RELATIONS_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Cell style 0 is the default, style 1 shows a date and time, and style 2 is bold.
_STYLES = (
    f'<styleSheet xmlns="{_MAIN}">'
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf numFmtId="0" fontId="1" applyFont="1"/></cellXfs></styleSheet>'
)
_FROZEN_HEADER = (
    '<sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    "</sheetView></sheetViews>"
)

# Older programs cannot open ZIP64, so it is only used for sheets with more chunks than this.
_RUNS_OF_A_SMALL_SHEET = 8


def _cell_xml(before: str, content: Column, after: str) -> Column:
    return coalesce(concat(lit(before), content, lit(after)), lit("<c/>"))


def text_cell(text: ColumnOrName) -> Column:
    """Render an inline string cell, which is never interpreted as a formula."""
    escaped = replace_all(column(text).cast("string"), _XML_ESCAPES)
    return _cell_xml(
        '<c t="inlineStr"><is><t xml:space="preserve">', escaped, "</t></is></c>"
    )


def number_cell(number: ColumnOrName) -> Column:
    """Render a numeric cell. XLSX has no infinity, so it is written as text that parses to it."""
    number = nanvl(column(number).cast("double"), lit(None))
    infinity_cell = text_cell(when(number > 0, "1e999").otherwise("-1e999"))
    finite_cell = _cell_xml("<c><v>", plain_decimal(number), "</v></c>")
    return when(F.abs(number) == float("inf"), infinity_cell).otherwise(finite_cell)


def date_cell(timestamp: ColumnOrName) -> Column:
    """Render a date cell. Dates before March 1900 become text because of Excel's leap year bug."""
    timestamp = column(timestamp).cast("timestamp_ntz")
    seconds = (timestamp - lit(SERIAL_EPOCH.isoformat()).cast("timestamp_ntz")).cast(
        "bigint"
    )
    serial_cell = _cell_xml(
        '<c s="1"><v>', (seconds / 86_400).cast("string"), "</v></c>"
    )
    is_before_cutoff = timestamp < lit("1900-03-01").cast("timestamp_ntz")
    return when(is_before_cutoff, text_cell(timestamp)).otherwise(serial_cell)


@reusable
def typed_cell(value: ColumnOrName, kind: str) -> Column:
    """Render a date, numeric or text cell according to the Spark type ``kind``."""
    if kind.startswith(("timestamp", "date")):
        return date_cell(value)
    is_number = kind.endswith("int") or kind.startswith(("double", "float", "decimal"))
    return number_cell(value) if is_number else text_cell(value)


def text_cells(values: Column) -> Column:
    """Render one text cell for each element of an array."""
    return array_join(transform(values, text_cell), "")


def line(sheets: Sequence[str], sheet: str, cells: Column) -> Column:
    """Build a row struct for ``sheet``, which must be one of the workbook's ``sheets``."""
    return _sheet_row_struct(sheets, sheet, cells, lit(None))


def header_row(
    sheets: Sequence[str], sheet: str, names: Column, widths: Column
) -> Column:
    """Build the header row of ``sheet`` from arrays of column ``names`` and ``widths``."""
    return _sheet_row_struct(
        sheets, sheet, replace_all(text_cells(names), {"<c ": '<c s="2" '}), widths
    )


def _sheet_row_struct(
    sheets: Sequence[str], sheet: str, cells: Column, widths: Column
) -> Column:
    return struct(
        lit(sheets.index(sheet)).alias("sheet_number"),
        lit(sheet).alias("sheet"),
        cells.alias("cells"),
        widths.cast("array<int>").alias("widths"),
    ).alias("line")


def _relationships_xml(links: Iterable[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONS}/{rel_type}" Target="{target}"/>'
        for i, (target, rel_type) in enumerate(links, start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE}/relationships">{entries}</Relationships>'


def _index_parts(sheets: Sequence[str]) -> dict[str, str]:
    """Build the content types, relationships, workbook and styles parts, keyed by archive path."""
    parts = {f"worksheets/sheet{i}.xml": "worksheet" for i in range(1, len(sheets) + 1)}
    parts["styles.xml"] = "styles"
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_PART_TYPE.format(part_type)}"/>'
        for part, part_type in {**parts, "workbook.xml": "sheet.main"}.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in enumerate(sheets, start=1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">'
        f'<Default Extension="rels" ContentType="{_RELATIONS_TYPE}"/>{overrides_xml}</Types>',
        "_rels/.rels": _relationships_xml([("xl/workbook.xml", "officeDocument")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts.items()),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/styles.xml": _STYLES,
    }


class _SheetChunk(NamedTuple):
    """Consecutive rows of one sheet, serialized as XML."""

    workbook: str
    sheet: str
    widths: list[int] | None
    n_lines: int
    xml: str


def _split_by_sheet(batch: pa.RecordBatch) -> Iterator[_SheetChunk]:
    """Split a sorted batch at sheet boundaries, using Arrow to avoid per-row Python overhead."""
    workbooks, sheets, widths, rows = batch.columns
    run_ends = (
        pc.run_end_encode(names).run_ends.to_pylist() for names in (workbooks, sheets)
    )
    offsets = sorted({0, *chain(*run_ends)})
    xml_chunks = pc.binary_join(
        pa.ListArray.from_arrays(offsets, rows), pa.scalar("", rows.type)
    )
    escape_flags = pc.match_substring_regex(xml_chunks, _MAY_NEED_CODE).to_pylist()
    for (start, end), xml, may_need_escaping in zip(
        pairwise(offsets), xml_chunks.to_pylist(), escape_flags
    ):
        if may_need_escaping:
            xml = _NEEDS_CODE.sub(lambda match: f"_x{ord(match[0]):04X}_", xml)
        metadata = (values[start].as_py() for values in (workbooks, sheets, widths))
        yield _SheetChunk(*metadata, end - start, xml)


def _column_letters(number: int) -> str:
    """Convert a column number to letters: ``A`` for 1, ``Z`` for 26, ``AA`` for 27."""
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient > 0 else "") + ascii_uppercase[
        remainder
    ]


def _write_sheet(part: BinaryIO, chunks: Iterator[_SheetChunk]) -> int:
    """Write a sheet with a frozen header and an autofilter, and return its data row count."""
    first_chunk = next(chunks)
    cols_xml = "".join(
        f'<col min="{i}" max="{i}" width="{width}" customWidth="1"/>'
        for i, width in enumerate(first_chunk.widths, start=1)
    )
    layout = f"{_FROZEN_HEADER}<cols>{cols_xml}</cols>"
    part.write(f'<worksheet xmlns="{_MAIN}">{layout}<sheetData>'.encode())
    n_rows = 0
    for chunk in chain([first_chunk], chunks):
        part.write(chunk.xml.encode())
        n_rows += chunk.n_lines
    filter_range = f"A1:{_column_letters(len(first_chunk.widths))}{n_rows}"
    part.write(f'</sheetData><autoFilter ref="{filter_range}"/></worksheet>'.encode())
    return n_rows - 1


def _write_archive(stream: BinaryIO, chunks: Iterator[_SheetChunk]) -> list[int]:
    """Write one XLSX archive to ``stream`` and return the data row count of each sheet."""
    row_counts = {}
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for i, (sheet, sheet_chunks) in enumerate(
            groupby(chunks, attrgetter("sheet")), start=1
        ):
            lookahead = list(islice(sheet_chunks, _RUNS_OF_A_SMALL_SHEET + 1))
            is_large = len(lookahead) > _RUNS_OF_A_SMALL_SHEET
            with archive.open(
                f"xl/worksheets/sheet{i}.xml", "w", force_zip64=is_large
            ) as part:
                row_counts[sheet] = _write_sheet(part, chain(lookahead, sheet_chunks))
        for name, content in _index_parts(list(row_counts)).items():
            with archive.open(name, "w") as part:
                part.write(content.encode())
    return list(row_counts.values())


def write_workbooks(df: DataFrame, order_by: Sequence[str], folder: str) -> DataFrame:
    """Write each :func:`line` to the file under ``folder`` named by its ``WORKBOOK`` column.

    Within a sheet, rows are sorted by ``order_by`` with nulls first; the header must sort first.
    Returns a file table with each file's per-sheet data row counts in ``sheet_rows``.
    """
    root = filesystem.qualify_path(df.sparkSession, folder)

    def write_file(path: str, chunks: Iterator[_SheetChunk]) -> dict[str, object]:
        with filesystem.replacing(f"{root}/{path}") as stream:
            row_counts = _write_archive(stream, chunks)
            return {"file_path": path, "size": stream.tell(), "sheet_rows": row_counts}

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(_split_by_sheet, batches))
        file_records = starmap(write_file, groupby(chunks, attrgetter("workbook")))
        return (
            pa.RecordBatch.from_pylist(list(batch))
            for batch in batched(file_records, 1000)
        )

    files_df = (
        df.select(WORKBOOK, "line.*", *order_by)
        .repartition(WORKBOOK)
        .sortWithinPartitions(WORKBOOK, "sheet_number", *order_by)
        .select(
            WORKBOOK, "sheet", "widths", concat(lit("<row>"), "cells", lit("</row>"))
        )
        .mapInArrow(
            write_partition, "file_path string, size bigint, sheet_rows array<bigint>"
        )
    )
    return materialize(files_df).withColumn(
        "file_uri", concat(lit(f"{root}/"), "file_path")
    )
