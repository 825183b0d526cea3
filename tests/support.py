"""Helpers for building inputs and comparing results."""

import io
import zipfile
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sondera.schema import CANONICAL_COLUMNS, RAW_SCHEMA

HEADER = ";".join(CANONICAL_COLUMNS)
RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)


def to_sorted_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable to a list of tuples in canonical order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert len(actual) == len(expected)


def load(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement).to_arrow_table()


def make_raw_rows(spark, *row_overrides):
    """Build a raw DataFrame from dictionaries that each override a default valid response."""
    defaults = {
        "fecha": "2025-03-10",
        "satisfaccion": "7",
        "canal": "Web",
        "tienda": "Centro",
        "_source_file": "lote.xlsx",
        "_ingest_ts": "2025-04-01T00:00:00",
        "_batch_id": "lote",
    }
    rows = [
        {
            **defaults,
            "id_respuesta": f"R{row_number}",
            "_row_ord": row_number,
            **overrides,
        }
        for row_number, overrides in enumerate(row_overrides, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, RAW_ARROW_SCHEMA))


def write_files(folder, files):
    """Write a mapping of relative paths to text or bytes, and return ``folder`` as a string."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_file_contents(data_dir, table_name):
    """Read a table of files as a mapping from path to content."""
    rows = load(data_dir, table_name)
    return {
        row["file_path"]: row.get("file_bytes", row.get("file_text")) for row in rows
    }


def data_files(folder):
    """Return a table's relative Parquet file paths, which change when a partition is rewritten."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def stopping(owner, name, at_call=1, after=False, seen_as=InterruptedError):
    """Inject a failure into a function and expect the ``with`` block to raise ``seen_as``.

    Call number ``at_call`` fails before the function runs, or once it returns if ``after`` is set.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args):
        if next(call_counter) != at_call:
            return original(*args)
        if after:
            original(*args)
        raise InterruptedError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        seen_as, match="simulated stop"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def workbook(rows_xml, shared_strings=(), counts_from_1904=False):
    """Build an XLSX file whose first sheet is ``sheet2.xml``. Styles 1 and 2 are date formats."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_sheet(rows):
        return f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"

    def build_relationships(*relationships):
        elements = "".join(
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{elements}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">'
        f'<workbookPr date1904="{int(counts_from_1904)}"/>'
        '<sheets><sheet name="Datos" r:id="r1"/><sheet name="Otra" r:id="r0"/></sheets></workbook>',
        "xl/styles.xml": f"<styleSheet {main_xmlns}><numFmts>"
        '<numFmt numFmtId="164" formatCode="dd/mm/yy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": build_sheet(""),
        "xl/worksheets/sheet2.xml": build_sheet(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_text_row(row_number, *values):
    """Build a worksheet row of inline strings starting at column A; ``None`` skips a cell."""
    cells = "".join(
        f'<c r="{chr(65 + i)}{row_number}" t="inlineStr"><is><t>{value}</t></is></c>'
        for i, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_number}">{cells}</row>'
