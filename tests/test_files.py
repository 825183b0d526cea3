"""Tests of CSV drop and workbook ingestion and export against pure-Python reference readers."""

import json
import zipfile
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import product
from xml.etree import ElementTree

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from sondera.plans import ingest, refresh
from sondera.plans.drop_upsert import upsert_drops
from sondera.plans.response_store import ResponseStore
from sondera.queries import files as queries
from sondera.queries import inputs, streams
from sondera.queries.inputs import RUN_TIME
from sondera.schema import CANONICAL_COLUMNS, SURVEY_COLUMNS, VERSION_COLUMNS
from sondera.sinks import leftovers, xlsx
from sondera.sinks.tables import Warehouse
from sondera.sources import csv_drops, records, sheet_cells
from sondera.sources.tables import read_table
from sondera.surveys.cleaning import build_clean_layer
from tests.brute_force import surveys as plain
from tests.brute_force.surveys import get_file_name, get_file_stem
from tests.support import (
    HEADER,
    assert_same_rows,
    data_files,
    read_file_contents,
    load,
    make_raw_rows,
    run_sql,
    make_text_row,
    to_sorted_tuples,
    workbook,
    write_files,
)

LINEAGE_COLUMNS = ("_source_file", "_batch_id", "_ingest_ts")
RAW_COLUMNS = ("_source_path", "_row_ord", *SURVEY_COLUMNS, *LINEAGE_COLUMNS)


@pytest.fixture
def drops(data_dir):
    return read_file_contents(data_dir, "csv_drops")


@pytest.fixture
def workbooks(data_dir):
    return read_file_contents(data_dir, "xlsx_batches")


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "salida"))


def with_lineage(rows):
    ingest_ts = "2026-04-01T00:00:00"
    return [
        (path, n, *row.values(), get_file_name(path), get_file_stem(path), ingest_ts)
        for path, n, row in rows
    ]


def get_exported_files(folder):
    """Return all exported files, excluding the write manifest."""
    return [
        f
        for f in folder.rglob("*")
        if f.is_file() and leftovers.WRITE_MANIFEST not in f.parts
    ]


def as_cell(value):
    """Format a typed value as it appears in a worksheet cell."""
    return (
        value
        if value is None
        else str(value).removesuffix(".0" * isinstance(value, float))
    )


def test_ingests_drops_into_raw_table(spark, drops, output, tmp_path):
    ingest.ingest_drops(write_files(tmp_path / "drops", drops), output, RUN_TIME)
    stored = spark.table("salida.raw_encuestas")
    assert stored.columns[: len(CANONICAL_COLUMNS)] == list(CANONICAL_COLUMNS)
    assert_same_rows(
        stored.select(*RAW_COLUMNS), with_lineage(plain.read_drop_rows(drops))
    )
    assert_same_rows(
        spark.table("salida.drop_manifest").select("file_path", "status"),
        [
            (path, validation[0])
            for path, validation in plain.validate_delivery(drops).items()
        ],
    )


def test_extra_columns_are_preserved_with_unique_names(odd_dir, output, tmp_path):
    folder = write_files(tmp_path / "drops", read_file_contents(odd_dir, "csv_drops"))
    row = (
        ingest.ingest_drops(folder, output, RUN_TIME)
        .filter("_batch_id = 'extras'")
        .first()
    )
    expected = {
        "canal": "1",
        "idioma": "eu",
        "Idioma_2": "X",
        "a.`b": "3",
        "extra_row_ord": "4",
    }
    assert {
        **expected,
        "unnamed_14": "5",
        "_row_ord": 1,
    }.items() <= row.asDict().items()


def test_ingest_fails_on_too_many_extra_columns(output, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path / "drops", {"ancho.csv": f"{HEADER};a;b;c\n;;;;;;;;1;2;3"}
    )
    monkeypatch.setattr(records, "MAX_EXTRA_COLUMNS", 3)
    assert to_sorted_tuples(
        ingest.ingest_drops(folder, output, RUN_TIME)["a", "b", "c"]
    ) == [("1", "2", "3")]
    monkeypatch.setattr(records, "MAX_EXTRA_COLUMNS", 2)
    with pytest.raises(ValueError, match="over 2 extra columns; see ancho.csv"):
        ingest.ingest_drops(folder, output, RUN_TIME)


@pytest.mark.parametrize("from_folder", [True, False])
def test_chunks_align_with_record_boundaries(spark, odd_dir, tmp_path, from_folder):
    contents = read_file_contents(odd_dir, "csv_drops")
    files = read_table(spark, odd_dir, "csv_drops")
    if from_folder:
        files = csv_drops.find_drops(spark, write_files(tmp_path, contents))
    manifest = csv_drops.validate_drops(files, chunk_bytes=20)
    assert manifest.selectExpr("max(array_size(chunks))").first()[0] > 500
    assert_same_rows(
        csv_drops.read_drop_records(files, manifest),
        csv_drops.read_drop_records(files, csv_drops.validate_drops(files)),
    )


def test_missing_drop_folder_warns_without_failing(output, tmp_path):
    with pytest.warns(UserWarning, match="does not exist"):
        assert ingest.convert_drops(str(tmp_path / "absent"), output).manifest.isEmpty()


def test_manifest_reports_error_for_each_unreadable_drop(spark, data_dir, drops):
    manifest = queries.ingest_manifest(spark, data_dir)
    assert_same_rows(
        manifest.selectExpr(
            "file_path", "status", "separator", "missing", "problem IS NOT NULL"
        ),
        [
            (path, *v[:3], v[0] == "unreadable")
            for path, v in plain.validate_delivery(drops).items()
        ],
    )


def test_typed_rows_match_reference(spark, data_dir, drops):
    assert_same_rows(
        queries.csv_drop_typed_rows(spark, data_dir),
        [
            (get_file_name(path), n, *plain.typed(row).values())
            for path, n, row in plain.read_drop_rows(drops)
        ],
    )


def test_converts_drops_to_workbooks(drops, output, tmp_path):
    conversion = ingest.convert_drops(write_files(tmp_path / "drops", drops), output)
    validations = plain.validate_delivery(drops)
    names = {
        path: f"{get_file_stem(path)}.xlsx"
        for path, v in validations.items()
        if v[0] == "accepted"
    }
    assert_same_rows(
        conversion.manifest.drop("problem"),
        [
            (path, status, separator, rows and len(rows), missing, names.get(path))
            for path, (status, separator, missing, rows) in validations.items()
        ],
    )
    folder = tmp_path / "salida" / "xlsx"
    assert {file.name for file in get_exported_files(folder)} == set(names.values())
    for path, name in names.items():
        sheets = plain.read_sheets((folder / name).read_bytes())
        assert list(sheets) == ["Encuestas", "ResumenCalidad"]
        header, *actual = sheets["Encuestas"]
        expected = [
            [as_cell(plain.typed(row)[c]) for c in CANONICAL_COLUMNS]
            for row in validations[path][3]
        ]
        assert header[:8] == list(CANONICAL_COLUMNS)
        assert [row[:8] for row in actual if any(row[:8])] == [
            row for row in expected if any(row)
        ]
        assert [row[0] for row in sheets["ResumenCalidad"]] == ["columna", *header]
        assert sheets["ResumenCalidad"][1][2] == str(
            sum(row[0] is None for row in expected)
        )


def test_ingests_workbooks_into_raw_table(spark, workbooks, output, tmp_path):
    folder = write_files(tmp_path / "workbooks", workbooks)
    if not workbooks:
        with pytest.raises(FileNotFoundError):
            ingest.ingest_workbooks(folder, output, RUN_TIME)
        return
    raw = ingest.ingest_workbooks(folder, output, RUN_TIME)
    assert_same_rows(
        raw.select(*RAW_COLUMNS), with_lineage(plain.read_workbook_rows(workbooks))
    )
    assert any(name.startswith("campaña") for name in raw.columns)
    assert_same_rows(
        spark.table("salida.workbook_manifest").select("file_path", "readable"),
        [
            (path, sheet is not None)
            for path, sheet in plain.read_first_sheets(workbooks).items()
        ],
    )


def test_corrupt_workbook_raises_only_corrupt_workbook_error():
    # Overwrite each byte of a synthetic workbook in turn.
    content = workbook(
        make_text_row(1, "fecha") + '<row r="2"><c r="A2" s="1"><v>45000</v></c></row>'
    )
    for offset, value in product(range(len(content)), b"\x00\x0c\x0e\xff"):
        with suppress(sheet_cells.CorruptWorkbookError):
            list(
                sheet_cells.read_first_sheet(
                    content[:offset] + bytes([value]) + content[offset + 1 :]
                )
            )


def test_header_audit_matches_reference(spark, data_dir, workbooks):
    def build_expected_row(path, sheet):
        if sheet is None:
            return path, False, None, None, None, None
        headers = [cell for cell in sheet[0] if plain.trim(cell)]
        names = [plain.trim(cell).lower() for cell in headers]
        positions = [names.index(name) for name in CANONICAL_COLUMNS if name in names]
        missing = ",".join(name for name in CANONICAL_COLUMNS if name not in names)
        extras = ",".join(name for name in names if name not in CANONICAL_COLUMNS)
        n_renamed = sum(header != name for header, name in zip(headers, names))
        return path, True, n_renamed, missing, extras, positions != sorted(positions)

    expected = [
        build_expected_row(*item) for item in plain.read_first_sheets(workbooks).items()
    ]
    assert_same_rows(queries.workbook_header_audit(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_export_round_trip_preserves_row_order_across_sheets(
    spark, odd_dir, output, tmp_path
):
    folder = str(tmp_path / "export")
    for _ in range(2):
        summary = ingest.export_batches(
            inputs.raw(spark, odd_dir), folder, rows_per_sheet=100
        )
    counts = to_sorted_tuples(summary.select("n_workbooks", "n_rows"))
    assert all(n_workbooks == -(-n_rows // 100) for n_workbooks, n_rows in counts)
    n_files = len(get_exported_files(tmp_path / "export"))
    assert n_files == sum(n_workbooks for n_workbooks, _ in counts)

    source_rows = [
        row for row in load(odd_dir, "raw_encuestas") if row["_batch_id"] == "lote/b"
    ]
    source_rows.sort(key=lambda row: [row[name] for name in VERSION_COLUMNS])
    typed_rows = (
        plain.typed({name: row[name] for name in SURVEY_COLUMNS}) for row in source_rows
    )
    reloaded = ingest.ingest_workbooks(folder, output, RUN_TIME).filter(
        "_batch_id = 'lote%2Fb'"
    )
    ordered_rows = (
        reloaded.orderBy("_source_path", "_row_ord").select(*SURVEY_COLUMNS).collect()
    )
    assert list(map(list, ordered_rows)) == [
        list(map(as_cell, row.values())) for row in typed_rows
    ]


def test_multipart_workbook_preserves_version_order(spark, output, tmp_path):
    versions = make_raw_rows(
        spark, *({"id_respuesta": "A", "satisfaccion": str(n)} for n in range(1, 8))
    )
    ingest.export_batches(versions, str(tmp_path / "export"), rows_per_sheet=3)
    raw = ingest.ingest_workbooks(str(tmp_path / "export"), output, RUN_TIME).drop(
        "_source_path"
    )
    assert raw.select(*VERSION_COLUMNS).distinct().count() == 7
    assert to_sorted_tuples(
        build_clean_layer(raw).select("satisfaccion", "_batch_id")
    ) == [(7, "lote")]


def test_smaller_second_export_supersedes_stale_files(spark, output, tmp_path):
    folder = write_files(tmp_path / "export", {"ajeno.txt": "not ours"})
    ingest.export_batches(
        make_raw_rows(spark, *[{}] * 7, {"_batch_id": "otro"}), folder, 3
    )
    ingest.export_batches(make_raw_rows(spark, {}, {}), folder, rows_per_sheet=3)
    reloaded = ingest.ingest_workbooks(folder, output, RUN_TIME)
    assert to_sorted_tuples(reloaded.select("id_respuesta", "_batch_id")) == [
        ("R1", "lote"),
        ("R2", "lote"),
    ]
    suffix_counts = Counter(file.suffix for file in (tmp_path / "export").rglob("*"))
    assert (
        suffix_counts[".xlsx"],
        suffix_counts[".superseded"],
        suffix_counts[".txt"],
    ) == (1, 3, 1)


def test_retried_export_task_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    def export(name):
        raw = make_raw_rows(spark, *({"_batch_id": f"lote{n % 3}"} for n in range(9)))
        ingest.export_batches(raw, str(tmp_path / name))
        return {
            file.name: file.read_bytes() for file in get_exported_files(tmp_path / name)
        }

    def fail_first_attempt(sheets, index_parts=xlsx._index_parts):
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise InterruptedError("simulated loss of an executor")
        return index_parts(sheets)

    baseline = export("undisturbed")
    monkeypatch.setattr(xlsx, "_index_parts", fail_first_attempt)
    assert export("retried") == baseline and (tmp_path / "died").exists()


def test_sheet_has_column_widths_autofilter_and_frozen_header(spark, tmp_path):
    wide_columns = {f"extra{n}": lit("x" * 70) for n in range(19)}
    ingest.export_batches(
        make_raw_rows(spark, {}, {}).withColumns(wide_columns), str(tmp_path)
    )
    with zipfile.ZipFile(tmp_path / "lote.xlsx") as archive:
        sheet = ElementTree.fromstring(archive.read("xl/worksheets/sheet1.xml"))
    widths = [int(column.get("width")) for column in sheet.iterfind(".//{*}col")]
    assert widths[:2] == [len("2025-03-10 00:00:00") + 2, len("id_respuesta") + 2]
    assert widths[9:] == [60] * 19
    assert sheet.find("{*}autoFilter").get("ref") == "A1:AB3"
    assert sheet.find(".//{*}pane").get("state") == "frozen"


def test_export_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="canal, agente"):
        ingest.export_batches(
            make_raw_rows(spark, {}).drop("agente", "canal"), str(tmp_path)
        )


def expected_rows_after_refresh(drops, workbooks):
    converted = [
        (
            f"{get_file_stem(path)}.xlsx",
            n,
            {c: as_cell(v) for c, v in plain.typed(row).items()},
        )
        for path, n, row in plain.read_drop_rows(drops)
    ]
    last_non_empty_row = {path: n for path, n, row in converted if any(row.values())}
    rows = [
        (
            path,
            n,
            {
                name: None if value in plain.NULL_TOKENS else value
                for name, value in row.items()
            },
        )
        for path, n, row in converted
        if n <= last_non_empty_row.get(path, 0)
    ]
    replaced_paths = {path for path, _, _ in converted}
    rows += [
        row
        for row in plain.read_workbook_rows(workbooks)
        if row[0] not in replaced_paths
    ]
    latest_by_key = {}
    for path, _, row in sorted(rows, key=lambda row: (get_file_name(row[0]), *row[:2])):
        key = plain.trim(row["id_respuesta"])
        date = plain.parse_date(row["fecha"])
        score = plain.parse_number(plain.trim(row["satisfaccion"]))
        if reason := plain.reasons(date, score, key):
            latest_by_key[key] = (key, date, None, None, reason, get_file_stem(path))
        else:
            shop = plain.normalize_text(row["tienda"])
            latest_by_key[key] = (
                key,
                date,
                score and int(score),
                shop,
                None,
                get_file_stem(path),
            )
    return list(latest_by_key.values())


def test_full_refresh_writes_tables_and_reports(spark, drops, workbooks, tmp_path):
    folders = write_files(tmp_path / "drops", drops), write_files(
        tmp_path / "books", workbooks
    )
    output = tmp_path / "salida"
    if not workbooks:
        with pytest.raises(FileNotFoundError):
            refresh.run_full_refresh(spark, *folders, str(output), RUN_TIME)
        return
    refresh.run_full_refresh(spark, *folders, str(output), RUN_TIME)
    actual = spark.sql("""
        SELECT id_respuesta, fecha, satisfaccion, tienda, NULL, _batch_id
        FROM salida.clean_encuestas
        UNION ALL
        SELECT id_respuesta, fecha, NULL, NULL, _quarantine_reason, _batch_id
        FROM salida.quarantine_encuestas
    """)
    expected = expected_rows_after_refresh(drops, workbooks)
    assert_same_rows(actual, expected)
    parquet_df = spark.read.parquet(str(output / "clean_encuestas.parquet"))
    assert_same_rows(parquet_df, spark.table("salida.clean_encuestas"))
    assert (
        f"**Respuestas distintas:** {len(expected)}\n"
        in (output / "reporte.md").read_text()
    )
    quality_report = plain.read_sheets(
        (output / "informe_de_calidad.xlsx").read_bytes()
    )
    assert {row[0] for row in quality_report["nulos_por_campo"][1:]} == set(
        parquet_df.columns
    )


def test_refresh_after_interruption_leaves_no_stale_output(
    spark, tmp_path, monkeypatch
):
    output = tmp_path / "salida"
    missing_dir = str(tmp_path / "none")
    first_drops = write_files(
        tmp_path / "first", {"a.csv": f"{HEADER};extra\n1/1/2025;A\n;B"}
    )
    second_drops = write_files(tmp_path / "second", {"b.csv": f"{HEADER}\n1/1/2025;C"})

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_report", interrupt)
        refresh.run_full_refresh(spark, first_drops, missing_dir, str(output), RUN_TIME)
    assert json.loads((output / refresh.RUN_STATUS).read_text())["status"] == "running"

    clean, quarantine = refresh.run_full_refresh(
        spark, second_drops, missing_dir, str(output), RUN_TIME
    )
    assert json.loads((output / refresh.RUN_STATUS).read_text())["status"] == "complete"
    assert (
        to_sorted_tuples(clean.select("id_respuesta")) == [("C",)]
        and quarantine.isEmpty()
    )
    assert "extra" not in spark.table("salida.raw_encuestas").columns


def test_upsert_drops_applies_changes_and_is_idempotent(
    spark, data_dir, drops, tmp_path
):
    store = ResponseStore(spark, str(tmp_path / "store"))
    store.rebuild(inputs.raw(spark, data_dir))
    stored = to_sorted_tuples(run_sql(data_dir, streams.STREAM_SURVEY_UPSERT_SQL))
    before = {key: (layer, score) for key, layer, _, score, *_ in stored}
    after, changes = dict(before), {}
    for path, _, row in sorted(
        plain.read_drop_rows(drops), key=lambda r: (get_file_name(r[0]), r[1])
    ):
        date, key, score = map(
            plain.typed(row).get, ("fecha", "id_respuesta", "satisfaccion")
        )
        reasons = plain.reasons(date, score, key)
        old = before.get(key, (None, None))
        new = after[key] = (
            ("quarantine", None) if reasons else ("clean", score and int(score))
        )
        changes[key] = (key, old[0], new[0], old[1], new[1], get_file_name(path))

    folder = write_files(tmp_path / "drops", drops)
    assert_same_rows(
        upsert_drops(folder, store, datetime(2026, 4, 1)), changes.values()
    )
    assert_same_rows(
        store.responses().select("id_respuesta", "layer", "satisfaccion"),
        [(key, *state) for key, state in after.items()],
    )
    table_dirs = [
        tmp_path / "store" / name
        for name in ("clean_encuestas", "quarantine_encuestas")
    ]
    files_before = list(map(data_files, table_dirs))
    upsert_drops(folder, store, datetime(2026, 4, 1))
    assert list(map(data_files, table_dirs)) == files_before
