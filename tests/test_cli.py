"""End-to-end tests that chain CLI commands into typical workflows."""

import re

import pytest

from sondera.cli import main
from sondera.plans.response_store import ResponseStore
from sondera.queries import search
from sondera.sinks.table_set import TableSet
from tests.support import (
    HEADER,
    data_files,
    load,
    make_raw_rows,
    run_sql,
    make_text_row,
    to_sorted_tuples,
    workbook,
    write_files,
)


def run(command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *flags])


def test_list_prints_queries_with_descriptions(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "each month" in descriptions["monthly_trend"] and "pages" not in descriptions


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        run("refresh", drops="a", output="b")
    assert "required: --workbooks" in capsys.readouterr().err


def test_refresh_output_feeds_queries_and_response_store(spark, tmp_path):
    data = tmp_path / "encuestas"
    store = tmp_path / "store"
    csv_text = f"{HEADER};zona\n1/1/2025;A;;;8;;;;norte\n2/1/2025;B;;;0"
    drops = write_files(tmp_path / "drops", {"enero.csv": csv_text})
    run(
        "refresh",
        drops=drops,
        workbooks=tmp_path / "none",
        output=data,
        run_time="2025-02-01",
    )
    run("query", name="quarantine_by_reason", data=data, output=tmp_path / "reasons")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "reasons"))) == [
        ("satisf_fuera_rango", 1)
    ]

    run("backfill", data=data, store=store)
    corrected = write_files(
        tmp_path / "mended", {"enero_rev.csv": f"{HEADER}\n2/1/2025;B;;;10"}
    )
    run("upsert-drops", drops=corrected, store=store)
    clean = (
        ResponseStore(spark, str(store))
        .clean()
        .select("id_respuesta", "satisfaccion", "zona")
    )
    assert to_sorted_tuples(clean) == [("A", 8, "norte"), ("B", 10, None)]
    run("export-store", store=store, output=tmp_path / "copia")
    assert to_sorted_tuples(
        spark.table("copia.clean_encuestas").select(*clean.columns)
    ) == to_sorted_tuples(clean)


def test_first_upsert_initializes_store(spark, tmp_path):
    drops = write_files(tmp_path / "drops", {"enero.csv": f"{HEADER}\n1/1/2025;A\n;B"})
    run("upsert-drops", drops=drops, store=tmp_path / "store")
    stored = ResponseStore(spark, str(tmp_path / "store")).responses()
    assert to_sorted_tuples(stored.select("id_respuesta", "layer")) == [
        ("A", "clean"),
        ("B", "quarantine"),
    ]


def test_refresh_months_processes_all_pending_loads(spark, tmp_path):
    def append_and_refresh(*rows):
        make_raw_rows(spark, *rows).write.mode("append").parquet(
            str(tmp_path / "raw_encuestas.parquet")
        )
        run("refresh-months", data=tmp_path, store=tmp_path / "store")
        monthly_df = TableSet(spark, str(tmp_path / "store")).read("clean_by_month")
        return to_sorted_tuples(monthly_df.select("id_respuesta", "_mes"))

    assert append_and_refresh({"_ingest_ts": "1"}) == [("R1", "2025-03")]
    new_rows = [{"_ingest_ts": "2", "fecha": "1/4/2025"}, {"_ingest_ts": "3"}]
    assert append_and_refresh(*new_rows) == [("R1", "2025-04"), ("R2", "2025-03")]
    files_before = data_files(tmp_path / "store" / "clean_by_month")
    append_and_refresh()
    assert data_files(tmp_path / "store" / "clean_by_month") == files_before


def test_stream_without_interval_processes_backlog_and_stops(spark, tmp_path):
    make_raw_rows(spark, {}, {"fecha": None}).write.parquet(
        str(tmp_path / "raw_encuestas.parquet")
    )
    run("stream-surveys", table="load-quality", data=tmp_path, store=tmp_path / "store")
    quality_df = TableSet(spark, str(tmp_path / "store")).read("load_quality")
    assert (
        to_sorted_tuples(quality_df.select("n_rows", "n_bad_date")) == [(2, 1)]
        and not spark.streams.active
    )


def test_build_site_output_is_queryable(spark, tmp_path):
    source = write_files(
        tmp_path / "notes", {"index.md": "[[guía]] [[falta]]", "a/guía.md": ""}
    )
    run("build-site", source=source, output=tmp_path / "site")
    run(
        "query",
        name="page_dangling_links",
        data=tmp_path / "site",
        output=tmp_path / "dead",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "dead"))) == [
        ("falta", "missing", 1, "index")
    ]


def test_builds_layers_history_and_sketches_from_raw_table(spark, tmp_path, capsys):
    raw = make_raw_rows(spark, {}, {"id_respuesta": "R1"}, {"fecha": None})
    raw.write.parquet(str(tmp_path / "raw_encuestas.parquet"))
    for command in ("clean", "history"):
        run(command, data=tmp_path, output=tmp_path / "derivadas")
    tables = ("clean_encuestas", "quarantine_encuestas", "response_history")
    assert [spark.table(f"derivadas.{name}").count() for name in tables] == [1, 1, 3]
    run("sketch-loads", data=tmp_path, store=tmp_path / "store")
    assert "|3|2|2|" in capsys.readouterr().out.replace(" ", "")


def test_indexed_search_matches_batch_search(spark, odd_dir, tmp_path, capsys):
    run("index-site", data=odd_dir, index=tmp_path)
    search_ids = {
        row["search_text"]: row["search_id"] for row in load(odd_dir, "saved_searches")
    }
    statements = (search.PAGE_PREFIX_SEARCH_SQL, search.PAGE_TAG_SEARCH_SQL)
    hits = sorted(
        hit
        for statement in statements
        for hit in to_sorted_tuples(run_sql(odd_dir, statement))
    )
    for text in ("DATO dat", "#Y/ ", "#x dato", " "):
        run("search", text=text, data=odd_dir, index=tmp_path)
        actual = re.findall(
            r"^\|\d+ *\|(\S+?) *\|", capsys.readouterr().out, re.MULTILINE
        )
        assert actual == [
            slug for search_id, _, slug, _ in hits if search_id == search_ids[text]
        ]


def test_stream_drops_output_is_queryable(spark, tmp_path):
    drops = write_files(tmp_path / "drops", {"enero.csv": f"{HEADER}\n1/1/2025;A\n;B"})
    run("stream-drops", drops=drops, store=tmp_path / "store")
    run(
        "query",
        name="quarantine_by_reason",
        data=tmp_path / "store",
        output=tmp_path / "reasons",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "reasons"))) == [
        ("fecha_invalida", 1)
    ]


def test_queries_distinguish_workbooks_with_same_file_name(spark, tmp_path):
    header = make_text_row(1, "fecha", "id_respuesta", "satisfaccion", "Campaña Activa")
    rows_by_path = {
        "a/lote.xlsx": [("1/1/2025", "B", "1", "x"), ("1/1/2025", "A", "2", "antes")],
        "b/lote.xlsx": [("1/1/2025", "A", "3", "después"), ("1/1/2025", "C", "4", "y")],
    }
    files = {
        p: workbook(header + make_text_row(2, *a) + make_text_row(3, *b))
        for p, (a, b) in rows_by_path.items()
    }
    data = tmp_path / "datos"
    folder = write_files(tmp_path / "books", files)
    run(
        "refresh",
        drops=write_files(tmp_path / "drops", {}),
        workbooks=folder,
        output=data,
    )

    def run_query(name, *columns):
        run("query", name=name, data=data, output=tmp_path / name)
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / name)).select(*columns)
        )

    assert run_query("batch_reconciliation", "*") == [("lote", 4, 0, 1, 0, 3, 0)]
    clean_rows = to_sorted_tuples(
        spark.table("datos.clean_encuestas").select("id_respuesta", "satisfaccion")
    )
    for name in ("survey_clean_rows", "stream_survey_upsert"):
        assert (
            run_query(name, "id_respuesta", "satisfaccion")
            == clean_rows
            == [("A", 3), ("B", 1), ("C", 4)]
        )
    assert run_query("dedup_last_wins", "campaña activa") == [
        ("después",),
        ("x",),
        ("y",),
    ]
    assert run_query("score_revision_matrix", "first_label", "last_label") == [
        ("2", "3")
    ]


def test_query_uses_run_time_option(spark, odd_dir, tmp_path):
    run(
        "query",
        name="note_dates",
        data=odd_dir,
        output=tmp_path / "dates",
        run_time="2031-05-06",
    )
    latest = spark.read.parquet(str(tmp_path / "dates")).selectExpr(
        "string(max(published))"
    )
    assert to_sorted_tuples(latest) == [("2031-05-06 00:00:00",)]


def test_site_commands_check_links_expand_embeds_and_exclude_ignored_files(
    spark, tmp_path
):
    files = {
        "index.md": "![[b]] [[c]]",
        "b.md": "dos",
        "x/d.md": "",
        ".gitignore": "b.md",
    }
    source = write_files(tmp_path / "notes", files)
    output = tmp_path / "site"

    def read_output(name, *columns):
        return to_sorted_tuples(spark.read.parquet(str(output / name)).select(*columns))

    run("check-site", source=source, output=output)
    assert read_output("finding_counts.parquet", "*") == [("dead_link", 1)]
    run("expand-embeds", source=source, output=output)
    assert ("# b\n\ndos [[c]]",) in read_output("expanded_notes.parquet", "body")
    run("explain-ignored", source=source, output=output / "rules", exclude="x")
    assert {("b.md", "b.md"), ("x/d.md", "x")} < set(
        read_output("rules", "file_path", "rule")
    )
    run("build-site", source=source, output=output, exclude="x")
    assert read_output("site_pages.parquet", "slug") == [("index",)]
