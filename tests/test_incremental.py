"""Tests for incremental jobs: which files they rewrite and how they recover from interruption."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, explode, lit, month, sequence

from sondera import filesystem
from sondera.operators.merge import prefilter_by_keys
from sondera.plans import month_refresh
from sondera.plans.backfill import LEDGER_TABLE, backfill
from sondera.plans.date_replay import replay_dates
from sondera.plans.response_store import ResponseStore
from sondera.queries import inputs, layers, streams
from sondera.sinks.table_set import TableOverwrite, TableSet
from sondera.surveys.loads import with_running_totals
from tests.support import (
    assert_same_rows,
    data_files,
    make_raw_rows,
    run_sql,
    stopping,
    to_sorted_tuples,
)


def get_response_layers(store):
    return to_sorted_tuples(store.responses().select("id_respuesta", "layer"))


def test_failed_write_preserves_existing_file(tmp_path):
    filesystem.write_text(f"file:{tmp_path}/a b%.txt", "antes")
    with pytest.raises(InterruptedError), filesystem.replacing(
        f"{tmp_path}/a b%.txt"
    ) as stream:
        stream.write(b"a medias")
        raise InterruptedError
    assert [file.read_text() for file in tmp_path.iterdir()] == ["antes"]


def make_bulk_responses(spark, id_range, ingest_ts):
    key = concat(lit("R"), "id")
    overrides = {
        "id_respuesta": key,
        "_row_ord": col("id"),
        "_ingest_ts": lit(ingest_ts),
    }
    df = make_raw_rows(spark, {}).withColumn(
        "id", explode(sequence(*map(lit, id_range)))
    )
    return (
        df.withColumn("id", col("id").cast("bigint")).withColumns(overrides).drop("id")
    )


def count_parquet_rows(folder, files):
    return sum(pq.read_metadata(folder / file).num_rows for file in files)


@pytest.mark.parametrize("n_stored", [1000, 50_000])
def test_rows_written_by_merge_do_not_depend_on_store_size(spark, tmp_path, n_stored):
    store = ResponseStore(spark, str(tmp_path))
    store.rebuild(make_bulk_responses(spark, (1, n_stored), "2025-01-05"))
    before = data_files(tmp_path)
    corrections = make_bulk_responses(
        spark, (1, n_stored, n_stored // 100), "2025-02-05"
    )
    store.merge(corrections.withColumn("fecha", lit("?")))
    assert (
        before < data_files(tmp_path)
        and count_parquet_rows(tmp_path, data_files(tmp_path) - before) == 200
    )
    assert (store.clean().count(), store.quarantine().count()) == (n_stored - 100, 100)


def test_repeated_upserts_bound_part_count_and_keep_latest_row_per_key(spark, tmp_path):
    tables, expected, rng = TableSet(spark, str(tmp_path)), {}, random.Random(1)

    def make_df(keys, version):
        columns = {"key": pa.array(keys, pa.string()), "turn": [version] * len(keys)}
        return spark.createDataFrame(pa.table(columns))

    for version in range(12):
        removed = rng.sample([None, "", *"abcdefgh"], 4)
        expected = {key: value for key, value in expected.items() if key not in removed}
        expected |= dict.fromkeys(removed[:3], version)
        change = tables.upsert(
            "t", "key", make_df(removed, version), make_df(removed[:3], version)
        )
        tables.commit({"t": change})
        assert to_sorted_tuples(
            TableSet(spark, str(tmp_path)).read("t")
        ) == to_sorted_tuples(expected.items())
    assert len(list((tmp_path / "t").iterdir())) <= 6


def test_small_batch_pushes_key_filter_down_to_scan(spark, tmp_path, capsys):
    store = ResponseStore(spark, str(tmp_path))
    store.rebuild(make_raw_rows(spark, {}, {}, {}))
    store.merge(make_raw_rows(spark, {"_ingest_ts": "2026"}))
    filtered_df = prefilter_by_keys(
        store.clean(), make_raw_rows(spark, {}, {}), "id_respuesta"
    )
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(id_respuesta, [R1,R2])]" in capsys.readouterr().out


def test_new_responses_are_appended_exactly_once_after_interruption(spark, tmp_path):
    ResponseStore(spark, str(tmp_path)).rebuild(make_raw_rows(spark, {}))
    before = data_files(tmp_path / "clean_encuestas")
    batch_df = make_raw_rows(spark, {}, {}, {"_ingest_ts": "2025-05-01"})
    for is_recorded in (False, True):
        with stopping(TableSet, "_record", after=is_recorded):
            ResponseStore(spark, str(tmp_path)).merge(batch_df)
    assert get_response_layers(ResponseStore(spark, str(tmp_path))) == [
        (f"R{n}", "clean") for n in (1, 2, 3)
    ]
    assert before < data_files(tmp_path / "clean_encuestas")


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        ("_prepare", [("R1", "clean"), ("R2", "quarantine")]),
        ("_publish", [("R1", "quarantine"), ("R2", "clean")]),
    ],
)
def test_interrupted_merge_is_atomic_across_tables(spark, tmp_path, step, expected):
    def make_log_overwrites(n_rows):
        return {
            name: TableOverwrite(spark.range(n_rows)) for name in ("log", "other_log")
        }

    store = ResponseStore(spark, str(tmp_path))
    store.rebuild(make_raw_rows(spark, {}, {"fecha": None}), make_log_overwrites(1))
    updates_df = make_raw_rows(spark, {"fecha": None}, {}).withColumn(
        "_ingest_ts", lit("2025-05-01")
    )
    with stopping(TableSet, step, at_call=2):
        store.merge(updates_df, make_log_overwrites(2))
    store = ResponseStore(spark, str(tmp_path))
    assert get_response_layers(store) == expected
    assert {store.tables.read(name).count() for name in make_log_overwrites(0)} == {
        1 + (step == "_publish")
    }


def test_running_totals_accumulate_across_days(spark):
    timestamps = [
        "",
        "2025-01-01",
        "2025-01-01T09",
        "2025-01-02T08",
        "2025-01-02T09",
        "2025-03-01",
        "x",
    ]
    loads = spark.createDataFrame(
        [(ts, 2**n) for n, ts in enumerate(timestamps)], ["_ingest_ts", "n"]
    )
    totals = with_running_totals(loads, {"n": "so_far"}).drop("n")
    assert to_sorted_tuples(totals) == to_sorted_tuples(
        (ts, 2 ** (n + 1) - 1) for n, ts in enumerate(timestamps)
    )


def test_catch_up_adds_late_loads_and_rows_to_monthly_table(spark, tmp_path):
    def catch_up_and_get_ids(*rows):
        month_refresh.catch_up(
            make_raw_rows(spark, *rows), TableSet(spark, str(tmp_path))
        )
        stored_df = TableSet(spark, str(tmp_path)).read(month_refresh.MONTHLY_TABLE)
        return sorted(
            key for (key,) in to_sorted_tuples(stored_df.select("id_respuesta"))
        )

    initial_rows = [
        {"_ingest_ts": "2"},
        {"_ingest_ts": "3"},
        {"_ingest_ts": "3", "fecha": None},
    ]
    assert catch_up_and_get_ids(*initial_rows) == ["R1", "R2"]
    # The late-arriving valid version of R3 is older than the invalid one, so R3 remains excluded.
    late_rows = [
        {"_ingest_ts": "1"},
        {"_ingest_ts": "3"},
        {"_ingest_ts": "1", "id_respuesta": "R3"},
    ]
    assert catch_up_and_get_ids(*initial_rows, *late_rows) == ["R1", "R2", "R4", "R5"]


def test_unqualified_local_path_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="each executor"):
        filesystem.qualify_path(spark, "/data/out")
    assert filesystem.qualify_path(spark, "file:/mnt/out/") == "file:/mnt/out"


def test_backfill_resumes_after_interruption(spark, odd_dir, tmp_path):
    raw_df = inputs.raw(spark, odd_dir)
    with stopping(ResponseStore, "add", at_call=3):
        backfill(raw_df, ResponseStore(spark, str(tmp_path)), rows_per_commit=1)
    store = ResponseStore(spark, str(tmp_path))
    ledger_rows = to_sorted_tuples(store.tables.read(LEDGER_TABLE))
    assert len(ledger_rows) == 2
    assert ledger_rows[-1][-2:] == (store.clean().count(), store.quarantine().count())

    assert_same_rows(
        backfill(raw_df, store), run_sql(odd_dir, layers.SURVEY_LOAD_BACKFILL_SQL)
    )
    expected = run_sql(odd_dir, streams.STREAM_SURVEY_UPSERT_SQL)
    assert_same_rows(store.responses().select(*expected.column_names), expected)
    written_files = data_files(tmp_path)
    backfill(raw_df, store)
    assert data_files(tmp_path) == written_files


def test_month_refresh_clears_stale_partitions_and_skips_unaffected_ones(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    folder = tmp_path / month_refresh.MONTHLY_TABLE
    initial_df = make_raw_rows(
        spark, {"fecha": "1/1/2025"}, {"fecha": "1/2/2025"}, {"fecha": "1/3/2025"}
    )
    month_refresh.overwrite_monthly_tables(initial_df, tables)
    before = data_files(folder)
    updates_df = make_raw_rows(spark, {"fecha": "1/4/2025"}, {"fecha": "?"})
    load_df = updates_df.withColumn("_ingest_ts", lit("2026"))
    reconciliation_df = month_refresh.refresh_months(load_df, tables)
    assert [row[1:] for row in to_sorted_tuples(reconciliation_df)] == [
        (1, 0, 1, 0, True),
        (1, 0, 1, 0, True),
        (1, 0, 0, 1, False),
        (0, 1, 0, 1, True),
    ]
    stored_df = spark.read.parquet(str(folder)).select("id_respuesta", month("fecha"))
    assert to_sorted_tuples(stored_df) == [("R1", 4), ("R3", 3)]
    after = data_files(folder)
    assert {path.split("/")[0] for path in before & after} == {"_mes=2025-03"}
    assert month_refresh.refresh_months(load_df, tables).filter("rewritten").isEmpty()
    assert data_files(folder) == after


def test_date_replay_moves_recovered_rows_out_of_quarantine_once(spark, tmp_path):
    store = ResponseStore(spark, str(tmp_path))
    rows = [
        {"fecha": "12/25/2024", "tienda": "MÁLAGA"},
        {"fecha": "45658", "satisfaccion": "0"},
    ]
    store.rebuild(make_raw_rows(spark, *rows, {"fecha": "ayer"}))
    assert replay_dates(store).count() == 2
    day = col("fecha").cast("date").cast("string")
    assert to_sorted_tuples(store.clean().select(day, "satisfaccion", "tienda")) == [
        ("2024-12-25", 7, "malaga")
    ]
    assert to_sorted_tuples(store.quarantine().select(day, "_quarantine_reason")) == [
        ("2025-01-01", "satisf_fuera_rango"),
        (None, "fecha_invalida"),
    ]
    written_files = data_files(tmp_path)
    assert replay_dates(store).isEmpty() and data_files(tmp_path) == written_files
