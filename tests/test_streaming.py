"""Tests for streaming jobs with out-of-order batches and interruptions before checkpointing."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sondera.plans.response_store import ResponseStore
from sondera.queries import inputs, streams
from sondera.schema import CHANGES_SCHEMA, RAW_SCHEMA
from sondera.sinks.table_set import TableSet
from sondera.sources.tables import stream_table
from sondera.streaming import control, drops, monitors, responses, tags
from sondera.streaming.control import drain_and_stop
from tests.brute_force import notes as plain_notes
from tests.brute_force import surveys as plain
from tests.support import (
    HEADER,
    assert_same_rows,
    read_file_contents,
    load,
    make_raw_rows,
    run_sql,
    stopping,
    to_sorted_tuples,
    write_files,
)


def feed_stream_in_batches(spark, table, schema, folder, start_query):
    """Stream a table as three files, interrupting the query just after it applies the second."""
    (folder / "input.parquet").mkdir()
    stream = stream_table(spark, str(folder), "input", schema)
    for batch_index in range(3):
        rows = table.take(list(range(batch_index, len(table), 3)))
        pq.write_table(rows, folder / "input.parquet" / f"{batch_index}.parquet")
        if batch_index == 1:
            with stopping(
                TableSet, "commit", after=True, seen_as=StreamingQueryException
            ):
                drain_and_stop(start_query(stream))
        drain_and_stop(start_query(stream))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (responses.maintain_layers, None, streams.STREAM_SURVEY_UPSERT_SQL),
        (
            responses.maintain_channel_trend,
            responses.TREND_TABLE,
            streams.STREAM_CHANNEL_MONTHLY_TREND_SQL,
        ),
        (
            monitors.monitor_load_quality,
            monitors.MONITOR_TABLE,
            streams.STREAM_LOAD_QUALITY_MONITOR_SQL,
        ),
        (
            monitors.monitor_shop_weeks,
            monitors.ALERT_TABLE,
            streams.STREAM_SHOP_WEEK_ALERTS_SQL,
        ),
    ],
    ids=["layers", "trend", "load_quality", "shop_weeks"],
)
def test_survey_streams_match_batch_result(
    spark, odd_dir, tmp_path, job, table, statement
):
    output = str(tmp_path / "output")
    raw = pq.read_table(f"{odd_dir}/raw_encuestas.parquet")
    feed_stream_in_batches(
        spark, raw, RAW_SCHEMA, tmp_path, lambda stream: job(stream, output)
    )
    store = ResponseStore(spark, output)
    stored_df = store.tables.read(table) if table else store.responses()
    expected = run_sql(odd_dir, statement)
    assert len(expected) > 0
    assert_same_rows(stored_df.select(*expected.column_names), expected)


def test_late_arriving_score_clears_alert(spark, tmp_path):
    output = str(tmp_path / "output")
    alert_counts = []
    for rows in (
        [{"satisfaccion": "4"}] * 3,
        [{"id_respuesta": "tardía", "satisfaccion": "10"}],
    ):
        make_raw_rows(spark, *rows).write.mode("append").parquet(
            str(tmp_path / "input.parquet")
        )
        stream = stream_table(spark, str(tmp_path), "input", RAW_SCHEMA)
        drain_and_stop(monitors.monitor_shop_weeks(stream, output))
        alert_counts.append(TableSet(spark, output).read(monitors.ALERT_TABLE).count())
    assert alert_counts == [1, 0]


def expected_tag_counts(data_dir):
    files = plain_notes.apply_changes(
        load(data_dir, "note_files"), load(data_dir, "note_changes")
    )
    return plain_notes.tag_counts(plain_notes.parse_notes(files))


def test_tag_counts(spark, data_dir):
    assert_same_rows(
        streams.stream_note_tag_counts(spark, data_dir), expected_tag_counts(data_dir)
    )


def test_tag_counts_with_out_of_order_changes(spark, odd_dir, tmp_path):
    output = str(tmp_path / "output")
    files = inputs.note_files(spark, odd_dir)
    changes = pq.read_table(f"{odd_dir}/note_changes.parquet")
    job = partial(tags.maintain_tag_counts, files, folder=output)
    feed_stream_in_batches(spark, changes, CHANGES_SCHEMA, tmp_path, job)
    assert_same_rows(
        TableSet(spark, output).read(tags.TAG_COUNTS_TABLE),
        expected_tag_counts(odd_dir),
    )


def test_every_drop_is_ingested_exactly_once(spark, data_dir, tmp_path):
    files = read_file_contents(data_dir, "csv_drops")
    output = str(tmp_path / "output")
    for batch_index in range(2):
        new_files = dict(list(files.items())[batch_index::2])
        folder = write_files(tmp_path / "drops", new_files)
        if batch_index == 1 and new_files:
            for path in new_files:
                os.utime(tmp_path / "drops" / path, (0, 0))
            # If Spark skips any files, the pass that loads them is interrupted; otherwise the stream is.
            expected_errors = (InterruptedError, StreamingQueryException)
            with stopping(
                drops, "replace_parquet", after=True, seen_as=expected_errors
            ):
                drain_and_stop(drops.ingest_arriving_drops(spark, folder, output))
        drain_and_stop(drops.ingest_arriving_drops(spark, folder, output))

    def build_expected_row(path):
        status, _, _, records = plain.validate_drop(files[path])
        rows = list(map(plain.typed, records)) if status == "accepted" else []
        null_counts = (
            sum(row[name] is None for row in rows) for name in ("fecha", "satisfaccion")
        )
        return (
            path,
            status,
            len(rows),
            len({row["id_respuesta"] for row in rows} - {None}),
            *null_counts,
        )

    expected = [build_expected_row(path) for path in files if path.endswith(".csv")]
    assert_same_rows(drops.get_ingest_status(spark, output), expected)


def test_backlog_is_ingested_in_bounded_batches_despite_interruptions(spark, tmp_path):
    valid_csv = f"{HEADER}\n1/1/2025;A"
    output = str(tmp_path / "output")
    files = dict.fromkeys(
        ["a.csv", "b [1].csv", "x=1/c.csv", "_d.csv", "_e=1.csv"], valid_csv
    )
    folder = write_files(tmp_path / "drops", files | {"empty.csv": ""})
    ingest = partial(
        drops.ingest_arriving_drops, spark, folder, output, files_per_batch=2
    )
    for at_call, expected_error in (
        (3, InterruptedError),
        (5, StreamingQueryException),
    ):
        with stopping(
            drops, "replace_parquet", at_call, after=True, seen_as=expected_error
        ):
            drain_and_stop(ingest())
    drain_and_stop(ingest())
    status = drops.get_ingest_status(spark, output).select("file_path", "n_rows")
    assert to_sorted_tuples(status) == to_sorted_tuples(
        [*((path, 1) for path in files), ("empty.csv", 0)]
    )
    batch_counts_df = (
        spark.read.parquet(f"{output}/drop_manifest.parquet")
        .groupBy(drops.ARRIVAL)
        .count()
    )
    batch_sizes = dict(to_sorted_tuples(batch_counts_df))
    assert {-2, -1, 0, 1} <= set(batch_sizes) and max(batch_sizes.values()) == 2


def arrival_sizes(spark, output):
    manifest = spark.read.parquet(f"{output}/drop_manifest.parquet")
    return dict(to_sorted_tuples(manifest.groupBy(drops.ARRIVAL).count()))


def make_single_row_drops(names):
    return dict.fromkeys((f"{name}.csv" for name in names), f"{HEADER}\n1/1/2025;A")


def test_ingest_avoids_one_task_per_file_and_preserves_session_conf(spark, tmp_path):
    folder = write_files(tmp_path / "drops", make_single_row_drops(range(200)))
    output = str(tmp_path / "output")
    original_conf = spark.conf.getAll
    query = drops.ingest_arriving_drops(spark, folder, output)
    active_query_ids = [active.id for active in spark.streams.active]
    drain_and_stop(query)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 20
    assert arrival_sizes(spark, output) == {0: 200}
    assert query.id in active_query_ids and spark.conf.getAll == original_conf


def test_folder_is_not_relisted_until_backlog_is_ingested(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path / "drops", make_single_row_drops(range(11)))
    output = str(tmp_path / "output")
    original_write = drops.replace_parquet

    def add_late_drop_and_write(df, location):
        if location.endswith(f"{drops.ARRIVAL}=0"):
            write_files(tmp_path / "drops", make_single_row_drops(["late"]))
        return original_write(df, location)

    monkeypatch.setattr(drops, "replace_parquet", add_late_drop_and_write)
    drain_and_stop(
        drops.ingest_arriving_drops(spark, folder, output, files_per_batch=10)
    )
    assert arrival_sizes(spark, output) == {0: 10, 1: 1, 2: 1}


def test_backlog_only_stream_resumes_after_interruption_and_terminates(spark, tmp_path):
    folder = write_files(tmp_path / "drops", make_single_row_drops("abc"))
    output = str(tmp_path / "output")
    ingest = partial(
        drops.ingest_arriving_drops,
        spark,
        folder,
        output,
        files_per_batch=2,
        backlog_only=True,
    )
    with stopping(
        drops, "replace_parquet", 3, after=True, seen_as=StreamingQueryException
    ):
        drain_and_stop(ingest())
    write_files(tmp_path / "drops", make_single_row_drops("d"))
    os.utime(tmp_path / "drops" / "d.csv", (0, 0))
    assert ingest().awaitTermination(300)
    status = drops.get_ingest_status(spark, output).select("file_path", "n_rows")
    assert to_sorted_tuples(status) == [
        (path, 1) for path in make_single_row_drops("abcd")
    ]
    assert arrival_sizes(spark, output) == {0: 2, 1: 2}


def test_stream_source_inherits_session_conf_and_falls_back_to_defaults(spark):
    session, source_conf = spark.newSession(), {}
    session_conf = {"spark.task.maxFailures": "7", "source.colour": "red"}
    for key, value in session_conf.items():
        # SparkSession.builder sets core configs the same way when it reuses an existing session.
        session._jsparkSession.sessionState().conf().setConfString(key, value)

    def read_source(source_session):
        source_conf.update(source_session.conf.getAll)
        return source_session.readStream.format("rate").load()

    stream = control.open_stream(
        session, read_source, {"source.colour": "blue", "source.size": "2"}
    )
    assert stream.isStreaming and stream.sparkSession is session
    assert source_conf.items() >= (session_conf | {"source.size": "2"}).items()
    assert session.conf.get("source.size", None) is None
