"""Command-line interface with one subcommand per job, plus one to run any built-in query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sondera import queries
from sondera.plans import (
    ingest,
    month_refresh,
    note_store,
    site_index,
    site_update,
    wiki_publish,
)
from sondera.plans.backfill import backfill
from sondera.plans.date_replay import replay_dates
from sondera.plans.drop_upsert import upsert_drops
from sondera.plans.key_sketches import update_key_sketches
from sondera.plans.refresh import run_full_refresh, publish_history, publish_layers
from sondera.plans.response_store import ResponseStore
from sondera.plans.site_build import SiteOptions, build_site
from sondera.queries.inputs import RUN_TIME_CONF
from sondera.runtime import by_default
from sondera.schema import (
    CHANGES_SCHEMA,
    CLEAN_TABLE,
    INGEST_TS,
    QUARANTINE_TABLE,
    RAW_TABLE,
)
from sondera.session import build_spark_session
from sondera.sinks.table_set import TableSet
from sondera.sinks.tables import Warehouse
from sondera.site import ignore, links, notes
from sondera.sources.folders import list_files
from sondera.sources.note_folder import check_ignored_files
from sondera.sources.tables import infer_raw_schema, read_table, stream_table
from sondera.streaming import monitors, responses
from sondera.streaming.control import drain_and_stop
from sondera.streaming.drops import ingest_arriving_drops
from sondera.streaming.tags import maintain_tag_counts
from sondera.surveys.loads import estimate_running_distinct_keys

_SURVEY_STREAMS = {
    "layers": responses.maintain_layers,
    "trend": responses.maintain_channel_trend,
    "load-quality": monitors.monitor_load_quality,
    "shop-weeks": monitors.monitor_shop_weeks,
}

# Each command parameter maps to the option of the same name; options with no default are required.
_OPTIONS = {
    "drops": {"help": "folder of CSV drops"},
    "workbooks": {"help": "folder of supplied workbooks"},
    "source": {"help": "folder of Markdown notes"},
    "data": {"help": "folder of input tables, each stored as <name>.parquet"},
    "output": {"help": "folder to write to"},
    "store": {"help": "folder of the tables that are kept current"},
    "run_time": {
        "help": "ISO; now if absent",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "every": {
        "help": "interval such as '1 minute'; if absent, catch up and stop",
        "default": None,
    },
    "policy": {"choices": notes.POLICIES, "default": notes.REMOVE_DRAFTS},
    "link_strategy": {"choices": links.STRATEGIES, "default": "shortest"},
    "exclude": {
        "help": "globs to leave out, besides .gitignore",
        "nargs": "*",
        "default": None,
    },
    "index": {"help": "folder of the search index and the edge table"},
    "text": {"help": "words, '#tag' or '#tag words'"},
    "table": {"choices": list(_SURVEY_STREAMS)},
    "name": {
        "choices": list(queries.catalog()),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def _refresh(
    spark: SparkSession, drops: str, workbooks: str, output: str, run_time: datetime
) -> None:
    """Run a full refresh of the workbooks, raw, clean and quarantine tables, and both reports."""
    run_full_refresh(spark, drops, workbooks, output, run_time)


def _convert_drops(spark: SparkSession, drops: str, output: str) -> None:
    """Convert each valid CSV drop to a workbook."""
    ingest.convert_drops(drops, Warehouse(spark, output)).manifest.groupBy(
        "status"
    ).count().show()


def _ingest_drops(
    spark: SparkSession, drops: str, output: str, run_time: datetime
) -> None:
    """Ingest CSV drops, overwriting the raw table."""
    ingest.ingest_drops(drops, Warehouse(spark, output), run_time)


def _ingest_workbooks(
    spark: SparkSession, workbooks: str, output: str, run_time: datetime
) -> None:
    """Ingest workbooks, overwriting the raw table."""
    ingest.ingest_workbooks(workbooks, Warehouse(spark, output), run_time)


def _clean(spark: SparkSession, data: str, output: str) -> None:
    """Rebuild the clean and quarantine tables from the raw table."""
    publish_layers(read_table(spark, data, RAW_TABLE), Warehouse(spark, output))


def _history(spark: SparkSession, data: str, output: str) -> None:
    """Rebuild the history table, which holds every version of each response."""
    publish_history(read_table(spark, data, RAW_TABLE), Warehouse(spark, output))


def _sketch_loads(spark: SparkSession, data: str, store: str) -> None:
    """Build key sketches for new loads and show the latest approximate distinct response counts."""
    sketches = update_key_sketches(
        read_table(spark, data, RAW_TABLE), TableSet(spark, store)
    )
    estimate_running_distinct_keys(sketches).orderBy(INGEST_TS, ascending=False).show()


def _export_batches(spark: SparkSession, data: str, output: str) -> None:
    """Write the raw table as one typed workbook per batch."""
    ingest.export_batches(read_table(spark, data, RAW_TABLE), output)


def _backfill(spark: SparkSession, data: str, store: str) -> None:
    """Backfill a store's clean and quarantine tables with missing loads from the raw table."""
    raw_df = read_table(spark, data, RAW_TABLE)
    backfill(raw_df, ResponseStore(spark, store)).show()


def _upsert_drops(
    spark: SparkSession, drops: str, store: str, run_time: datetime
) -> None:
    """Upsert CSV drops into a store as its latest load."""
    transitions_df = upsert_drops(drops, ResponseStore(spark, store), run_time)
    transitions_df.groupBy("layer_before", "layer_after").count().show()


def _replay_dates(spark: SparkSession, store: str) -> None:
    """Release quarantined responses whose dates can be parsed with additional formats."""
    replay_dates(ResponseStore(spark, store)).groupBy(
        "spelling", "released"
    ).count().show()


def _export_store(spark: SparkSession, store: str, output: str) -> None:
    """Overwrite plain copies of a store's clean and quarantine tables for other tools to read."""
    tables = TableSet(spark, store)
    warehouse = Warehouse(spark, output)
    for name in (CLEAN_TABLE, QUARANTINE_TABLE):
        warehouse.replace(name, tables.read(name))


def _refresh_months(spark: SparkSession, data: str, store: str) -> None:
    """Refresh the month-partitioned clean layer up to the latest load."""
    raw_df = read_table(spark, data, RAW_TABLE)
    month_refresh.catch_up(raw_df, TableSet(spark, store)).filter("rewritten").show()


def _build_site(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    policy: str,
    link_strategy: str,
    exclude: Sequence[str] | None,
) -> None:
    """Build the pages table, the content index and the listings of a documentation site."""
    options = SiteOptions(
        policy=policy, link_strategy=link_strategy, ignore_patterns=exclude
    )
    build_site(spark, source, output, run_time, options=options)


def _update_site(
    spark: SparkSession, data: str, store: str, run_time: datetime
) -> None:
    """Apply file changes to a stored site, building it from the note files on the first run."""
    tables = TableSet(spark, store)
    if site_update.FILES_TABLE not in tables:
        site_update.build_stored_site(
            read_table(spark, data, "note_files"), tables, run_time
        )
    outcomes_df = site_update.update_site(
        read_table(spark, data, "note_changes"), tables, run_time
    )
    outcomes_df.groupBy("outcome").count().show()


def _check_site(spark: SparkSession, source: str, output: str) -> None:
    """Find dead links, broken embeds, cycles, URL collisions and unused attachments."""
    wiki_publish.check_site(spark, source, output).groupBy("problem").count().show()


def _expand_embeds(spark: SparkSession, source: str, output: str) -> None:
    """Write the published notes with embedded notes, sections and blocks expanded inline."""
    embeds_df = wiki_publish.expand_embeds(
        wiki_publish.read_wiki(spark, source), output
    )
    embeds_df.groupBy("status").count().show()


def _explain_ignored(
    spark: SparkSession, source: str, output: str, exclude: Sequence[str] | None
) -> None:
    """Write the ignore rule that excludes each file, if any, to a new Parquet folder."""
    patterns = ignore.COMMON_IGNORE_PATTERNS if exclude is None else exclude
    check_ignored_files(list_files(spark, source), patterns).write.parquet(output)


def _index_site(spark: SparkSession, data: str, index: str) -> None:
    """Rebuild the search index and the edge table from a site's pages."""
    pages_df = read_table(spark, data, "site_pages")
    site_index.store_postings(pages_df, index)
    site_index.store_edges(pages_df, index)


def _search(spark: SparkSession, text: str, data: str, index: str) -> None:
    """Search a stored index and show the matching pages."""
    site_index.search_index(text, read_table(spark, data, "site_pages"), index).show(
        truncate=False
    )


def _merge_notes(spark: SparkSession, data: str, store: str) -> None:
    """Merge file changes into the notes table, building it from the note files on the first run."""
    tables = TableSet(spark, store)
    if note_store.NOTES_TABLE not in tables:
        note_store.store_notes(read_table(spark, data, "note_files"), tables)
    outcomes_df = note_store.merge_changes(
        read_table(spark, data, "note_changes"), tables
    )
    outcomes_df.groupBy("outcome").count().show()


def _await_query(query: StreamingQuery, every: str | None) -> None:
    if every:
        query.awaitTermination()
    else:
        drain_and_stop(query)


def _stream_drops(
    spark: SparkSession, drops: str, store: str, every: str | None
) -> None:
    """Append CSV drops to a raw table as they arrive."""
    _await_query(
        ingest_arriving_drops(spark, drops, store, every, backlog_only=not every), every
    )


def _stream_surveys(
    spark: SparkSession, table: str, data: str, store: str, every: str | None
) -> None:
    """Incrementally update a table as files are added to the raw table."""
    raw_stream = stream_table(spark, data, RAW_TABLE, infer_raw_schema(spark, data))
    _await_query(_SURVEY_STREAMS[table](raw_stream, store, every), every)


def _stream_tag_counts(
    spark: SparkSession, data: str, store: str, every: str | None
) -> None:
    """Incrementally update the count of published notes per tag as file changes arrive."""
    changes_stream = stream_table(spark, data, "note_changes", CHANGES_SCHEMA)
    files_df = read_table(spark, data, "note_files")
    _await_query(maintain_tag_counts(files_df, changes_stream, store, every), every)


def _run_query(
    spark: SparkSession, name: str, data: str, output: str, run_time: datetime
) -> None:
    """Run a built-in query and write its result to a new Parquet folder."""
    with by_default(spark, RUN_TIME_CONF, run_time.isoformat()):
        queries.catalog()[name](spark, data).write.parquet(output)


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in queries.catalog().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


_COMMANDS: dict[str, Callable[..., None]] = {
    "refresh": _refresh,
    "convert-drops": _convert_drops,
    "ingest-drops": _ingest_drops,
    "ingest-workbooks": _ingest_workbooks,
    "clean": _clean,
    "history": _history,
    "sketch-loads": _sketch_loads,
    "export-batches": _export_batches,
    "backfill": _backfill,
    "upsert-drops": _upsert_drops,
    "replay-dates": _replay_dates,
    "export-store": _export_store,
    "refresh-months": _refresh_months,
    "build-site": _build_site,
    "update-site": _update_site,
    "check-site": _check_site,
    "expand-embeds": _expand_embeds,
    "explain-ignored": _explain_ignored,
    "index-site": _index_site,
    "search": _search,
    "merge-notes": _merge_notes,
    "stream-drops": _stream_drops,
    "stream-surveys": _stream_surveys,
    "stream-tags": _stream_tag_counts,
    "query": _run_query,
    "list": _list_queries,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sondera", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters:
            if option := _OPTIONS.get(parameter):
                flag = "--" + parameter.replace("_", "-")
                subparser.add_argument(flag, required="default" not in option, **option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    kwargs = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[kwargs.pop("command")]
    if "run_time" in kwargs:
        kwargs["run_time"] = kwargs["run_time"] or datetime.now(UTC)
    if "spark" in inspect.signature(handler).parameters:
        kwargs["spark"] = SparkSession.getActiveSession() or build_spark_session()
    handler(**kwargs)
