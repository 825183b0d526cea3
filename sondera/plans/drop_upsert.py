"""Upsert a batch of CSV drops into the stored clean and quarantine tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sondera.operators.merge import STORED
from sondera.plans.ingest import DROP_MANIFEST
from sondera.plans.response_store import ResponseStore
from sondera.schema import KEY, SOURCE_FILE
from sondera.sinks.table_set import TableOverwrite
from sondera.sources import csv_drops
from sondera.sources.records import collect_extra_headers, build_raw_layer
from sondera.surveys.cleaning import clean_score, layer, cast_for_export


def upsert_drops(
    drop_folder: str, store: ResponseStore, run_time: datetime
) -> DataFrame:
    """Upsert the drops as the latest load; return each response's layer and score before and after.

    An invalid resend removes the existing clean row and a valid one removes the quarantined row.
    Rejected files are skipped and listed in the store's manifest table.
    """
    files = csv_drops.find_drops(store.tables.spark, drop_folder)
    manifest = csv_drops.drop_manifest(files)
    extra_headers = collect_extra_headers(csv_drops.accepted(manifest))
    raw = build_raw_layer(
        csv_drops.read_drop_records(files, manifest), run_time, extra_headers
    )
    manifest_changes = {
        DROP_MANIFEST: TableOverwrite(manifest.select(*csv_drops.VERDICT))
    }
    return store.merge(
        cast_for_export(raw), manifest_changes, overrule=True
    ).pairs.select(
        KEY,
        col(STORED)["layer"].alias("layer_before"),
        layer().alias("layer_after"),
        col(STORED)["satisfaccion"].alias("score_before"),
        clean_score().alias("score_after"),
        SOURCE_FILE,
    )
