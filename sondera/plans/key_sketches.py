"""Persist a key sketch for every load, so that no load has to be read twice."""

from pyspark.sql import DataFrame

from sondera.schema import INGEST_TS
from sondera.sinks.table_set import TableOverwrite, TableSet
from sondera.surveys.loads import build_key_sketches, filter_by_loads

SKETCH_TABLE = "load_key_sketches"


def update_key_sketches(raw: DataFrame, tables: TableSet) -> DataFrame:
    """Build sketches for the loads in ``raw`` that have none yet, and return all stored sketches."""
    stored = tables.read(SKETCH_TABLE, like=build_key_sketches(raw))
    pending_loads = (
        raw.select(INGEST_TS).distinct().join(stored, INGEST_TS, "left_anti")
    )
    new_sketches = build_key_sketches(filter_by_loads(raw, pending_loads))
    tables.commit({SKETCH_TABLE: TableOverwrite(stored.unionByName(new_sketches))})
    return tables.read(SKETCH_TABLE)
