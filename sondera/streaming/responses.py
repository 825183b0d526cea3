"""Maintain tables that reflect the latest version of each response in a stream of raw survey rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from sondera.functions.dates import month_start
from sondera.functions.numbers import round_half_even
from sondera.functions.text import fold
from sondera.operators.conform import union_by_name
from sondera.operators.merge import merge_versions
from sondera.plans.response_store import ResponseStore, prepare_responses
from sondera.schema import FULL_VERSION_COLUMNS, KEY, QUARANTINE_REASON
from sondera.sinks.table_set import TableOverwrite, TableSet
from sondera.streaming.control import (
    start_foreach_batch,
    get_checkpoint_location,
    start,
)
from sondera.surveys.cleaning import DATE, clean_score
from sondera.surveys.indicators import (
    merge_totals,
    signed_totals,
    mean_from_totals,
    no_answers_from_totals,
)

TREND_TABLE = "channel_monthly_trend"

# Stores each response's latest contribution to the trend, so that a correction can retract it.
CONTRIBUTIONS_TABLE = "trend_contributions"


def maintain_layers(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the clean and quarantine tables of a ``ResponseStore``.

    Rows may arrive out of order: an older version never replaces a newer one.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ResponseStore(batch_df.sparkSession, folder).add(batch_df)

    return start(raw, process_batch, get_checkpoint_location(folder, "layers"), every)


def update_channel_trend(raw: DataFrame, tables: TableSet) -> None:
    """Apply a batch of raw rows to the trend, retracting the versions they supersede.

    The trend is updated incrementally, so a batch's write volume is independent of the number of
    existing responses. A small batch also reads only the row groups that contain its keys.
    """
    incoming_df = prepare_responses(raw).select(
        KEY,
        *FULL_VERSION_COLUMNS,
        when(isnull(QUARANTINE_REASON), month_start(DATE)).alias("mes"),
        fold("canal").alias("canal"),
        clean_score().alias("satisfaccion"),
    )
    existing_df = tables.read(CONTRIBUTIONS_TABLE, like=incoming_df)
    merge_result = merge_versions(existing_df, incoming_df, [KEY], FULL_VERSION_COLUMNS)
    deltas_df = union_by_name(
        df.filter(isnotnull("mes")).select("mes", "canal", *signed_totals(lit(sign)))
        for df, sign in ((merge_result.accepted, 1), (merge_result.displaced, -1))
    )
    trend_df = (
        union_by_name([tables.read(TREND_TABLE, like=deltas_df), deltas_df])
        .groupBy("mes", "canal")
        .agg(*merge_totals())
        .filter(col("encuestas") > 0)
        .withColumn("n_nsnc", no_answers_from_totals())
        .withColumn("media_satisf", round_half_even(mean_from_totals(), 2))
    )
    contributions_upsert = tables.upsert(
        CONTRIBUTIONS_TABLE, KEY, merge_result.displaced, merge_result.accepted
    )
    tables.commit(
        {
            CONTRIBUTIONS_TABLE: contributions_upsert,
            TREND_TABLE: TableOverwrite(trend_df),
        }
    )


def maintain_channel_trend(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains monthly volume and satisfaction per channel in ``TREND_TABLE``."""
    return start_foreach_batch(raw, update_channel_trend, folder, TREND_TABLE, every)
