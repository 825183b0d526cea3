"""Streaming monitors that alert on malformed exports and low shop scores in raw survey rows."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from sondera.functions.dates import month_label
from sondera.functions.text import is_blank
from sondera.runtime import materialize
from sondera.schema import KEY, INGEST_TS, QUARANTINE_REASON, get_file_key_columns
from sondera.sinks.table_set import TableOverwrite, TableSet, get_partition_values
from sondera.streaming.control import start_foreach_batch
from sondera.surveys.audits import row_bitmap, row_block
from sondera.surveys.cleaning import (
    BLANK_KEY,
    INVALID_DATE,
    OUT_OF_RANGE,
    select_clean_rows,
    standard_rules,
    validate,
)

MONITOR_TABLE = "load_quality"
SEEN_ROWS_TABLE = "load_quality_rows"
ALERT_TABLE = "shop_week_alerts"

LOAD_MONTH = "_load_month"

_RULE_COUNTERS = {
    INVALID_DATE: "n_bad_date",
    OUT_OF_RANGE: "n_bad_score",
    BLANK_KEY: "n_no_key",
}


def _load_month() -> Column:
    month = nullif(regexp_extract(INGEST_TS, r"\A\d{4}-\d\d", 0), lit(""))
    return coalesce(month, lit("undated"))


def update_load_quality(
    raw: DataFrame, tables: TableSet, max_failing: float = 0.5
) -> None:
    """Merge a batch of raw rows into the per-file validation failure counts.

    Processed rows are tracked in bitmaps, using a few bits per row. Updates are idempotent: a row
    redelivered months later or in a replayed micro-batch sets the same bits and is counted once.
    """
    count_conditions = {
        "n_rows": lit(True),
        **{_RULE_COUNTERS[rule.name]: rule.fails for rule in standard_rules()},
        "n_failing": isnotnull(QUARANTINE_REASON),
    }
    file_keys = [LOAD_MONTH, *get_file_key_columns(raw.columns)]
    batch_bitmaps_df = materialize(
        validate(raw)
        .withColumns({LOAD_MONTH: _load_month(), "block": row_block()})
        .groupBy(*file_keys, "block")
        .agg(
            *(
                row_bitmap(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    months = get_partition_values(batch_bitmaps_df, LOAD_MONTH)
    merged_bitmaps_df = (
        tables.read(SEEN_ROWS_TABLE, like=batch_bitmaps_df)
        .filter(col(LOAD_MONTH).isin(months))
        .unionByName(batch_bitmaps_df)
        .groupBy(*file_keys, "block")
        .agg(*(bit_or(name).alias(name) for name in count_conditions))
    )
    metrics_df = (
        merged_bitmaps_df.groupBy(*file_keys)
        .agg(*(F.sum(bit_count(name)).alias(name) for name in count_conditions))
        .withColumn("alert", col("n_failing") > col("n_rows") * max_failing)
    )
    tables.commit(
        {
            SEEN_ROWS_TABLE: TableOverwrite(merged_bitmaps_df, LOAD_MONTH, months),
            MONITOR_TABLE: TableOverwrite(metrics_df, LOAD_MONTH, months),
        }
    )


def monitor_load_quality(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains per-file rule failure counts in ``MONITOR_TABLE``."""
    return start_foreach_batch(raw, update_load_quality, folder, MONITOR_TABLE, every)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Spark's stateful deduplication has no map-side step, so a heavily duplicated row would skew the
    shuffle toward one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def monitor_shop_weeks(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    min_scores: int = 3,
    low_mean: float = 5.0,
) -> StreamingQuery:
    """Maintain ``ALERT_TABLE`` with the weeks in which a shop's mean score is below ``low_mean``.

    All valid scores are included, with unchanged redeliveries deduplicated. There is no watermark:
    a late row still updates its week, and clears the alert if the mean reaches the threshold.
    """
    scores_df = (
        select_clean_rows(validate(raw.filter(~is_blank("tienda"))))
        .filter(isnotnull("satisfaccion"))
        .select(KEY, "tienda", col("fecha").cast("date").alias("day"), "satisfaccion")
    )
    weekly_scores_df = (
        _deduplicate_stream(scores_df)
        .groupBy("tienda", trunc("day", "week").alias("week_start"))
        .agg(count("*").alias("n_scores"), avg("satisfaccion").alias("mean_score"))
        .withColumn("month", month_label("week_start"))
    )

    def update_alerts(batch_df: DataFrame, tables: TableSet) -> None:
        updates_df = materialize(batch_df)
        alerts_df = updates_df.filter(
            (col("n_scores") >= min_scores) & (col("mean_score") < low_mean)
        )
        join_keys = ["tienda", "week_start"]
        stale_df = tables.read(ALERT_TABLE, like=alerts_df).join(
            updates_df, join_keys, "left_semi"
        )
        tables.commit(
            {
                ALERT_TABLE: tables.rewrite(
                    ALERT_TABLE, join_keys, "month", stale_df, alerts_df
                )
            }
        )

    return start_foreach_batch(
        weekly_scores_df, update_alerts, folder, ALERT_TABLE, every
    )
