"""Load filtering, running totals and approximate statistics from bounded-size sketches.

Streaming creates a load per micro-batch, so nothing here collects all loads on a single node.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    percentile_approx,
    substring,
)

from sondera.functions.columns import column
from sondera.functions.dates import parse_day_first
from sondera.functions.text import fold, is_blank, trim_to_null
from sondera.operators.conform import union_by_name
from sondera.operators.layout import compute_once
from sondera.operators.profile import SKETCH_BITS
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table
from sondera.schema import KEY, INGEST_TS, ROW_ORDINAL

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def filter_by_loads(raw_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the raw rows of the given loads, skipping files that contain only older loads."""
    loads_df = materialize_table(loads_df.select(INGEST_TS))
    recent_df = raw_df.filter(
        col(INGEST_TS) >= loads_df.agg(F.min(INGEST_TS)).first()[0]
    )
    matched_df = salted_join(
        recent_df, loads_df, [INGEST_TS], [KEY, ROW_ORDINAL], "left_semi"
    )
    return matched_df.select(*map(column, raw_df.columns))


def with_running_totals(
    loads_df: DataFrame,
    aliases: Mapping[str, str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add cumulative aggregates that apply ``agg_func`` to each load and all earlier loads.

    ``aliases`` maps input columns to output columns. The window is partitioned by day, and each
    partition is seeded with a row that carries forward the totals of all previous days.
    """
    dated_df = loads_df.withColumn("_day", substring(INGEST_TS, 1, len("yyyy-MM-dd")))
    by_day = dated_df.groupBy("_day")
    day_window = Window.orderBy("_day")
    carryover_df = (
        by_day.agg(*(agg_func(name).alias(name) for name in aliases))
        .withColumns({name: agg_func(name).over(day_window) for name in aliases})
        .withColumn("_day", lead("_day").over(day_window))
    )
    intraday_window = Window.partitionBy("_day").orderBy(INGEST_TS)
    totals = {
        alias: agg_func(name).over(intraday_window) for name, alias in aliases.items()
    }
    return (
        union_by_name([dated_df, carryover_df])
        .withColumns(totals)
        .dropna(subset=INGEST_TS)
        .drop("_day")
    )


def build_key_sketches(raw_df: DataFrame) -> DataFrame:
    """Return one row per load with its row count and a mergeable HyperLogLog sketch of its keys."""
    sketch = hll_sketch_agg(trim_to_null(KEY), SKETCH_BITS)
    return raw_df.groupBy(INGEST_TS).agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )


def estimate_running_distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per load and to date using only :func:`build_key_sketches` output."""
    return with_running_totals(
        sketches_df, {"sketch": "to_date"}, hll_union_agg
    ).select(
        INGEST_TS,
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate("to_date").alias("approx_keys_to_date"),
    )


def compute_arrival_lag_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate per-shop quantiles of the lag between a response and its ingestion, in seconds."""
    lag = (parse_day_first(INGEST_TS) - parse_day_first("fecha")).cast("bigint")
    lags_df = compute_once(raw_df.filter(~is_blank("tienda")), lag=lag).filter(
        isnotnull("lag")
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lags_df.groupBy(fold("tienda").alias("tienda")).agg(
        count("*").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
    )
