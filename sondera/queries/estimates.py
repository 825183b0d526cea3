"""Approximate aggregations over the raw layer, using sketches with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from sondera.functions.text import trim_to_null
from sondera.operators.conform import trim_columns
from sondera.operators.profile import approx_distinct_counts
from sondera.plans.key_sketches import update_key_sketches
from sondera.queries import inputs
from sondera.runtime import new_scratch_dir
from sondera.schema import SURVEY_COLUMNS
from sondera.sinks.table_set import TableSet
from sondera.surveys import loads


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-blank count and approximate distinct count of each raw column.

    One row per column, computed in a single pass. The relative error is usually within 2%.
    """
    trimmed = trim_columns(inputs.raw(spark, data_dir), trimmer=trim_to_null)
    return approx_distinct_counts(trimmed, SURVEY_COLUMNS)


def approx_running_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each load's keys and estimate distinct responses from the sketches.

    One row per load, with per-load and cumulative distinct counts. A resent response counts
    once.
    """
    tables = TableSet(spark, new_scratch_dir(spark, "sketches"))
    return loads.estimate_running_distinct_keys(
        update_key_sketches(inputs.raw(spark, data_dir), tables)
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between response time and ingestion time for each shop.

    One row per shop, with the median and the 90th and 99th percentiles in seconds, over all its raw
    rows.
    """
    return loads.compute_arrival_lag_quantiles(inputs.raw(spark, data_dir))
