"""Control partitioning and avoid repeated evaluation of expensive expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from sondera.functions.columns import column, or_zero


def compute_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    The optimiser inlines a ``withColumn`` expression into every downstream filter, and into
    lambdas that run once per array element. A single-row generator acts as an optimisation barrier.
    """
    other_cols = [column(name) for name in rows.columns if name not in exprs]
    computed = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select(*other_cols, inline(array(computed)))


def repartition_by_key(
    df: DataFrame, key: str, row_size: Column, size_per_task: int
) -> DataFrame:
    """Repartition a scan by its unique ``key``, preserving its parallelism and using every core.

    Exploded rows can then be grouped by that key without another shuffle. This needs far more
    memory than the compressed file sizes suggest, so ``row_size`` is summed first and the
    partition count is chosen to give each task at most about ``size_per_task``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        df.agg(or_zero(F.sum(row_size))).first()[0] / size_per_task
    )
    return df.repartition(max(df.rdd.getNumPartitions(), cores, min_partitions), key)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelise expensive per-row work.

    A scan that already has enough partitions is returned as is, so large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
