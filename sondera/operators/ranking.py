"""Top-N selection, row numbering and ranking within groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
)

from sondera.functions.columns import ColumnOrName, column, or_zero
from sondera.operators.skew import find_hot_keys, split_by_hot_keys
from sondera.runtime import materialize

POSITION = "position"
PREVIOUS = "_previous"
NEXT = "_next"

_PARTITION_ID = "_slice"
_SEQUENCE = "_sequence"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = POSITION,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest version. Null is a valid key."""
    newest_first = [column(name).desc() for name in version_cols]
    return top_n_per_group(df, key, newest_first, 1, "_age").drop("_age")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = POSITION,
    rank_fn: Callable[[], Column] = F.row_number,
    neighbours: Column | None = None,
    skip_copies: bool = False,
) -> DataFrame:
    """Number rows from 1 within each group, or globally if ``group_cols`` is empty.

    With ``rank_fn=F.rank``, tied rows share a number. If ``neighbours`` is a struct, its lag and
    lead values are added as ``PREVIOUS`` and ``NEXT``. Set ``skip_copies`` to deduplicate; this
    requires rows that tie on ``order_by`` to be exact duplicates.

    Regular groups use a single window. A group too large for one task is range-partitioned,
    numbered in parallel and then adjusted by per-partition offsets.
    """

    def apply_window(subset: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = {output_col: rank_fn().over(window).cast("bigint")}
        if neighbours is not None:
            exprs[PREVIOUS] = lag(neighbours).over(window)
            exprs[NEXT] = lead(neighbours).over(window)
        return subset.withColumns(exprs)

    def number_by_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        if skip_copies:
            is_duplicate = F.row_number().over(window) > rank().over(window)
            subset = (
                subset.withColumn("_is_copy", is_duplicate)
                .filter("NOT _is_copy")
                .drop("_is_copy")
            )
        return apply_window(subset, window)

    def number_by_range(subset: DataFrame) -> DataFrame:
        partitioned = _range_partition(
            subset.distinct() if skip_copies else subset, [*group_cols, *order_by]
        )
        local_ranks = apply_window(
            partitioned,
            Window.partitionBy(*group_cols, _PARTITION_ID).orderBy(*order_by),
        )
        return _apply_partition_offsets(
            local_ranks,
            _compute_partition_boundaries(partitioned, group_cols, neighbours),
            group_cols,
            output_col,
        )

    if not group_cols:
        return number_by_range(df)
    hot_keys = find_hot_keys(df, group_cols)
    if hot_keys is None:
        return number_by_window(df)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return number_by_window(regular_df).unionByName(number_by_range(hot_df))


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df``. The bounds are sampled, so a checkpoint is needed to pin them."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        _PARTITION_ID: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _compute_partition_boundaries(
    partitioned: DataFrame, group_cols: Sequence[str], neighbours: Column | None
) -> DataFrame:
    """Compute each partition's row offset and the boundary values of its adjacent partitions."""
    value = lit(0) if neighbours is None else neighbours
    partition_stats = partitioned.groupBy(*group_cols, _PARTITION_ID).agg(
        count("*").alias("_n_rows"),
        min_by(value, _SEQUENCE).alias("_first"),
        max_by(value, _SEQUENCE).alias("_last"),
    )
    window = Window.partitionBy(*group_cols).orderBy(_PARTITION_ID)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return partition_stats.select(
        *group_cols,
        _PARTITION_ID,
        or_zero(F.sum("_n_rows").over(preceding)).alias("_offset"),
        lag("_last").over(window).alias("_before"),
        lead("_first").over(window).alias("_after"),
    )


def _apply_partition_offsets(
    local_ranks: DataFrame,
    boundaries: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Offset partition-local row numbers and fill lag/lead values across partition boundaries.

    ``boundaries`` is safe to broadcast: at most one row per partition plus one per hot key.
    """
    exprs = {output_col: col(output_col) + col("_offset")}
    if PREVIOUS in local_ranks.columns:
        exprs[PREVIOUS] = coalesce(PREVIOUS, "_before")
        exprs[NEXT] = coalesce(NEXT, "_after")
    joined = local_ranks.join(broadcast(boundaries), [*group_cols, _PARTITION_ID])
    return joined.withColumns(exprs).drop(
        _PARTITION_ID, _SEQUENCE, "_offset", "_before", "_after"
    )
