"""Skew-aware joins and group aggregations.

Each operator first detects hot keys, which costs an extra scan of the input's key columns. If there
are none, it uses a plain join or window. Otherwise, only rows with hot keys get special handling.
Either way, every row is processed and the result is the same. Keys must not be null.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A key with more rows than this is split across several tasks.
ROWS_PER_TASK = 250_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 1/100,000 of the rows
# and takes the regular path.
MAX_HOT_KEYS = 100_000

# Rows sampled per ROWS_PER_TASK input rows, which estimates per-key row counts to about 10%.
_PROBES_PER_TASK = 100

_N_SALTS = "_n_salts"
_SALT = "_salt"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with a broadcast hint, or ``None``.

    Row counts are estimated from a sample to avoid shuffling the many small keys just to count
    them. The estimate is collected once, so retried tasks see the same hot keys.
    """
    fraction = min(_PROBES_PER_TASK / ROWS_PER_TASK, 1.0)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * ROWS_PER_TASK)).alias(_N_SALTS))
        .filter(col(_N_SALTS) > 1)
        .orderBy(desc(_N_SALTS))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(rows.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular and hot-key rows, using the result of :func:`find_hot_keys`."""
    keys = hot_keys.drop(_N_SALTS).columns
    return rows.join(hot_keys, keys, "left_anti"), rows.join(
        hot_keys, keys, "left_semi"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` of any size that has few rows per key.

    Rows with a hot key are salted with a hash of ``spread_by``, and only the lookup rows for hot
    keys are replicated. The salt is deterministic, so a retried task produces the same output.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same skew as ``skewed_like`` for hot key detection.
    """
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    if hot_keys is None:
        return rows.join(lookup, list(keys), how)
    n_salts = coalesce(_N_SALTS, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left").withColumn(_SALT, salt).drop(_N_SALTS)
        )

    left = add_salt(rows, pmod(xxhash64(*spread_by), n_salts))
    right = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return left.join(right, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each group's ``aggregates`` to every row in the group.

    Regular groups use a single window. Rows with hot keys are not shuffled: they are aggregated
    map-side, and the single result row per hot key is joined back with a broadcast join.
    """
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in aggregates.items()}
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.withColumns(window_exprs)
    regular_df, hot_df = split_by_hot_keys(rows, hot_keys)
    hot_aggs = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return regular_df.withColumns(window_exprs).unionByName(
        hot_df.join(broadcast(hot_aggs), list(keys))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
