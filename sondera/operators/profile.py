"""Column profiling: null counts, distinct counts, sample values and display widths."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    length,
    lit,
    map_keys,
    map_values,
    posexplode,
    sort_array,
    struct,
    when,
)

from sondera.functions.columns import ColumnOrName, column, or_zero
from sondera.functions.numbers import percentage, plain_decimal
from sondera.operators.ranking import top_n_per_group

NULL_PLACEHOLDER = "<NA>"
SAMPLE_ROWS = 3

# A spreadsheet column's width is its longest string plus this margin, capped at MAX_WIDTH.
WIDTH_MARGIN = 2
MAX_WIDTH = 60

# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14

_SAMPLE_NUMBER = "_sample_number"


def unpivot_column_stats(
    columns: Sequence[str], get_fields: Callable[[int], list[Column]]
) -> Column:
    """Unpivot a wide row into one row per column, with ``columna`` and ``get_fields(index)``."""
    structs = (
        struct(lit(name).alias("columna"), *get_fields(i))
        for i, name in enumerate(columns)
    )
    return inline(array(*structs))


def sheet_width(header: ColumnOrName, max_length: ColumnOrName) -> Column:
    """Return the spreadsheet column width, in characters, for a header and its values."""
    content_width = greatest(column(max_length), length(column(header)))
    return least(content_width + WIDTH_MARGIN, lit(MAX_WIDTH))


def _explode_cells(
    df: DataFrame, columns: Sequence[str], extras_col: str | None
) -> Column:
    """Explode to one row per cell, with its column ``ordinal`` and its ``value`` as a string."""
    dtypes = dict(df.dtypes)
    values = array(
        *(
            plain_decimal(n) if dtypes[n] == "double" else column(n).cast("string")
            for n in columns
        )
    )
    cells = values if extras_col is None else concat(values, map_values(extras_col))
    return posexplode(cells).alias("ordinal", "value")


def compute_column_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    extras_col: str | None = None,
) -> DataFrame:
    """Compute the null count and rate, distinct count and maximum length per group and column.

    Distinct counts are exact, computed by grouping on the value itself. This distributes the
    largest group across all tasks and pre-aggregates low-cardinality columns before the shuffle.
    """
    n_nulls = or_zero(F.sum(when(isnull("value"), col("count"))))
    return (
        df.select(*group_cols, _explode_cells(df, columns, extras_col))
        .groupBy(*group_cols, "ordinal", "value")
        .count()
        .groupBy(*group_cols, "ordinal")
        .agg(
            n_nulls.alias("n_nulos"),
            percentage(n_nulls, F.sum("count"), 2).alias("pct_nulos"),
            count("value").alias("n_distintos"),
            or_zero(F.max(length("value"))).alias("max_length"),
        )
    )


def get_sample_rows(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``SAMPLE_ROWS`` rows of each group, for use as profile samples."""
    return top_n_per_group(df, [group_col], order_by, SAMPLE_ROWS, _SAMPLE_NUMBER)


def sample_values(
    sample_df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    extras_col: str | None = None,
) -> DataFrame:
    """Return each column's name, type and values from :func:`get_sample_rows`, per group."""
    dtypes = dict(sample_df.dtypes)
    ordinal = col("ordinal")
    headers = lit(list(columns))
    name = get(
        headers if extras_col is None else concat(headers, map_keys(extras_col)),
        ordinal,
    )
    dtype = coalesce(
        get(lit([dtypes[name] for name in columns]), ordinal), lit("string")
    )
    sample = struct(
        _SAMPLE_NUMBER, coalesce("value", lit(NULL_PLACEHOLDER)).alias("text")
    )
    return (
        sample_df.select(
            *filter(None, (group_col, extras_col)),
            _SAMPLE_NUMBER,
            _explode_cells(sample_df, columns, extras_col),
        )
        .groupBy(group_col, ordinal, name.alias("columna"), dtype.alias("dtype"))
        .agg(
            concat_ws("; ", sort_array(collect_list(sample)).text).alias(
                "muestra_valores"
            )
        )
    )


def profile_columns(
    df: DataFrame,
    sample_df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    extras_col: str | None = None,
) -> DataFrame:
    """Profile ``columns`` within each group, with sample values from ``sample_df``.

    ``extras_col`` optionally names a map of additional columns, which must have the same keys in
    every row of a group.
    """
    stats = compute_column_stats(df, [group_col], columns, extras_col)
    return stats.join(
        sample_values(sample_df, group_col, columns, extras_col), [group_col, "ordinal"]
    )


def column_widths(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's maximum string length and spreadsheet width, per group."""
    max_lengths = array(*(or_zero(F.max(length(column(name)))) for name in columns))
    return (
        df.groupBy(group_col)
        .agg(max_lengths.alias("longest"))
        .select(
            group_col,
            unpivot_column_stats(
                columns, lambda i: [col("longest")[i].alias("max_length")]
            ),
        )
        .withColumn("width", sheet_width("columna", "max_length"))
    )


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count nulls (``n_nulos``) and rows (``n_rows``) per ``by`` group and non-grouping column.

    Empty input returns no rows.
    """
    columns = [name for name in df.columns if name not in by]
    non_null_counts = array(*(count(column(name)) for name in columns)).alias("filled")
    null_stats = unpivot_column_stats(
        columns, lambda i: [expr(f"n_rows - filled[{i}] AS n_nulos")]
    )
    counts = df.groupBy(*by).agg(non_null_counts, count("*").alias("n_rows"))
    return counts.filter(col("n_rows") > 0).select(*by, null_stats, "n_rows")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count and exact distinct count; empty input returns no rows."""
    name = lit(list(columns))[col("ordinal")].alias("columna")
    return compute_column_stats(df, [], columns).select(name, "n_nulos", "n_distintos")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each string column's non-null count and approximate distinct count.

    Runs in a single pass; each task emits one small HyperLogLog sketch per column.
    """

    def build_stats(name: str) -> Column:
        estimate = hll_sketch_estimate(hll_sketch_agg(column(name), SKETCH_BITS))
        return struct(
            count(column(name)).alias("n_filled"), estimate.alias("approx_distinct")
        )

    summary = df.agg(array(*map(build_stats, columns)).alias("figures"))
    unpivoted = summary.select(
        unpivot_column_stats(columns, lambda i: [col("figures")[i].alias("figures")])
    )
    return unpivoted.select("columna", "figures.*")
