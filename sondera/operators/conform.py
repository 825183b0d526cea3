"""Conform DataFrames with differing columns to a common schema."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from sondera.functions.columns import column
from sondera.functions.text import WHITE_SPACE, trim


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; raise ``ValueError`` if this produces duplicates."""
    normalized = [name.strip(WHITE_SPACE).lower() for name in df.columns]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df if normalized == df.columns else df.toDF(*normalized)


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return df


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    missing = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast any non-string ``columns`` to string, preserving nulls."""
    non_string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype != "string"
    ]
    casts = {name: column(name).cast("string") for name in non_string_cols}
    return df.withColumns(casts) if casts else df


def move_columns_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front; the other columns keep their order."""
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*map(column, (*columns, *other_cols)))


def trim_columns(
    df: DataFrame, skip: Sequence[str] = (), trimmer: Callable[[str], Column] = trim
) -> DataFrame:
    """Trim every string column not listed in ``skip``."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in skip
    ]
    return df.withColumns({name: trimmer(name) for name in string_cols})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
