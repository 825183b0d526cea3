"""Helpers for referencing, memoizing and combining column expressions."""

from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def reusable[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Memoize the expressions that ``build`` creates from column names and other plain values.

    Every column operation makes several JVM calls, so rebuilding the cleaning rules takes longer
    than running them on a small micro-batch. Expressions are immutable and not bound to a
    DataFrame, so they are safe to share.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: object, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return build_cached(get_active_spark_context(), *args, **kwargs)

    return wrapper


@reusable
def column(value: ColumnOrName) -> Column:
    """Reference a column by exact name, treating dots and backticks in file headers literally."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def total(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``cols``."""
    return reduce(add, cols)


@reusable
def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(column(value), lit(0))


@reusable
def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))
