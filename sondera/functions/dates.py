"""Date parsing with explicit formats, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    month,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trunc,
    when,
    year,
)

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import SPACE, trim

_YEAR = r"((?!0000)\d{4})"
_TIME = r"((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
_ISO_DAY = rf"{_YEAR}-(\d\d)-(\d\d)"
_OFFSET = r"([+-])([01]\d|2[0-3]):([0-5]\d)"

# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)


def _parse_with_pattern(
    text: ColumnOrName, date_regex: str, iso_template: str
) -> Column:
    """Rewrite strings matching ``date_regex`` as ISO and cast to timestamp; others become null.

    A single regex pass avoids trying each format in turn. The second alternative consumes
    non-matching strings so that they never reach the lenient cast.
    """
    pattern = rf"(?s)\A(?:{SPACE}*+{date_regex}{SPACE}*+\z|.*)"
    return regexp_replace(column(text), pattern, iso_template).try_cast("timestamp_ntz")


@reusable
def parse_day_first(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, ``d/M/yyyy``, ``d-M-yyyy`` or ``d.M.yyyy`` with optional ``HH:mm[:ss]``.

    Each value is parsed independently, so files with mixed formats never get day and month swapped.
    """
    date_regex = rf"(?:{_ISO_DAY}|(\d\d?)([/.-])(\d\d?)\5{_YEAR})(?:[ T]{_TIME})?"
    return _parse_with_pattern(text, date_regex, "$1$7-$2$6-$3$4 $8")


def parse_month_first(text: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy``."""
    return _parse_with_pattern(text, rf"(\d\d?)/(\d\d?)/{_YEAR}", "$3-$1-$2")


def parse_short_year(text: ColumnOrName) -> Column:
    """Parse ``d/M/yy`` as a date in the years 2000 to 2099."""
    return _parse_with_pattern(text, r"(\d\d?)/(\d\d?)/(\d\d)", "20$3-$2-$1")


def parse_serial_day(text: ColumnOrName) -> Column:
    """Parse a five-digit spreadsheet serial date."""
    digits = trim(text)
    days = when(digits.rlike(r"\A\d{5}\z"), digits).cast("int")
    return date_add(lit(SERIAL_EPOCH.isoformat()).cast("date"), days).cast(
        "timestamp_ntz"
    )


@reusable
def parse_iso_utc(text: ColumnOrName) -> Column:
    """Parse an ISO date with optional time and zone offset, and convert it to UTC."""
    text = column(text)
    local_ts = _parse_with_pattern(
        text, rf"{_ISO_DAY}(?:[ T]{_TIME}(?:Z|{_OFFSET})?)?", "$1-$2-$3 $4"
    )
    offset = nullif(regexp_extract(trim(text), _OFFSET + r"\z", 0), lit(""))
    return local_ts - coalesce(offset, lit("00:00")).cast("interval hour to minute")


@reusable
def month_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(column(moment).cast("date"), "month").cast("timestamp_ntz")


def month_index(moment: ColumnOrName) -> Column:
    """Return a sequential month number for month differences and window range frames."""
    date_col = column(moment).cast("date")
    return year(date_col) * 12 + month(date_col)


@reusable
def month_label(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(column(moment).cast("date").cast("string"), 1, 7)


def format_load_timestamp(run_time: datetime) -> str:
    """Format ``run_time`` as the sortable, fixed-width UTC string used in lineage columns."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    return run_time.isoformat(timespec="seconds")


def timestamp_literal(run_time: datetime) -> Column:
    """Return ``run_time`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(format_load_timestamp(run_time)).cast("timestamp_ntz")
