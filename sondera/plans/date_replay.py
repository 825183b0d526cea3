"""Reprocess quarantined responses with fallback date formats too risky to enable by default."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    struct,
)

from sondera.functions.columns import column
from sondera.functions.dates import (
    parse_month_first,
    parse_serial_day,
    parse_short_year,
)
from sondera.operators.layout import compute_once
from sondera.operators.rules import SEPARATOR
from sondera.plans.response_store import ResponseStore
from sondera.runtime import materialize_table
from sondera.schema import KEY, QUARANTINE_REASON, VERSION_COLUMNS
from sondera.surveys.cleaning import DATE_TEXT, INVALID_DATE, normalize_dimensions

FALLBACK_DATE_PARSERS = {
    "month_first": parse_month_first,
    "short_year": parse_short_year,
    "serial": parse_serial_day,
}

_PARSE_RESULT = "_reading"
_REMAINING_REASON = "_remaining_reason"


def _reparse_dates(
    quarantine: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return rows whose date one of ``parsers`` can parse, with that date and any remaining reasons."""
    parse_results = (
        struct(parse(DATE_TEXT).alias("fecha"), lit(name).alias("spelling"))
        for name, parse in parsers.items()
    )
    first_match = get(
        F.filter(array(*parse_results), lambda r: r["fecha"].isNotNull()), 0
    )
    other_reasons = array_join(
        array_remove(split(QUARANTINE_REASON, SEPARATOR), INVALID_DATE), SEPARATOR
    )
    return (
        compute_once(quarantine.filter(isnull("fecha")), **{_PARSE_RESULT: first_match})
        .filter(isnotnull(_PARSE_RESULT))
        .withColumns(
            {
                "fecha": col(_PARSE_RESULT)["fecha"],
                _REMAINING_REASON: nullif(other_reasons, lit("")),
            }
        )
    )


def replay_dates(
    store: ResponseStore,
    parsers: Mapping[str, Callable[[str], Column]] = FALLBACK_DATE_PARSERS,
) -> DataFrame:
    """Reparse the invalid dates in quarantine and return the responses whose date was recovered.

    Responses that violate no other rule move to the clean table. The rest stay in quarantine with
    their parsed date and remaining reasons, so a second replay is a no-op.
    """
    recovered = materialize_table(_reparse_dates(store.quarantine(), parsers))
    released = recovered.filter(isnull(_REMAINING_REASON))
    clean = normalize_dimensions(released).withColumn(
        "satisfaccion", col("satisfaccion_num")
    )
    still_invalid = recovered.filter(isnotnull(_REMAINING_REASON)).withColumn(
        QUARANTINE_REASON, col(_REMAINING_REASON)
    )
    store.exchange(
        recovered,
        clean.select(*map(column, store.clean().columns)),
        still_invalid.drop(_PARSE_RESULT, _REMAINING_REASON),
    )
    return recovered.select(
        *VERSION_COLUMNS,
        KEY,
        "fecha",
        col(_PARSE_RESULT)["spelling"].alias("spelling"),
        col(_REMAINING_REASON).alias("remaining_reason"),
        isnull(_REMAINING_REASON).alias("released"),
    )
