"""Transform raw survey rows into the clean and quarantine layers.

The steps are: conform and trim, keep the latest version of each response, parse its date and score,
validate, and split. Deduplication deliberately runs before validation: the last write wins, so an
invalid resend supersedes an earlier valid row, and all rows without a key are treated as one
response. The pipeline needs a single shuffle and no Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    size,
    split,
    transform_values,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from sondera.functions.columns import column, reusable
from sondera.functions.dates import parse_day_first
from sondera.functions.numbers import (
    parse_decimal_comma,
    parse_number,
    parse_whole_number,
    plain_decimal,
)
from sondera.functions.scores import is_no_answer, is_on_scale, no_answer_to_null
from sondera.functions.text import fold, fold_letters, is_blank, trim, trim_to_null
from sondera.operators.conform import (
    cast_to_string,
    move_columns_first,
    normalize_column_names,
    add_missing_columns,
    require_columns,
    trim_columns,
)
from sondera.operators.layout import compute_once
from sondera.operators.ranking import latest_per_key
from sondera.operators.rules import SEPARATOR, Rule, failed_rules
from sondera.schema import (
    BATCH_ID,
    CANONICAL_COLUMNS,
    DIMENSIONS,
    EXTRAS,
    FULL_VERSION_COLUMNS,
    KEY,
    INGEST_TS,
    QUARANTINE_REASON,
    ROW_ORDINAL,
    SOURCE_PATH,
    get_version_columns,
)

# Validation adds the parsed date and score alongside the raw values, so rules can use both.
DATE = "_date"
NUMBER = "_number"

# The quarantine layer keeps the original date string so that it can be reparsed later.
DATE_TEXT = "_fecha_texto"

INVALID_DATE = "fecha_invalida"
OUT_OF_RANGE = "satisf_fuera_rango"
BLANK_KEY = "id_respuesta_vacio"

CLEAN = "clean"
QUARANTINE = "quarantine"

_LINEAGE_COLUMNS = (*FULL_VERSION_COLUMNS, BATCH_ID)


def typed_date(df: DataFrame) -> Column:
    """Return ``fecha`` as a timestamp, casting datetime types and parsing strings as day-first."""
    if isinstance(
        df.schema["fecha"].dataType, DateType | TimestampType | TimestampNTZType
    ):
        return col("fecha").cast("timestamp_ntz")
    return parse_day_first("fecha")


def _has_typed_score(df: DataFrame) -> bool:
    return isinstance(df.schema["satisfaccion"].dataType, NumericType)


def _typed_score() -> Column:
    return nanvl(col("satisfaccion").cast("double"), lit(None))


def cast_for_export(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast survey columns to their export types without filtering, deduplication or range checks.

    Strings are trimmed and blanks become null. The key remains a string, and scores may use a
    decimal comma. Lineage and ``keep`` columns are unchanged. Raises if canonical columns are missing.
    """
    df = cast_to_string(
        move_columns_first(require_columns(df, CANONICAL_COLUMNS), CANONICAL_COLUMNS),
        [KEY],
    )
    score = (
        _typed_score() if _has_typed_score(df) else parse_decimal_comma("satisfaccion")
    )
    typed_cols = {"fecha": typed_date(df), "satisfaccion": score}
    if EXTRAS in df.columns:
        typed_cols[EXTRAS] = transform_values(
            EXTRAS, lambda _, value: trim_to_null(value)
        )
    return trim_columns(
        df.withColumns(typed_cols), [*_LINEAGE_COLUMNS, *keep], trim_to_null
    )


def with_trimmed_key(raw_df: DataFrame) -> DataFrame:
    """Cast the response key to a string and trim it for matching."""
    return cast_to_string(raw_df, [KEY]).withColumn(KEY, trim(KEY))


def get_latest_responses(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each response, as determined by load, file and row ordinal.

    Keys are trimmed and case-sensitive; null and the empty string are distinct keys. Input order is
    used if the row ordinal column is missing. Deduplication is skipped if the key column is missing.
    """
    df = normalize_column_names(raw_df)
    if KEY not in df.columns:
        return df
    if ROW_ORDINAL not in df.columns:
        return get_latest_responses(
            df.withColumn(ROW_ORDINAL, monotonically_increasing_id())
        ).drop(ROW_ORDINAL)
    return latest_per_key(with_trimmed_key(df), [KEY], get_version_columns(df.columns))


@reusable
def standard_rules() -> tuple[Rule, ...]:
    """Return the validation rules for the clean layer. Non-numeric scores pass as "no answer"."""
    return (
        Rule(INVALID_DATE, isnull(DATE)),
        Rule(OUT_OF_RANGE, ~is_on_scale(NUMBER)),
        Rule(BLANK_KEY, isnull(KEY) | (col(KEY) == "")),
    )


@reusable
def _standard_reason() -> Column:
    return failed_rules(standard_rules())


def strict_rules() -> list[Rule]:
    """Return additional rules that reject future dates, blank shops and unparseable scores."""
    has_unparseable_score = (
        isnull(NUMBER) & ~is_blank("satisfaccion") & ~is_no_answer("satisfaccion")
    )
    return [
        Rule("fecha_futura", col(DATE) > parse_day_first(INGEST_TS)),
        Rule("tienda_vacia", is_blank("tienda")),
        Rule("satisf_no_numerica", has_unparseable_score),
    ]


def validate(df: DataFrame) -> DataFrame:
    """Apply row-level validation: trim strings and add ``DATE``, ``NUMBER`` and ``QUARANTINE_REASON``.

    The reason is null for valid rows. Missing canonical columns are filled with nulls.
    """
    df = add_missing_columns(normalize_column_names(df), CANONICAL_COLUMNS)
    if _has_typed_score(df):
        typed_df = compute_once(df, **{DATE: typed_date(df), NUMBER: _typed_score()})
        typed_df = typed_df.withColumn("satisfaccion", plain_decimal(NUMBER))
    else:
        typed_df = compute_once(
            df, **{DATE: typed_date(df), NUMBER: parse_number("satisfaccion")}
        )
    return trim_columns(typed_df, _LINEAGE_COLUMNS).withColumn(
        QUARANTINE_REASON, _standard_reason()
    )


def validate_latest_responses(raw_df: DataFrame) -> DataFrame:
    """Validate the latest version of each response. Each output row belongs to exactly one layer."""
    return validate(get_latest_responses(raw_df))


@reusable
def layer() -> Column:
    """Return the name of the target layer for a validated row."""
    return when(isnull(QUARANTINE_REASON), CLEAN).otherwise(QUARANTINE)


@reusable
def clean_score() -> Column:
    """Return the score of a validated row, or null for "no answer" and quarantined rows."""
    return when(isnull(QUARANTINE_REASON), col(NUMBER)).cast("bigint")


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Normalize case and accents in the already trimmed channel, product, shop and agent columns."""
    return cast_to_string(df, DIMENSIONS).withColumns(
        {name: fold_letters(name) for name in DIMENSIONS}
    )


def select_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, with a typed date and score and normalized dimensions."""
    typed_cols = {"fecha": col(DATE), "satisfaccion": col(NUMBER).try_cast("bigint")}
    clean_df = (
        validated_df.filter(isnull(QUARANTINE_REASON))
        .withColumns(typed_cols)
        .drop(DATE, NUMBER, QUARANTINE_REASON)
    )
    return normalize_dimensions(clean_df)


def select_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, with their quarantine reasons and minimally processed source values."""
    diagnostic_cols = {
        "fecha": col(DATE),
        "satisfaccion": no_answer_to_null("satisfaccion"),
        "_satisfaccion_norm": fold("satisfaccion"),
        "satisfaccion_num": parse_whole_number("satisfaccion"),
        DATE_TEXT: col("fecha").cast("string"),
    }
    return (
        validated_df.filter(isnotnull(QUARANTINE_REASON))
        .withColumns(diagnostic_cols)
        .drop(DATE, NUMBER)
    )


def combine_layers(validated_df: DataFrame) -> DataFrame:
    """Return all validated rows with the clean layer's columns and ``QUARANTINE_REASON``, for reporting."""
    typed_cols = {"fecha": col(DATE), "satisfaccion": clean_score()}
    return validated_df.withColumns(typed_cols).drop(
        DATE, NUMBER, ROW_ORDINAL, SOURCE_PATH
    )


def blank_unused_texts(raw_df: DataFrame) -> DataFrame:
    """Replace non-null values with empty strings in the string columns that no rule uses.

    This reduces shuffle size during cleaning while preserving nulls and each row's target layer.
    """
    df = normalize_column_names(raw_df)
    required_cols = ("fecha", KEY, "satisfaccion", *FULL_VERSION_COLUMNS)
    unused_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in required_cols
    ]
    return df.withColumns(
        {name: when(column(name).isNotNull(), "") for name in unused_cols}
    )


def build_clean_layer(raw_df: DataFrame) -> DataFrame:
    """Build the clean layer from a raw table. This is the input to most analyses."""
    return select_clean_rows(validate_latest_responses(raw_df)).drop(ROW_ORDINAL)


def build_quarantine_layer(raw_df: DataFrame) -> DataFrame:
    """Build the quarantine layer from a raw table. Use this when the clean layer is not needed.

    Validation runs before the shuffle, so only the key and version of valid rows are shuffled.
    """
    validated_df = validate(require_columns(normalize_column_names(raw_df), [KEY]))
    payload_cols = [
        name
        for name in validated_df.columns
        if name not in (KEY, QUARANTINE_REASON, *FULL_VERSION_COLUMNS)
    ]
    payload_if_invalid = {
        name: when(isnotnull(QUARANTINE_REASON), column(name)) for name in payload_cols
    }
    return select_quarantine_rows(
        get_latest_responses(validated_df.withColumns(payload_if_invalid))
    )


def find_rule_violations(raw_df: DataFrame, extra_rules: Sequence[Rule]) -> DataFrame:
    """Validate responses against the standard rules and ``extra_rules``, listing every violation.

    ``was_clean`` flags the responses that pass the standard rules and fail only the extra ones.
    """
    reasons = failed_rules([*standard_rules(), *extra_rules])
    return (
        compute_once(validate_latest_responses(raw_df), reasons=reasons)
        .filter(isnotnull("reasons"))
        .select(
            *get_version_columns(raw_df.columns),
            KEY,
            "reasons",
            size(split("reasons", SEPARATOR)).alias("n_failed"),
            isnull(QUARANTINE_REASON).alias("was_clean"),
        )
    )
