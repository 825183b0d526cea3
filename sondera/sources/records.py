"""Build the raw layer from the records of source files, each of which has its own header.

File readers only split their input into *blocks*: ``file_path``, the file's ``header``, a chunk of
consecutive ``records`` as string arrays, and ``rows_before``, the number of preceding records.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    format_string,
    get,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from sondera.functions.dates import format_load_timestamp
from sondera.functions.paths import file_name, file_stem
from sondera.functions.text import WHITE_SPACE, is_blank
from sondera.schema import (
    BATCH_ID,
    CANONICAL_COLUMNS,
    EXTRAS,
    INGEST_TS,
    ROW_ORDINAL,
    SOURCE_FILE,
    SOURCE_PATH,
    SURVEY_COLUMNS,
)

BLOCK = "file_path string, header array<string>, rows_before bigint, records array<array<string>>"
RECORDS_PER_BLOCK = 500
BLOCKS_PER_BATCH = 50

# Placeholders that export tools write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "nan")

# Every extra header becomes a column. Exceeding this limit suggests files without a header row.
MAX_EXTRA_COLUMNS = 1000


def missing_columns(header: Column) -> Column:
    """Return the canonical columns missing from ``header``, in canonical order."""
    return array_except(lit(list(CANONICAL_COLUMNS)), header)


def _column_names() -> Column:
    """Return the header with blank names replaced by ``unnamed_<position>`` (1-based)."""
    return transform(
        "header",
        lambda name, i: when(is_blank(name), concat(lit("unnamed_"), i + 1)).otherwise(
            name
        ),
    )


def bind_records(
    blocks_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Explode blocks into one row per record, mapping fields to canonical columns by name.

    All other fields go into the ``EXTRAS`` map. Duplicate header names resolve to their first
    occurrence, and fields missing from the header or record are null.
    """

    def get_field_value(position: Column) -> Column:
        value = get("record", position.cast("int") - 1)
        return when(~value.isin(*null_tokens), value)

    def get_positions(names: Column) -> Column:
        return transform(names, lambda name: array_position(col("names"), name))

    extra_names = array_except("names", lit(list(CANONICAL_COLUMNS)))
    indexed_df = blocks_df.withColumn("names", _column_names()).select(
        "file_path",
        "rows_before",
        "records",
        extra_names.alias("extra_names"),
        get_positions(lit(list(CANONICAL_COLUMNS))).alias("places"),
        get_positions(extra_names).alias("extra_places"),
    )
    return indexed_df.select(
        "*", posexplode("records").alias("index", "record")
    ).select(
        "file_path",
        (col("rows_before") + col("index") + 1).alias(ROW_ORDINAL),
        *(
            get_field_value(col("places")[i]).alias(name)
            for i, name in enumerate(CANONICAL_COLUMNS)
        ),
        map_from_arrays(
            "extra_names", transform("extra_places", get_field_value)
        ).alias(EXTRAS),
    )


def collect_extra_headers(files_df: DataFrame) -> list[str]:
    """Collect the non-canonical ``header`` names across all files, ordered by earliest position.

    Raises ``ValueError`` if there are more than ``MAX_EXTRA_COLUMNS``.
    """
    headers_df = files_df.select(posexplode(_column_names()).alias("place", "name"))
    extra_headers = (
        headers_df.filter(~col("name").isin(*SURVEY_COLUMNS))
        .groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_headers) > MAX_EXTRA_COLUMNS:
        widest_file = files_df.agg(max_by("file_path", size("header"))).first()[0]
        raise ValueError(
            f"The files have over {MAX_EXTRA_COLUMNS} extra columns; see {widest_file}"
        )
    return [row.name for row in extra_headers]


def continuation_path(workbook_path: Column, part: Column) -> Column:
    """Return the path of a continuation ``part`` for a workbook whose rows exceed one sheet.

    The path sorts directly after the earlier parts, which preserves row order on read.
    """
    return format_string("%1$s.parts/%1$s.%2$06d.xlsx", workbook_path, part)


def _batch_name(path: str) -> Column:
    """Return the file's stem, or the parent workbook's stem for a :func:`continuation_path`."""
    return file_stem(
        regexp_replace(path, r"(?<![^/])([^/]+)\.parts/\1\.\d{6}\.xlsx\z", "$1")
    )


def _assign_unique_names(headers: Sequence[str]) -> dict[str, str]:
    """Map each header to a unique column name, ignoring case and surrounding whitespace.

    Leading underscores are reserved for the columns that this library adds.
    """
    used_names = {*SURVEY_COLUMNS, "satisfaccion_num"}
    name_by_header = {}
    for header in headers:
        base_name = header.strip(WHITE_SPACE)
        name = base_name = (
            f"extra{base_name}" if base_name.startswith("_") else base_name
        )
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        name_by_header[header] = name
    return name_by_header


def build_raw_layer(
    records: DataFrame, run_time: datetime, extras: Sequence[str] = ()
) -> DataFrame:
    """Project bound records to the raw schema: canonical columns, language, ``extras``, lineage."""
    optional_columns = {
        name: name for name in SURVEY_COLUMNS if name not in CANONICAL_COLUMNS
    }
    aliases = {**optional_columns, **_assign_unique_names(extras)}
    extra_columns = [
        try_element_at(EXTRAS, lit(header)).alias(name)
        for header, name in aliases.items()
    ]
    return records.select(
        *CANONICAL_COLUMNS,
        *extra_columns,
        file_name("file_path").alias(SOURCE_FILE),
        lit(format_load_timestamp(run_time)).alias(INGEST_TS),
        _batch_name("file_path").alias(BATCH_ID),
        col("file_path").alias(SOURCE_PATH),
        ROW_ORDINAL,
    )
