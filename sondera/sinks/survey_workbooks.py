"""Survey rows as workbooks: a sheet of typed data and a sheet that profiles it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    length,
    lit,
    map_values,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from sondera.operators.conform import union_by_name
from sondera.operators.profile import profile_columns, get_sample_rows, sheet_width
from sondera.operators.ranking import number_rows
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table
from sondera.schema import EXTRAS
from sondera.sinks.leftovers import superseding
from sondera.sinks.xlsx import (
    WORKBOOK,
    header_row,
    line,
    text_cells,
    typed_cell,
    write_workbooks,
)
from sondera.sources.records import continuation_path
from sondera.sources.sheet_cells import MAX_ROWS

DATA_SHEET = "Encuestas"
PROFILE_SHEET = "ResumenCalidad"
SHEETS = (DATA_SHEET, PROFILE_SHEET)

ROWS_PER_SHEET = MAX_ROWS - 1

# The columns of the profile sheet: their headers, and the profile's names and types for them.
_PROFILE_COLUMNS = {
    "columna": ("columna", "string"),
    "dtype": ("dtype", "string"),
    "n_nulos": ("n_nulos", "bigint"),
    "%_nulos": ("pct_nulos", "double"),
    "n_distintos": ("n_distintos", "bigint"),
    "muestra_valores": ("muestra_valores", "string"),
}


def assign_workbooks(
    typed: DataFrame,
    name: Column,
    order: Sequence[str],
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Decide which file each row goes to, in the ``WORKBOOK`` column.

    Rows that do not fit the sheet of ``a.xlsx`` continue in ``a.xlsx.parts/a.xlsx.000002.xlsx`` and
    so on, which read back as one batch. Only the rows of such workbooks have to be numbered.
    """
    rows = materialize_table(typed.withColumn(WORKBOOK, name))
    too_large = rows.groupBy(WORKBOOK).count().filter(col("count") > rows_per_sheet)
    if too_large.isEmpty():
        return rows
    too_large = materialize_table(too_large.select(WORKBOOK))
    fitting, large = (
        salted_join(rows, too_large, [WORKBOOK], order, how)
        for how in ("left_anti", "left_semi")
    )
    part = ceil(col("_number") / rows_per_sheet)
    first = col(WORKBOOK)
    path = when(part > 1, continuation_path(first, part)).otherwise(first)
    # Copies of one row tie in any order, and only a serial number lets tasks share them.
    serial = large.withColumn("_serial", monotonically_increasing_id())
    numbered = number_rows(serial, [WORKBOOK], [*order, "_serial"], "_number")
    divided = materialize_table(
        numbered.withColumn(WORKBOOK, path).drop("_serial", "_number")
    )
    return fitting.unionByName(divided)


def _build_profile_rows(
    rows: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The profile sheet of each workbook, and the header of its data sheet."""
    extras = EXTRAS if EXTRAS in rows.columns else None
    fields = [field for field, _ in _PROFILE_COLUMNS.values()]
    entry = struct(
        "ordinal", *fields, sheet_width("columna", "max_length").alias("width")
    )
    profiles = (
        profile_columns(
            rows, get_sample_rows(rows, WORKBOOK, order), WORKBOOK, columns, extras
        )
        .groupBy(WORKBOOK)
        .agg(sort_array(collect_list(entry)).alias("profile"))
    )

    def profile_line(figures: Column) -> Column:
        cells = (
            typed_cell(figures[field], kind)
            for field, kind in _PROFILE_COLUMNS.values()
        )
        return line(SHEETS, PROFILE_SHEET, concat(*cells))

    def width(header: str, field: str) -> Column:
        texts = col("profile")[field].cast("array<string>")
        return sheet_width(lit(header), array_max(transform(texts, length)))

    widths = array(*map(width, _PROFILE_COLUMNS, fields))
    headers = array(
        header_row(SHEETS, DATA_SHEET, col("profile.columna"), col("profile.width")),
        header_row(SHEETS, PROFILE_SHEET, lit(list(_PROFILE_COLUMNS)), widths),
    )
    lines = posexplode(concat(headers, transform("profile", profile_line)))
    return profiles.select(WORKBOOK, lines.alias("_line_number", "line"))


def write_survey_workbooks(
    rows: DataFrame, columns: Sequence[str], order: Sequence[str], folder: str
) -> DataFrame:
    """Write the result of :func:`assign_workbooks`: ``columns``, then each file's own extras.

    Returns the workbooks as a file table, with the number of data rows of each in ``n_rows``.
    Workbooks of an earlier run that this one does not replace are marked as superseded.
    """
    kinds = dict(rows.dtypes)
    cells = [typed_cell(name, kinds[name]) for name in columns]
    if EXTRAS in rows.columns:
        cells.append(text_cells(map_values(EXTRAS)))
    data = rows.select(WORKBOOK, *order, line(SHEETS, DATA_SHEET, concat(*cells)))
    below_header = data.withColumn("_line_number", lit(1))
    lines = union_by_name([below_header, _build_profile_rows(rows, columns, order)])
    with superseding(folder, rows.select(col(WORKBOOK).alias("file_path")).distinct()):
        written = write_workbooks(lines, ["_line_number", *order], folder)
    return written.withColumn("n_rows", col("sheet_rows")[0]).drop("sheet_rows")
