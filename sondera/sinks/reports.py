"""Markdown and data quality reports. Spark computes the metrics; this module only formats them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, lit

from sondera import filesystem
from sondera.functions.scores import LABELS
from sondera.operators.conform import union_by_name
from sondera.sinks.xlsx import (
    WORKBOOK,
    header_row,
    line,
    number_cell,
    text_cell,
    write_workbooks,
)
from sondera.surveys.indicators import (
    COUNTS_SECTION,
    DISTRIBUTION_SECTION,
    INDICATORS_SECTION,
    NULLS_SHEET,
    QUARANTINE_SECTION,
    QUARANTINE_SHEET,
    TREND_SECTION,
    UNDEFINED,
)

MARKDOWN_REPORT = "reporte.md"
QUALITY_WORKBOOK = "informe_de_calidad.xlsx"

_QUALITY_HEADERS = {NULLS_SHEET: ["campo", "n_nulos"], QUARANTINE_SHEET: ["causa", "n"]}
_QUALITY_WIDTHS = [54, 16]

_NO_TREND_MESSAGE = "_Sin respuestas válidas no puede calcularse la evolución mensual._"
_NO_QUARANTINE_MESSAGE = "_Ninguna respuesta ha quedado en cuarentena._"

_TEMPLATE = """\
# Informe de satisfacción

## 1. Periodo y volumen

- **Periodo:** {first_day} — {last_day}
- **Respuestas distintas:** {total}
- **Válidas:** {clean}
- **En cuarentena:** {quarantined}

## 2. Indicadores

{indicators}

## 3. Glosario

- **Respuesta válida:** su última versión tiene clave, fecha real y, si puntúa, una nota de 1 a 10.
- **NS/NC:** respuesta válida que no trae nota.
- **Porcentaje de NS/NC:** cuántas de cada cien respuestas válidas no traen nota.
- **Satisfacción media:** promedio de las notas, de 1 (la peor) a 10 (la mejor), sin las NS/NC.

## 4. Distribución de las notas

{distribution}

## 5. Evolución mensual

{trend}

## 6. Cuarentena

{quarantine}
"""


def _render_table(header: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Render a Markdown table with the first column left-aligned and the rest right-aligned."""
    alignment = [":---", *["---:"] * (len(header) - 1)]
    return "\n".join(
        f"| {' | '.join(map(str, row))} |" for row in [header, alignment, *rows]
    )


def _format_mean(metric: Row) -> str:
    return UNDEFINED if metric.value is None else f"{metric.value:.2f}"


def render_markdown(metrics: Sequence[Row]) -> str:
    """Render the rows of :func:`sondera.surveys.indicators.compute_report_metrics` as Markdown."""

    def get_section(section_id: int) -> dict[str, Row]:
        return dict(
            sorted((row.label, row) for row in metrics if row.section == section_id)
        )

    counts = get_section(COUNTS_SECTION)
    indicators = get_section(INDICATORS_SECTION)
    first_day, last_day = next(label for label in counts if "/" in label).split("/")
    indicator_rows = [
        ("Respuestas válidas", counts["clean"].n),
        ("NS/NC", indicators["nsnc"].n),
        ("Porcentaje de NS/NC", f"{indicators['nsnc'].value:.1f}"),
        ("Satisfacción media", _format_mean(indicators["media"])),
    ]
    scores = get_section(DISTRIBUTION_SECTION)
    months = [
        (row.label, row.n, _format_mean(row))
        for row in get_section(TREND_SECTION).values()
    ]
    reasons = [(row.label, row.n) for row in get_section(QUARANTINE_SECTION).values()]
    reasons.sort(key=lambda reason: -reason[1])
    return _TEMPLATE.format(
        first_day=first_day,
        last_day=last_day,
        total=counts["total"].n,
        clean=counts["clean"].n,
        quarantined=counts["cuarentena"].n,
        indicators=_render_table(["Indicador", "Valor"], indicator_rows),
        distribution=_render_table(
            ["valor", "n"], [(label, scores[label].n) for label in LABELS]
        ),
        trend=(
            _render_table(["mes", "encuestas", "media_satisf"], months)
            if months
            else _NO_TREND_MESSAGE
        ),
        quarantine=(
            _render_table(["causa", "n"], reasons)
            if reasons
            else _NO_QUARANTINE_MESSAGE
        ),
    )


def write_markdown_report(metrics_df: DataFrame, folder: str) -> None:
    """Overwrite the Markdown report in ``folder``. Collects one row per month plus a few more."""
    location = filesystem.qualify_path(
        metrics_df.sparkSession, f"{folder}/{MARKDOWN_REPORT}"
    )
    filesystem.write_text(location, render_markdown(metrics_df.collect()))


def write_quality_workbook(metrics_df: DataFrame, folder: str) -> None:
    """Overwrite the data quality workbook in ``folder``. Empty sheets still get a header row."""
    sheets = list(_QUALITY_HEADERS)
    single_row_df = metrics_df.sparkSession.range(1, numPartitions=1)
    cells = concat(text_cell("label"), number_cell("n"))
    dfs = []
    for sheet, header in _QUALITY_HEADERS.items():
        sheet_df = metrics_df.filter(col("sheet") == sheet)
        dfs.append(
            single_row_df.select(
                header_row(sheets, sheet, lit(header), lit(_QUALITY_WIDTHS))
            )
        )
        dfs.append(sheet_df.select(line(sheets, sheet, cells), "position"))
    sheet_rows_df = union_by_name(dfs).withColumn(WORKBOOK, lit(QUALITY_WORKBOOK))
    write_workbooks(sheet_rows_df, ["position"], folder)
