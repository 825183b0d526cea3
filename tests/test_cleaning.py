"""Tests for the validation rules that route rows to clean or quarantine, and reports on both."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnull, lit

from sondera.operators.rules import Rule
from sondera.plans.refresh import publish_layers, publish_quality, publish_report
from sondera.sinks.tables import Warehouse
from sondera.surveys import cleaning
from tests.brute_force.surveys import read_sheets
from tests.support import make_raw_rows, to_sorted_tuples


def get_validation_results(raw_df, *columns):
    validated_df = cleaning.validate_latest_responses(raw_df)
    return to_sorted_tuples(
        validated_df.select(*columns, cleaning.clean_score(), "_quarantine_reason")
    )


def test_validation_rules_report_violations_in_order(spark):
    rows = [
        ("2025-11-03", "A", "1"),
        ("2025-11-30", "B", " 10 "),
        ("2025-12-01", "C", "No Sé/No Contesta"),
        ("2025-12-01", "D", "7d"),
        ("2025-12-01", "E", "7.5"),
        ("2025-02-31", "F", "1e999"),
        (None, None, "-1"),
        ("2025-12-04", "  ", "5"),
    ]
    raw_df = make_raw_rows(
        spark,
        *(dict(zip(("fecha", "id_respuesta", "satisfaccion"), row)) for row in rows)
    )
    assert get_validation_results(raw_df, "id_respuesta") == [
        ("", None, "id_respuesta_vacio"),
        ("A", 1, None),
        ("B", 10, None),
        ("C", None, None),
        ("D", None, None),
        ("E", None, "satisf_fuera_rango"),
        ("F", None, "fecha_invalida;satisf_fuera_rango"),
        (None, None, "fecha_invalida;satisf_fuera_rango;id_respuesta_vacio"),
    ]


def test_dedup_keeps_latest_by_ingest_time_file_and_row_even_if_invalid(spark):
    raw_df = make_raw_rows(
        spark,
        {
            "id_respuesta": "A",
            "satisfaccion": "1",
            "_ingest_ts": "2026",
            "_source_file": "a",
        },
        {"id_respuesta": "A", "satisfaccion": "2"},
        {"id_respuesta": "B", "satisfaccion": "3", "_source_file": "z"},
        {"id_respuesta": "B", "satisfaccion": "4"},
        {"id_respuesta": "b", "satisfaccion": "5"},
        {"id_respuesta": " b ", "satisfaccion": "99"},
    )
    expected = [("A", 1, None), ("B", 3, None), ("b", None, "satisf_fuera_rango")]
    assert get_validation_results(raw_df, "id_respuesta") == expected


def test_accepts_missing_lineage_unnormalized_headers_and_non_string_columns(spark):
    rows = [
        (7, date(2025, 1, 2), 3.0),
        (7, date(2025, 1, 3), 4.0),
        (8, None, float("nan")),
    ]
    df = spark.createDataFrame(rows, [" ID_Respuesta", "FECHA ", "Satisfaccion"])
    assert get_validation_results(df, "id_respuesta", cleaning.DATE) == [
        ("7", datetime(2025, 1, 3), 4, None),
        ("8", None, None, "fecha_invalida"),
    ]


@pytest.mark.parametrize(
    ("absent", "reason"),
    [
        ("satisfaccion", None),
        ("fecha", "fecha_invalida"),
        ("id_respuesta", "id_respuesta_vacio"),
    ],
)
def test_missing_column_is_treated_as_all_null(spark, absent, reason):
    assert (
        get_validation_results(make_raw_rows(spark, {}, {}).drop(absent))
        == [(None, reason)] * 2
    )


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="fecha"):
        cleaning.validate_latest_responses(
            make_raw_rows(spark, {}).withColumn("fecha ", lit("x"))
        )


def test_applies_custom_rule_and_rejects_duplicate_rules(spark):
    raw_df = make_raw_rows(
        spark, {"satisfaccion": "1"}, {"satisfaccion": "0"}, {"satisfaccion": None}
    )
    custom_rule = Rule("queja_muda", (col(cleaning.NUMBER) < 3) & isnull("comentario"))
    assert to_sorted_tuples(
        cleaning.find_rule_violations(raw_df, [custom_rule]).select(
            "reasons", "was_clean"
        )
    ) == [
        ("queja_muda", True),
        ("satisf_fuera_rango;queja_muda", False),
    ]
    with pytest.raises(ValueError, match="distinct"):
        cleaning.find_rule_violations(raw_df, [custom_rule, custom_rule])


def test_publish_overwrites_table_data_and_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="capas")
    publish_layers(
        make_raw_rows(spark, {}, {}).withColumn("antigua", lit(1)), warehouse
    )
    publish_layers(make_raw_rows(spark, {}).withColumn("vacia", lit(None)), warehouse)
    clean_df = spark.table("capas.clean_encuestas")
    assert clean_df.count() == 1 and "antigua" not in clean_df.columns
    assert {("vacia", "string"), ("agente", "string"), ("satisfaccion", "bigint")} < {
        *clean_df.dtypes
    }


def generate_reports(raw_df, folder):
    responses_df = cleaning.combine_layers(cleaning.validate_latest_responses(raw_df))
    publish_report(responses_df, str(folder))
    publish_quality(responses_df, str(folder))
    sheets = read_sheets((folder / "informe_de_calidad.xlsx").read_bytes())
    return (folder / "reporte.md").read_text(), sheets


def test_report_tables_are_sorted(spark, tmp_path):
    rows = [
        {"satisfaccion": "10"},
        {"satisfaccion": "9"},
        {"fecha": "1/12/2024", "satisfaccion": None},
    ]
    rows += [{"fecha": None}, {"satisfaccion": "0"}, {"satisfaccion": "11"}]
    report, sheets = generate_reports(make_raw_rows(spark, *rows), tmp_path)
    assert report.count("\n## ") == 6
    assert "2024-12-01 — 2025-03-10" in report
    assert "| Porcentaje de NS/NC | 33.3 |\n| Satisfacción media | 9.50 |" in report
    assert "| 8 | 0 |\n| 9 | 1 |\n| 10 | 1 |\n| NS/NC | 1 |" in report
    assert "| 2024-12 | 1 | NA |\n| 2025-03 | 2 | 9.50 |" in report
    assert "| satisf_fuera_rango | 2 |\n| fecha_invalida | 1 |" in report
    assert sheets["nulos_por_campo"][:3] == [
        ["campo", "n_nulos"],
        ["agente", "3"],
        ["comentario", "3"],
    ]
    assert sheets["quarantine_resumen"][1:] == [
        ["satisf_fuera_rango", "2"],
        ["fecha_invalida", "1"],
    ]


def test_empty_input_overwrites_existing_reports(spark, tmp_path):
    generate_reports(make_raw_rows(spark, {}), tmp_path)
    report, sheets = generate_reports(make_raw_rows(spark), tmp_path)
    assert "NA — NA" in report and "| Satisfacción media | NA |" in report
    assert "| mes |" not in report and "| causa |" not in report
    assert sheets == {
        "nulos_por_campo": [["campo", "n_nulos"]],
        "quarantine_resumen": [["causa", "n"]],
    }
    assert {file.name for file in tmp_path.iterdir()} == {
        "reporte.md",
        "informe_de_calidad.xlsx",
    }
