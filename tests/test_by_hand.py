"""Small edge-case tests for each query, with manually computed expected results."""

from datetime import date, datetime

import pytest

from sondera import queries
from sondera.queries.inputs import RUN_TIME
from sondera.schema import PAGES_SCHEMA, SEARCHES_SCHEMA
from tests.support import assert_same_rows, make_raw_rows

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def on_responses(spark, tmp_path):
    """Return a function that runs a query on raw rows, each given as values for ``columns``."""

    def run_query(query_name, columns, *rows):
        raw_df = make_raw_rows(
            spark, *(dict(zip(columns.split(), row)) for row in rows)
        )
        raw_df.write.parquet(str(tmp_path / "raw_encuestas.parquet"))
        return queries.catalog()[query_name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def on_pages(spark, tmp_path):
    """Return a function that runs a query on pages, given as empty-page overrides keyed by slug."""

    def run_query(query_name, pages, searches=()):
        defaults = {"links": [], "tags": [], "page_text": ""}
        rows = [
            {
                "slug": slug,
                "file_path": f"{slug}.md",
                "title": slug.upper(),
                **defaults,
                **page,
            }
            for slug, page in pages.items()
        ]
        spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
            f"{tmp_path}/site_pages.parquet"
        )
        searches_df = spark.createDataFrame(list(enumerate(searches)), SEARCHES_SCHEMA)
        searches_df.write.parquet(f"{tmp_path}/saved_searches.parquet")
        return queries.catalog()[query_name](spark, str(tmp_path))

    return run_query


def test_crosstab_treats_null_channel_as_empty(on_responses):
    rows = [("MÁLAGA", None, "1"), ("malaga ", "", "10"), ("Málaga", " ", "NS/NC")]
    result = on_responses(
        "shop_channel_score_crosstab", "tienda canal satisfaccion", *rows
    )
    assert_same_rows(result, [("malaga", "", 1, *[0] * 8, 1, 1, 3)])


def test_tied_shops_share_rank_and_unscored_shops_have_null_rank(on_responses):
    rows = [
        ("a", "4", "Eva"),
        ("a", "8", "EVA"),
        ("b", "6", ""),
        ("c", "5", "x"),
        ("d", None, None),
    ]
    assert_same_rows(
        on_responses(
            "shop_scorecard", "tienda satisfaccion agente", *rows, ("", "9", "x")
        ),
        [
            ("a", 2, 0.0, 1, 6.0, 6.0, 2.0, 1),
            ("b", 1, 0.0, 0, 6.0, 6.0, None, 1),
            ("c", 1, 0.0, 1, 5.0, 5.0, None, 3),
            ("d", 1, 1.0, 0, None, None, None, None),
        ],
    )


def test_agents_with_few_scores_count_only_toward_peer_average(on_responses):
    rows = [("a", "x", "8"), ("a", "y", "8"), ("b", "x", "3")] * 5 + [
        ("a", "z", "2"),
        ("a", "", "1"),
    ]
    assert_same_rows(
        on_responses("agent_ranking_in_shop", "tienda agente satisfaccion", *rows),
        [
            ("a", "x", 5, 8.0, 7.0, 1),
            ("a", "y", 5, 8.0, 7.0, 1),
            ("b", "x", 5, 3.0, None, 1),
        ],
    )


def test_month_comparison_does_not_forward_fill_missing_months(on_responses):
    rows = [
        ("31/3/2024", "2"),
        ("1/1/2025", "4"),
        ("1/3/2025", "9"),
        ("2/3/2025", None),
    ]
    assert_same_rows(
        on_responses("shop_month_comparison", "fecha satisfaccion", *rows).drop(
            "tienda"
        ),
        [
            (datetime(2024, 3, 1), 1, 2.0, 0, None, 0, None),
            (JANUARY, 1, 4.0, 0, None, 0, None),
            (MARCH, 2, 9.0, 0, None, 1, 2.0),
        ],
    )


def test_rolling_window_spans_thirty_calendar_days(on_responses):
    rows = [("1/1/2025 00:01", "2"), ("30/1/2025 23:59", "8"), ("31/1/2025", None)]
    assert_same_rows(
        on_responses("shop_rolling_satisfaction", "fecha satisfaccion", *rows).drop(
            "tienda"
        ),
        [
            (date(2025, 1, d), 1, n, mean)
            for d, n, mean in [(1, 1, 2.0), (30, 2, 5.0), (31, 2, 8.0)]
        ],
    )


def test_lowest_rated_products_break_ties_by_volume_then_name(on_responses):
    rows = [("a", product, "2") for product in "pqrs"] * 5 + [
        ("a", "s", "2"),
        (None, "p", "8"),
    ]
    assert_same_rows(
        on_responses("lowest_rated_products", "tienda producto satisfaccion", *rows),
        [
            ("a", 1, "s", 6, 2.0, 2.0),
            ("a", 2, "p", 5, 2.0, 3.0),
            ("a", 3, "q", 5, 2.0, 2.0),
        ],
    )


def test_reporting_gap_requires_seven_days_without_responses(on_responses):
    result = on_responses(
        "shop_reporting_gaps", "fecha", ["1/1/2025"], ["8/1/2025"], ["16/1/2025"]
    )
    assert_same_rows(result, [("centro", date(2025, 1, 9), date(2025, 1, 15), 7)])


def test_column_profile_reports_typed_values(on_responses):
    result = on_responses(
        "batch_column_profile", "satisfaccion", ["7,50"], ["mal"], ["7.5"]
    )
    expected = [("lote", "satisfaccion", "double", 1, 33.33, 1, "7.5; <NA>; 7.5")]
    assert_same_rows(result.filter("columna = 'satisfaccion'"), expected)


def test_column_widths_fit_header_and_are_capped_at_sixty(on_responses):
    result = on_responses(
        "batch_column_widths", "canal comentario", (" Teléfono ", "x" * 59)
    )
    assert_same_rows(
        result.filter("columna IN ('canal', 'comentario', 'idioma')").drop("_batch_id"),
        [("canal", 9, 11), ("comentario", 59, 60), ("idioma", 0, 8)],
    )


def test_spelling_variants_break_ties_lexicographically(on_responses):
    rows = [["ñ"], ["ñ"], ["N"], ["ß"], [" "], [None]]
    result = on_responses("dimension_spelling_variants", "agente", *rows)
    expected = [("agente", "n", 3, 3, "N", 1), ("agente", "ß", 1, 1, "ß", 1)]
    assert_same_rows(result.filter("dimension = 'agente'"), expected)


def test_score_audit_classifies_raw_values(on_responses):
    rows = [[None], [" "], ["NS/NC"], ["7.0"], ["7.5"], ["7,5"], ["7d"]]
    assert_same_rows(
        on_responses("score_value_audit", "satisfaccion", *rows).drop("n_batches"),
        [
            ("", "blank", None, 2),
            ("ns/nc", "no_answer", None, 1),
            ("7.0", "valid", 7.0, 1),
            ("7.5", "out_of_range", 7.5, 1),
            ("7,5", "repairable", 7.5, 1),
            ("7d", "junk", None, 1),
        ],
    )


def test_date_is_ambiguous_only_if_day_month_swap_gives_another_date(on_responses):
    rows = [
        ["2/2/2025 00:00"],
        ["12/2/2025"],
        ["13/2/2025"],
        ["30/2/2025 10:00"],
        [" "],
    ]
    assert_same_rows(
        on_responses("date_format_audit", "fecha", *rows).drop("_batch_id"),
        [
            ("slash", 3, 1, 1, date(2025, 2, 2), date(2025, 2, 13)),
            ("invalid", 1, 0, 0, None, None),
            ("missing", 1, 0, 0, None, None),
        ],
    )


def test_reconciliation_treats_null_and_empty_keys_as_distinct(on_responses):
    rows = [("A", 1), ("A", 1), (" A", 2), (None, 3), (None, 4), ("", 5)]
    result = on_responses("batch_reconciliation", "id_respuesta _row_ord", *rows)
    assert_same_rows(result, [("lote", 6, 1, 2, 1, 1, 2)])


def test_combined_quarantine_reasons_are_grouped_separately(on_responses):
    rows = [
        (None, "?", "0"),
        (" ", "?", "7"),
        ("", "1/1/2025", "7"),
        ("a", "1/1/2025", "7"),
    ]
    assert_same_rows(
        on_responses("shop_quarantine_reasons", "tienda fecha satisfaccion", *rows),
        [
            ("", "fecha_invalida", 1, 3, 1 / 3, 1),
            ("", "fecha_invalida;satisf_fuera_rango", 1, 3, 1 / 3, 2),
        ],
    )


def test_duplicate_detection_is_null_safe_and_case_sensitive_on_comments(on_responses):
    rows = [
        ("bien", None),
        (" bien", None),
        ("Bien", None),
        ("bien", ""),
        ("", None),
        ("", None),
    ]
    result = on_responses("repeated_submissions", "comentario agente", *rows)
    assert_same_rows(result, [("R1", "R1", 2, False), ("R2", "R1", 2, True)])


def test_drift_treats_null_scores_as_a_category(on_responses):
    rows = [("a", "2"), ("a", None), ("b", "2"), ("b", "2"), ("b", "2"), ("b", "6")]
    result = on_responses("batch_score_drift", "_batch_id satisfaccion", *rows)
    assert_same_rows(result, [("a", 2, 0.5, 2.0, 3.0), ("b", 4, 0.5, 3.0, 2.0)])


def test_terms_are_counted_once_per_response(on_responses):
    rows = [("envío ENVIO2raro", "5"), ("Envío", "6"), *[("envio, raro", None)] * 3]
    result = on_responses("comment_term_scores", "comentario satisfaccion", *rows)
    assert_same_rows(result, [("envio", 5, 2, 1, 5.5)])


def test_version_history_distinguishes_null_from_empty_and_ignores_padding(
    on_responses,
):
    rows = [
        ("A", "1", None, "7"),
        ("A", "1", "", "8"),
        ("A", "2", " ", " 8"),
        (" ", "1", "x", "1"),
    ]
    result = on_responses(
        "response_version_history", "id_respuesta _ingest_ts canal satisfaccion", *rows
    )
    assert_same_rows(
        result.select("version", "valid_from", "valid_to", "changed"),
        [(1, "1", "1", None), (2, "1", "2", "canal,satisfaccion"), (3, "2", None, "")],
    )


def test_masked_responses_report_latest_valid_version(on_responses):
    rows = [
        ("A", "3"),
        ("A", "NS/NC"),
        ("A", "0"),
        ("A", "11"),
        ("B", "0"),
        ("B", "5"),
        ("C", "0"),
    ]
    result = on_responses("masked_valid_responses", "id_respuesta satisfaccion", *rows)
    assert_same_rows(
        result.select("id_respuesta", "valid_score", "n_later"), [("A", None, 2)]
    )


def test_revision_matrix_compares_first_and_last_versions(on_responses):
    rows = [("A", "3"), ("A", "9"), ("A", "3.0"), ("B", "3"), ("B", "0"), ("C", "3")]
    result = on_responses("score_revision_matrix", "id_respuesta satisfaccion", *rows)
    assert_same_rows(result, [("3", "3", 1, 0.5), ("3", "fuera_rango", 1, 0.5)])


def test_restatements_skip_no_op_updates_and_cover_old_and_new_months(on_responses):
    rows = [("A", "1", "1/1/2025"), ("A", "2", "2/1/2025"), ("A", "3", "1/2/2025")]
    assert_same_rows(
        on_responses(
            "monthly_trend_restatements", "id_respuesta _ingest_ts fecha", *rows
        ),
        [
            ("1", JANUARY, 1, 1, 7.0, 1),
            ("3", JANUARY, 0, 0, None, -1),
            ("3", FEBRUARY, 1, 1, 7.0, 1),
        ],
    )


def test_arrival_time_uses_first_version_even_if_invalid(on_responses):
    rows = [
        ("A", "2024-12-31T23:00:00", "?"),
        ("A", "2025-06-01T00:00:00", "1/1/2025"),
        ("B", "2025-02-01T00:00:00", "31/1/2025"),
        ("C", "sin fecha", "1/1/2025"),
    ]
    result = on_responses(
        "late_arrival_profile", "id_respuesta _ingest_ts fecha", *rows
    )
    assert_same_rows(result, [(JANUARY, -1, 1, 0.5), (JANUARY, 1, 1, 1.0)])


def test_cube_distinguishes_null_channel_from_total(on_responses):
    result = on_responses(
        "satisfaction_cube", "canal satisfaccion", (None, "4"), ("", None)
    )
    assert_same_rows(
        result.filter("rolled_up IN (5, 7)").drop("mes", "producto"),
        [(5, None, 1, 0, 4.0), (5, "", 1, 1, None), (7, None, 2, 1, 4.0)],
    )


LINKED_PAGES = {
    "a": {"links": ["a", "b/", "b/", "b", None, "tags/t"], "tags": ["t", "u/v"]},
    "b/index": {"links": ["a", "A"]},
    "tags/t": {},
    "c": {},
}


def test_backlinks_count_self_links_and_duplicate_links_once(on_pages):
    assert_same_rows(
        on_pages("page_backlinks", LINKED_PAGES).drop("source_title"),
        [
            ("a", "a", 2),
            ("a", "b/index", 2),
            ("b/index", "a", 1),
            ("tags/t", "a", 1),
            ("c", None, 0),
        ],
    )


def test_link_and_tag_to_same_node_are_separate_edges(on_pages):
    assert_same_rows(
        on_pages("page_link_graph", LINKED_PAGES),
        [
            ("a", True, 5, 2, 6),
            ("b/", True, 1, 1, 2),
            ("tags/t", True, 0, 2, 2),
            ("tags/u/v", False, 0, 1, 1),
            ("c", True, 0, 0, 0),
        ],
    )


def test_local_graph_includes_neighbour_self_links(on_pages):
    expected = [("a", 4, 6), ("b/index", 2, 3), ("tags/t", 2, 3), ("c", 1, 0)]
    assert_same_rows(on_pages("page_local_graph_sizes", LINKED_PAGES), expected)


def test_tag_index_sorts_folder_pages_first_and_undated_pages_last(on_pages):
    pages = {
        "a": {"tags": ["t/u", "t/v"]},
        "b": {"tags": ["t", None], "modified_at": JANUARY},
        "z/index": {"tags": ["t"]},
    }
    assert_same_rows(
        on_pages("tag_index", pages).filter("tag <> 't/v'").drop("title"),
        [
            ("t", 1, "z/index", 3, 2),
            ("t", 2, "b", 3, 2),
            ("t", 3, "a", 3, 2),
            ("t/u", 1, "a", 1, 1),
        ],
    )


def test_subfolder_date_is_derived_from_direct_children(on_pages):
    dates = {"f/p": MARCH, "f/a/q": JANUARY, "f/a/x/index": FEBRUARY, "f/b/y/q": MARCH}
    result = on_pages(
        "folder_listing", {slug: {"modified_at": day} for slug, day in dates.items()}
    )
    assert_same_rows(
        result.filter("folder = 'f'").select(
            "child", "title", "modified_at", "position"
        ),
        [
            ("f/b/index", "b", RUN_TIME, 1),
            ("f/a/index", "a", FEBRUARY, 2),
            ("f/p", "F/P", MARCH, 3),
        ],
    )


def test_breadcrumbs_fall_back_to_directory_name_without_index_page(on_pages):
    pages = {
        "I-and-D/100-percent/x/n": {"file_path": "I&D/100%/x/n.md", "title": "Nota"},
        "I-and-D/100-percent/x/index": {"title": "Equis"},
    }
    result = (
        on_pages("page_breadcrumbs", pages)
        .filter("slug LIKE '%/n'")
        .select("position", "label")
    )
    assert_same_rows(
        result, enumerate(["Home", "I&D", "100%", "Equis", "Nota"], start=1)
    )


SEARCH_PAGES = {
    "a": {"title": "Datos", "page_text": "el año", "tags": ["t/u"]},
    "b": {"page_text": "un dato del año", "tags": ["x", "t"]},
    "c": {"page_text": "DATO (año)", "tags": ["T"]},
}


def test_prefix_search_requires_all_terms_to_match_in_same_field(on_pages):
    assert_same_rows(
        on_pages(
            "page_prefix_search", SEARCH_PAGES, ["dat", "dat año", "ano", " ", None]
        ),
        [
            (0, 1, "a", "title"),
            (0, 2, "c", "content"),
            (0, 3, "b", "content"),
            (1, 1, "b", "content"),
        ],
    )


def test_search_within_tag_requires_exact_tag_match(on_pages):
    assert_same_rows(
        on_pages("page_tag_search", SEARCH_PAGES, ["#t dat", "#t", "#"]),
        [
            (0, 1, "b", "content"),
            (1, 1, "a", "tags"),
            (1, 2, "c", "tags"),
            (1, 3, "b", "tags"),
        ],
    )
