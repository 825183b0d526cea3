"""Edge case tests for column expressions."""

import random
import unicodedata
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest

from sondera.functions import dates, numbers, paths, scores, text
from tests.brute_force import surveys as plain


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function and maps each input to its result."""

    def apply_to_values(column_fn, values):
        values = list(values)
        df = spark.createDataFrame(pa.table({"value": values}))
        return dict(zip(values, df.select(column_fn("value")).toArrow()[0].to_pylist()))

    return apply_to_values


@pytest.fixture
def check(evaluate):
    def assert_cases(column_fn, cases):
        assert evaluate(column_fn, cases) == cases

    return assert_cases


def test_whitespace_constant_matches_regex_definition(spark):
    all_chars = "".join(map(chr, range(0xD800)))
    whitespace = spark.sql(
        "SELECT regexp_replace(?, ?, '')", [all_chars, text.NON_SPACE]
    ).first()[0]
    assert whitespace == text.WHITE_SPACE


def test_fold_trims_lowercases_and_strips_accents(check):
    cases = {
        "\xa0A  CORUÑA\t": "a  coruna",
        "Großø": "großø",
        "ΟΔΌΣ": "οδος",
        "İ": "i",
        " ": "",
    }
    check(
        text.fold, {**cases, "Ma\N{COMBINING ACUTE ACCENT}laga": "malaga", None: None}
    )


def test_strip_accents_matches_python_across_unicode_scripts(evaluate):
    # Only use characters old enough for all JVM versions to agree on their Unicode category.
    legacy_category = unicodedata.ucd_3_2_0.category
    stable_chars = (
        c
        for c in map(chr, range(0x30000))
        if legacy_category(c) == unicodedata.category(c)
    )
    characters = [
        c for c in stable_chars if legacy_category(c) not in ("Cn", "Cs", "Co")
    ]
    result = evaluate(text.strip_accents, characters)
    for character in characters:
        decomposed = unicodedata.normalize("NFD", character)
        assert result[character] == "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        )


def test_extracts_terms_and_bigrams(check):
    check(
        text.terms,
        {"¡Envío 10/10, mal🙂mal!": ["envio", "mal", "mal"], "7": [], None: None},
    )
    check(
        lambda c: text.adjacent_pairs(text.words(c)),
        {"a\xa0b c": ["a b", "b c"], "a": [], "": []},
    )


def test_parses_day_first_dates(check):
    date_only = dict.fromkeys(
        ["2025-11-03", "3/11/2025", " 03.11.2025 "], datetime(2025, 11, 3)
    )
    with_time = {
        "30-3-2025T02:30": datetime(2025, 3, 30, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = [
        "31/02/2025",
        "2025-11-3",
        "3/11-2025",
        "2025",
        "0000-01-01",
        "2025-11-03 23:59:60",
    ]
    check(
        dates.parse_day_first,
        {**date_only, **with_time, **dict.fromkeys([*invalid, "now", "", None])},
    )


def test_fuzzed_date_and_number_parsing_matches_reference(evaluate):
    rng = random.Random(1)

    def mutate(seed, alphabet):
        position = rng.randrange(len(seed) + 1)
        return (
            seed[:position]
            + rng.choice(alphabet)
            + seed[position + rng.randint(0, 2) :]
        )

    seeds = ["2024-02-29 23:59:59", "1/2/2025", "31.12.1999T00:00", "28-02-2100"] * 1000
    texts = {mutate(seed, "0123459-/.: TZ+") for seed in seeds}
    assert evaluate(dates.parse_day_first, texts) == {
        t: plain.parse_date(t) for t in texts
    }
    texts = {
        mutate(seed, "019+-.eEdf,_x") for seed in ["7", "-1.5", "2e10", "+.5E-3"] * 1000
    }
    assert evaluate(numbers.parse_number, texts) == {
        t: plain.parse_number(t) for t in texts
    }


def test_converts_iso_dates_with_offsets_to_utc(check):
    cases = {
        "2025-01-01 00:30+02:00": datetime(2024, 12, 31, 22, 30),
        "2025-01-01T00:00:07-00:30": datetime(2025, 1, 1, 0, 30, 7),
        "2025-01-01T09:00Z": datetime(2025, 1, 1, 9),
    }
    check(dates.parse_iso_utc, {**cases, "2025-01-01Z": None, "1/1/2025": None})


def test_load_timestamps_are_formatted_in_utc():
    local_time = datetime(2026, 4, 1, 2, 0, 0, 500, timezone(timedelta(hours=2)))
    assert dates.format_load_timestamp(local_time) == "2026-04-01T00:00:00"


def test_parses_decimal_commas_and_integers(check):
    check(
        numbers.parse_decimal_comma,
        {"7,5": 7.5, "1 0": 10, "1.234,5": None, "NaN": None},
    )
    max_long = 2**63 - 1
    cases = {
        "7.0": 7,
        "1e3": 1000,
        str(max_long): max_long,
        str(max_long + 1): None,
        "7.5": None,
    }
    check(numbers.parse_whole_number, {**cases, "1e999": None, "x": None})


def test_rounds_half_to_even(check):
    check(
        lambda c: numbers.round_half_even(c, 2), {5.125: 5.12, 5.375: 5.38, 1.015: 1.01}
    )


def test_formats_decimals_without_scientific_notation(check):
    cases = {
        10.0: "10",
        7.5: "7.5",
        -0.0: "0",
        1e10: "10000000000",
        1.5e-5: "0.000015",
        None: None,
    }
    check(numbers.plain_decimal, cases)


def test_converts_no_answer_phrases_to_null(check):
    check(
        scores.no_answer_to_null,
        {" No SÉ/No contesta": None, "NSNC": None, "ns / nc": "ns / nc"},
    )


def test_builds_and_simplifies_slugs(check):
    check(
        paths.slug_path,
        {
            "Guía/I&D al 5%?.md": "Guía/I-and-D-al-5-percent",
            "a/_index.html": "a/index",
            "a/mi_index.md": "a/mi_index",
            "a/#1.md.png": "a/1.md.png",
        },
    )
    check(paths.simple_slug, {"index": "/", "a/index": "a/", "reindex": "reindex"})


def test_only_valid_escapes_are_decoded(check):
    cases = {"a%20b+c": "a b+c", "%c3%B1%F0%9F%99%82": "ñ🙂", "%2541": "%41"}
    check(
        paths.percent_decode,
        {**cases, "5% %zz %C3 %ED%A0%80 %41%": "5% %zz %C3 %ED%A0%80 A%"},
    )
