"""Pseudonyms are valid, linked and reversible. All personal data here is made up for the tests."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, size

from sondera.llm import feistel, pii, pii_formats, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_corpus,
    get_physical_plan,
    rows,
    uses_python_worker,
)
from tests.support import load, to_sorted_tuples

SECRET = "made up for the test"

VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "account": ["9807915762804491"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001", "667-10-0010"],
    "ip": ["192.0.2.44", "255.255.255.255", "10.0.99.100"],
    "phone": [
        "+1 (212) 555-0187",
        "212-555-0187",
        "(212) 555.0187",
        "+44 20 7946 0958",
    ],
    "email": [
        "ana.perez+7@mail.example.com",
        "ANA.Perez+7@Mail.Example.com",
        "a@b.example",
    ],
    "date": [
        "1990-03-27",
        "27/03/1990",
        "03/27/1990",
        "27.03.1990",
        "2000-02-29",
        "1900-01-01",
    ],
}
INVALID_PII = [
    "4111111111111 and 1700000000000 are no cards",
    "DE88370400440532013000",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 version 2.0. 3.14159265358979323",
    "2023-02-29 31/04/2020 13/13/2020 1899-12-31",
    "x4111111111111111 41111111111111111111111 user@localhost @handle 12-34",
]


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def symbols(value):
    return re.sub(r"[\W_]", "", value).lower()


def passes_luhn(value):
    digits = [int(digit) for digit in symbols(value)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def replace(spark, texts, secret=SECRET, **options):
    return rows(pii.pseudonymise(make_corpus(spark, texts), secret, **options))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [(kind, value) for kind, values in VALID_PII.items() for value in values]
    pseudonyms_by_kind = {kind: [] for kind in VALID_PII}
    for (kind, value), row in zip(
        values, replace(spark, [f"See ({v}), {v}." for _, v in values])
    ):
        pseudonym = row["findings"][0]["pseudonym"]
        assert row["findings"] == [{"kind": kind, "pseudonym": pseudonym}] * 2
        assert row["text"] == f"See ({pseudonym}), {pseudonym}."
        assert pseudonym != value and shape(pseudonym) == shape(value)
        pseudonyms_by_kind[kind].append(pseudonym)
    return pseudonyms_by_kind


@pytest.mark.parametrize("radices", [[10, 10, 10], [7, 3], [26], [2, 5, 3, 4]])
def test_feistel_network_is_an_invertible_permutation(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    df = spark.createDataFrame([(digits,) for digits in domain], "plain array<int>")
    encrypted = feistel.permute(col("plain"), lit(radices), lit(SECRET))
    result = df.select(
        encrypted, feistel.permute(encrypted, lit(radices), lit(SECRET), True)
    )
    permuted, restored = map(list, zip(*result.collect()))
    assert sorted(permuted) == restored == domain != permuted


def test_pseudonyms_pass_format_validation(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"])) and not passes_luhn(
        *pseudonyms["account"]
    )
    for iban in map(symbols, pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    for ssn in pseudonyms["ssn"]:
        assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
    assert all(map(ipaddress.ip_address, pseudonyms["ip"]))


def test_pseudonyms_are_consistent_across_format_variants(pseudonyms):
    for kind in ("card", "iban", "email"):
        assert symbols(pseudonyms[kind][0]) == symbols(pseudonyms[kind][1])
    assert len({symbols(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    date_formats = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y")
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_dates_map_to_distinct_valid_dates(spark):
    dates = [date(1999, 12, 1) + timedelta(n) for n in range(500)] + [
        date(2099, 12, 31)
    ]
    texts = [f"{d}T08:00; {d.day} {d:%B %Y}; {d:%B} {d.day}, {d.year}" for d in dates]
    pseudonymised = [
        row["text"] for row in replace(spark, texts, formats=[pii_formats.DATE])
    ]
    date_formats = ("%Y-%m-%dT08:00", "%d %B %Y", "%B %d, %Y")
    parsed_dates = [
        set(map(datetime.strptime, text.split("; "), date_formats))
        for text in pseudonymised
    ]
    assert {len(row_dates) for row_dates in parsed_dates} == {1}
    assert len(set.union(*parsed_dates)) == len(dates)


def test_pseudonymisation_is_reversible_and_depends_on_secret(spark):
    text = " and ".join(value for values in VALID_PII.values() for value in values)
    (pseudonymised,) = replace(spark, [text])
    assert replace(spark, [pseudonymised["text"]], restore=True)[0]["text"] == text
    assert replace(spark, [text], "another")[0]["text"] not in (
        text,
        pseudonymised["text"],
    )


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark, pseudonyms):
    unchanged = [
        *EDGE_CASE_TEXTS,
        *INVALID_PII,
        "7" * 200_000,
        "a." * 200_000 + "@",
        "1 " * 200_000,
    ]
    long_prefix = "filler " * 300_000
    texts = [
        *unchanged,
        long_prefix + VALID_PII["ip"][0],
        long_prefix + VALID_PII["ip"][0],
    ]
    ids = [None, *range(len(unchanged) - 1), 90, 90]
    extra_columns = make_conflicting_columns(texts, "findings_found", "kind")
    result = pii.pseudonymise(make_corpus(spark, texts, ids, **extra_columns), SECRET)
    expected = [*unchanged, *[long_prefix + pseudonyms["ip"][0]] * 2]
    n_findings = [0] * len(unchanged) + [1, 1]
    counts_df = result.withColumn("findings", size("findings"))
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        zip(ids, expected, *extra_columns.values(), n_findings)
    )
    assert replace(spark, []) == []


def test_pseudonymises_sample_corpus_without_python_workers_or_shuffle(
    spark, sample_dir, capsys
):
    pseudonymised_df = queries.pseudonymised_documents(spark, sample_dir)
    plan = get_physical_plan(pseudonymised_df, capsys)
    assert not uses_python_worker(plan) and "Exchange" not in plan
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    result = collect_by_id(pseudonymised_df)
    for doc in load(sample_dir, "documents"):
        values, row = pii_pattern.findall(doc["text"]), result[doc["doc_id"]]
        assert row["n_replaced"] == len(values) and shape(row["text"]) == shape(
            doc["text"]
        )
        assert not any(value in row["text"] for value in values)
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", doc["text"])
