"""PII formats, each with its detection pattern, validation and format-preserving permutation.

Every pseudonym is a valid value of its format and keeps the layout of the original. Formatting does
not affect the mapping, so ``4111 1111 1111 1111`` remains linkable to ``4111111111111111``, and
``1990-03-07`` to ``7 March 1990``.
"""

import string
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_repeat,
    call_function,
    concat,
    concat_ws,
    conv,
    date_format,
    dayofmonth,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    try_to_timestamp,
    when,
    year,
    zip_with,
)

from sondera.llm.feistel import let

# Takes an array of symbols and an array of their radices, and returns the permuted symbols.
Permutation = Callable[[Column, Column], Column]


class PiiFormat(NamedTuple):
    """A PII type. ``rewrite`` returns the pseudonym for a ``pattern`` match, or null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def interleave(segments: Column, replacements: Column) -> Column:
    """Join ``segments`` into a string, inserting ``replacements`` between them."""
    return array_join(
        zip_with(segments, replacements, lambda seg, repl: concat_ws("", seg, repl)), ""
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _transform_digits(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to the array of digits in ``value``, preserving all other characters."""
    return interleave(split(value, r"\d", -1), let(_extract_digits(value), transform))


def _permute_digits(
    digits: Column, prefix_length: Column | int, permute: Permutation
) -> Column:
    suffix = F.slice(digits, lit(prefix_length) + 1, size(digits))
    radices = array_repeat(lit(10), size(digits))
    return concat(F.slice(digits, 1, prefix_length), permute(suffix, radices))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    return (
        aggregate(
            F.transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _pseudonymise_card_like(value: Column, permute: Permutation) -> Column:
    """Permute the digits, preserving the first digit (the card network) and Luhn validity."""

    def permute_number(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            checksum_delta = _luhn_remainder(digits) - _luhn_remainder(
                array_append(payload, 0)
            )
            return array_append(payload, pmod(checksum_delta, lit(10)))

        return let(
            _permute_digits(F.slice(digits, 1, size(digits) - 1), 1, permute),
            append_check_digit,
        )

    return _transform_digits(value, permute_number)


def _pseudonymise_card(value: Column, permute: Permutation) -> Column:
    return when(
        _luhn_remainder(_extract_digits(value)) == 0,
        _pseudonymise_card_like(value, permute),
    )


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


def _iban_check_digits(value: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(2)), lit("00"))
    remainder = aggregate(
        regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymise_iban(value: Column, permute: Permutation) -> Column:
    permuted = _transform_digits(
        value, lambda digits: _permute_digits(digits, 2, permute)
    )
    pseudonym = let(permuted, lambda iban: overlay(iban, _iban_check_digits(iban), 3))
    return when(substring(value, 3, 2) == _iban_check_digits(value), pseudonym)


def _pseudonymise_ssn(value: Column, permute: Permutation) -> Column:
    """Permute within valid SSNs: area 001 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(symbols, lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ip_address(value: Column, permute: Permutation) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = F.transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    permuted = permute(zip_with(octets, lower_bounds, lambda n, low: n - low), radices)
    new_octets = zip_with(
        permuted, lower_bounds, lambda n, low: (n + low).cast("string")
    )
    return when(array_max(octets) <= 255, array_join(new_octets, "."))


def _pseudonymise_phone(value: Column, permute: Permutation) -> Column:
    """Permute the last ten digits, so a number remains linkable with or without a prefix."""
    min_prefix_length = value.startswith("+").cast("int")
    return _transform_digits(
        value,
        lambda digits: _permute_digits(
            digits, greatest(size(digits) - 10, min_prefix_length), permute
        ),
    )


def _pseudonymise_email(value: Column, permute: Permutation) -> Column:
    """Permute the ASCII letters and digits before the top-level domain, preserving case."""
    char_pattern = r"[A-Za-z0-9](?![^.]{0,63}+$)"
    chars = regexp_extract_all(value, lit(char_pattern), 0)

    def get_alphabet(char: Column) -> Column:
        letters = when(char < "a", string.ascii_uppercase).otherwise(
            string.ascii_lowercase
        )
        return when(char < "A", string.digits).otherwise(letters)

    symbols = F.transform(chars, lambda char: position(char, get_alphabet(char)) - 1)
    permuted = permute(
        symbols, F.transform(chars, lambda char: length(get_alphabet(char)))
    )
    new_chars = zip_with(
        chars, permuted, lambda char, n: get_alphabet(char).substr(n + 1, lit(1))
    )
    return interleave(split(value, char_pattern, -1), new_chars)


# Formats are tried in order, so 03/07/1990 is parsed day-first and 03/27/1990 month-first.
_DATE_FORMATS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd.MM.yyyy", "dd-MM-yyyy"),
    *("d/M/yyyy", "d.M.yyyy", "d-M-yyyy", "d/MM/yyyy", "dd/M/yyyy"),
    *("MM/dd/yyyy", "M/d/yyyy", "MM-dd-yyyy", "M-d-yyyy"),
    *("d MMMM yyyy", "dd MMMM yyyy", "MMMM d, yyyy", "MMMM dd, yyyy"),
)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"


def _permute_day(day: Column, permute: Permutation) -> Column:
    """Permute dates from 1900 to 2099 within three disjoint groups.

    Days 1 to 12 of a month and later days are permuted separately, so a pseudonym can be parsed
    both day-first and month-first if and only if the original can. Leap days form the third group.
    """
    year_days = [date(2001, 1, 1) + timedelta(n) for n in range(365)]
    ambiguous_days, unambiguous_days = (
        split(
            lit(
                " ".join(
                    f"{d:%m-%d}" for d in year_days if (d.day > 12) == is_unambiguous
                )
            ),
            " ",
        )
        for is_unambiguous in (False, True)
    )
    month_day = date_format(day, "MM-dd")
    year_offset = year(day) - 1900
    candidate_days = when(dayofmonth(day) > 12, unambiguous_days).otherwise(
        ambiguous_days
    )

    day_index = array_position(candidate_days, month_day) - 1
    regular_date = let(
        permute(array(year_offset, day_index), array(lit(200), size(candidate_days))),
        lambda permuted: concat_ws(
            "-", 1900 + permuted[0], candidate_days[permuted[1]]
        ),
    )
    # The 49 leap days from 1904 onwards are encoded as two base-7 digits.
    leap_date = let(
        permute(
            array(floor((year_offset - 4) / 28), (year_offset - 4) % 28 / 4),
            lit([7, 7]),
        ),
        lambda permuted: concat_ws(
            "-", 1904 + 28 * permuted[0] + 4 * permuted[1], month_day
        ),
    )
    return when(month_day == "02-29", leap_date).otherwise(regular_date).cast("date")


def _date(value: Column, permute: Permutation) -> Column:
    def parse_date(fmt: Column) -> Column:
        return try_to_timestamp(value, fmt).cast("date")

    def format_date(day: Column, fmt: Column) -> Column:
        return call_function("date_format", day, fmt)

    matching_formats = F.filter(
        lit(list(_DATE_FORMATS)), lambda fmt: format_date(parse_date(fmt), fmt) == value
    )

    def pseudonymise_date(fmt: Column) -> Column:
        new_day = let(parse_date(fmt), lambda day: _permute_day(day, permute))
        return when(fmt.isNotNull(), format_date(new_day, fmt))

    return let(get(matching_formats, 0), pseudonymise_date)


_OCTET = r"(?:0|[1-9]\d{0,2})"
_SIXTEEN_DIGITS = r"\d{16}|\d{4}(?:[ -]\d{4}){3}"

EMAIL = PiiFormat(
    "email",
    r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}",
    _pseudonymise_email,
)
IBAN = PiiFormat(
    "iban",
    "|".join(
        rf"(?:{c})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_COUNTRIES.items()
    ),
    _pseudonymise_iban,
)
CARD = PiiFormat(
    "card",
    rf"{_SIXTEEN_DIGITS}|[2-6]\d{{12,18}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}",
    _pseudonymise_card,
)
# A 16-digit number that fails the Luhn check is an account or a mistyped card, so it is still PII.
ACCOUNT = PiiFormat("account", _SIXTEEN_DIGITS, _pseudonymise_card_like)
SOCIAL_SECURITY = PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn)
IP_ADDRESS = PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address)
DATE = PiiFormat(
    "date",
    rf"{_YEAR}[-/]\d\d[-/]\d\d|\d\d?[-./]\d\d?[-./]{_YEAR}"
    rf"|\d\d? {_MONTH} {_YEAR}|{_MONTH} \d\d?, {_YEAR}",
    _date,
)
PHONE = PiiFormat(
    "phone",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
    _pseudonymise_phone,
)

FORMATS = (EMAIL, IBAN, CARD, ACCOUNT, SOCIAL_SECURITY, IP_ADDRESS, DATE, PHONE)
