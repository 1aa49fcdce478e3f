"""Tests for the column expressions."""

import random
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array_size, col, lit

from smeltery.functions import text
from smeltery.functions.charsets import CHARSETS, decode
from smeltery.functions.dates import parse_date
from smeltery.functions.delimited import Dialect, field_at
from smeltery.functions.numbers import parse_integer, parse_number, to_money
from smeltery.operators.relational import literal_rows
from tests.support import brute_force


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, configure, request):
    """Return a helper that maps each input to an expression's result, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(column_fn, inputs, data_type="string"):
        df = literal_rows(
            spark, [(value,) for value in inputs], f"value {data_type}"
        ).repartition(2)
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate_expression


def test_parse_number_accepts_only_finite_numeric_strings(evaluate):
    expected = {
        "+3": 3.0,
        " -2.50 ": -2.5,
        "1999e-2": 19.99,
        "5.": 5.0,
        ".5": 0.5,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "1e",
            "1d",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e999",
            "5,00",
            "1\n",
            "٣",
        ]
    )
    assert evaluate(parse_number, expected) == expected


def test_parse_integer_rounds_half_away_from_zero_without_precision_loss(evaluate):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        "1e3": 1000,
        "0e99": 0,
        "1e-999999999": 0,
    }
    expected |= {
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": None,
    }
    assert evaluate(parse_integer, expected) == expected


def test_unsigned_integer_is_null_when_absolute_value_overflows(evaluate):
    expected = {
        "-7": 7,
        "-9223372036854775807": 2**63 - 1,
        "-9223372036854775808": None,
        "1e19": None,
    }
    assert (
        evaluate(lambda value: parse_integer(value, signed=False), expected) == expected
    )


def test_to_money_rounds_decimal_representation(evaluate):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e300: None,
        float("inf"): None,
        None: None,
    }
    assert evaluate(to_money, expected, "double") == expected


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    date_strings = [
        " 2024-03-07 ",
        "2024-03-07T23:59:59",
        "3/7/2024",
        "03/07/2024",
        "07-Mar-2024",
        "07-mAR-2024",
    ]
    expected = dict.fromkeys(date_strings, date(2024, 3, 7)) | {
        "2024-02-29": date(2024, 2, 29)
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2024-3-7",
            "2023-02-29",
            "13/1/2024",
            "07-Abc-2024",
            "0000-01-01",
        ]
    )
    expected |= dict.fromkeys(
        ["2024-03-07 soon", "2024-03-07T24:00:00", "2024-03-07\n"]
    )
    assert evaluate(parse_date, expected) == expected


def test_email_validation_and_repair_are_independent(evaluate):
    validated = {
        " A@@B..test ": "a@@b..test",
        "a.b@host": None,
        "a.test": None,
        None: None,
    }
    repaired = {
        " A@@@B..test ": "a@b.test",
        "no..host": "no.host",
        ".@.@": ".@.@",
        None: None,
    }
    assert evaluate(text.validated_email, validated) == validated
    assert evaluate(text.repaired_email, repaired) == repaired


def test_trim_or_default_trims_only_spaces(evaluate):
    expected = {None: "?", "": "?", "  ": "?", " a ": "a", "\t": "\t"}
    assert (
        evaluate(lambda value: text.trim_or_default(value, "?"), expected) == expected
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        (None, None),
    ]
    fingerprints = literal_rows(spark, pairs, "x string, y string").select(
        text.fingerprint("x", "y")
    )
    assert fingerprints.distinct().dropna().count() == 6


def test_split_matches_reference_parser_on_all_short_lines(evaluate):
    lines = [
        "".join(characters)
        for size in range(7)
        for characters in product('x,"', repeat=size)
    ]
    assert evaluate(Dialect().split, lines) == {
        line: brute_force.parse_csv_fields(line) for line in lines
    }


def test_empty_and_missing_fields_are_null(spark):
    df = spark.sql("SELECT array('a', '', ' ') AS fields")
    assert df.select(
        [field_at("fields", position) for position in range(4)]
    ).first() == ("a", None, " ", None)


def test_very_long_lines_do_not_overflow_the_stack(evaluate):
    expected = {'"' + '""x' * 100_000 + '"': 1, '"x",' * 100_000: 100_001}
    assert (
        evaluate(lambda line: array_size(Dialect().split(line)), expected) == expected
    )


@pytest.mark.parametrize("charset", CHARSETS)
def test_decode_replaces_invalid_bytes_like_python(evaluate, charset):
    rng = random.Random(0)
    alphabet = [0x00, 0x41, 0x80, 0xA9, 0xC3, 0xD8, 0xDC, 0xE2, 0xF0, 0xFE, 0xFF]
    inputs = {bytes(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(500)}
    expected = {data: data.decode(charset, errors="replace") for data in inputs}
    assert (
        evaluate(lambda data: decode(data, lit(charset)), inputs, "binary") == expected
    )
