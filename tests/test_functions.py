"""Tests for column functions. The malformed strings are synthetic test data."""

import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyward.functions import numbers, parsing, text, times
from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.literals import create_literal_df
from tallyward.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    DECIMAL_AMOUNT,
    TEXT,
    TIMESTAMP_NTZ,
    struct_of,
)
from tallyward.session import settings
from tests.support import (
    evaluate_column_function,
    money,
    table,
    collect_sorted_tuples,
    values,
)


def assert_function_outputs(spark, function, cases, data_type=TEXT):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.strip,
        {"\t a  b \n": "a  b", "\u3000": "", "\u200ba": "\u200ba", None: None},
    )


def test_strip_handles_long_inner_whitespace_efficiently(spark):
    long_text = "a" + " " * 300_000 + "b"
    assert evaluate_column_function(spark, text.strip, [long_text + " "]) == [long_text]


def test_case_conversion_uses_full_unicode_mapping(spark):
    words = [
        "o'neil-SMITH",
        "r2d2",
        "ΟΔΥΣΣΕΥΣ",
        "ÉMILE zola",
        "renée",
        "STRAßE",
        "жанна д'арк",
        "İPEK",
        "",
    ]
    assert evaluate_column_function(spark, text.title_case, words) == [
        word.title() for word in words
    ]
    assert evaluate_column_function(spark, text.strip_lower, words) == [
        word.lower() for word in words
    ]


def test_format_id_pads_without_truncating(spark):
    assert_function_outputs(
        spark,
        lambda col: text.format_id("U", col, 4),
        {7: "U0007", 123456: "U123456"},
        BIGINT,
    )


def test_full_name_propagates_null(spark):
    assert_function_outputs(
        spark,
        lambda first_name: text.full_name(first_name, F.lit("Lo")),
        {"Ivy": "Ivy Lo", "": " Lo", None: None},
    )


def test_to_number_requires_plain_decimals_and_rounds_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+7": "7",
        "0" * 50 + "3": "3",
        "0.00" + "4" * 60: "0",
    }
    invalid = [
        "9999999999.995",
        "1e3",
        "NaN",
        " 5",
        "5\n",
        "5.",
        ".5",
        "1,000",
        "٣",
        "",
        None,
    ]
    expected = {raw: money(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_function_outputs(
        spark, lambda col: parsing.to_number(col, DECIMAL_AMOUNT), expected
    )


def test_to_timestamp_requires_valid_datetime_in_exact_format(spark):
    valid = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    invalid = [
        "2026-02-29 00:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01",
        "2026-03-01 10:00",
        "2026-03-01T10:00:00",
    ]
    assert_function_outputs(spark, parsing.to_timestamp, valid | dict.fromkeys(invalid))


def test_strict_to_timestamp_raises_on_malformed_input_but_allows_null(spark):
    def parse_strict(col):
        return parsing.to_timestamp(col, strict=True)

    assert evaluate_column_function(spark, parse_strict, [None]) == [None]
    with pytest.raises(PySparkException, match="not a timestamp: soon"):
        evaluate_column_function(spark, parse_strict, ["soon"])


def test_extract_field_stops_at_next_key(spark):
    cases = {
        "item=desk lamp user=a": "desk lamp",
        "user=a\titem= x=y": None,
        "item=x=y z\r\n": "x=y z",
        "item=first item=second": "first",
        "item= item=second": None,
        "subitem=no Item=no": None,
        "item=" + "word " * 50_000: ("word " * 50_000).strip(),
    }
    assert_function_outputs(
        spark, lambda line: parsing.extract_field(line, "item"), cases
    )


def test_extract_field_matches_python_reference_on_random_lines(spark):
    def extract_expected_item(line):
        parts = re.split(r"(?<!\S)(\w+)=", line, flags=re.ASCII)
        items = [value for key, value in zip(parts[1::2], parts[2::2]) if key == "item"]
        return (items[0].strip(parsing.ASCII_WHITESPACE) or None) if items else None

    rng = Random(0)
    tokens = [
        "item=",
        "item=",
        "x=",
        "=",
        " ",
        " ",
        "\t",
        "\r\n",
        "\xa0",
        "a",
        "_",
        "é",
        "-",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5_000)]
    assert evaluate_column_function(
        spark, lambda line: parsing.extract_field(line, "item"), lines
    ) == list(map(extract_expected_item, lines))


def test_extract_field_rejects_regex_as_field_name(spark):
    with pytest.raises(ValueError, match="field name"):
        parsing.extract_field(F.lit(""), "a|b")


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_divide_and_round_avoids_double_rounding(spark, mode):
    pairs = [
        (numerator, denominator)
        for numerator in range(-25, 26)
        for denominator in (1, 4, 20)
    ] + [(1_499_999_999, 10**10)]
    quotient = numbers.divide_and_round(
        F.col("top"),
        F.col("count"),
        DecimalType(11, 1),
        half_even=mode == ROUND_HALF_EVEN,
    )
    for numerator, denominator, actual in collect_sorted_tuples(
        table(spark, [*pairs, (1, 0)], top=BIGINT, count=BIGINT).select("*", quotient)
    ):
        assert actual == (
            (Decimal(numerator) / denominator).quantize(Decimal("0.1"), mode)
            if denominator
            else None
        )


def test_floor_div_rounds_toward_negative_infinity(spark):
    expected = {number: number // 10 for number in (-11, -10, -1, 0, 9, 2**62 + 1)}
    assert_function_outputs(
        spark, lambda col: numbers.floor_div(col, 10), expected, BIGINT
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate_column_function(
        spark, numbers.finite, [1.5, float("nan"), float("-inf")], DOUBLE
    ) == [1.5, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="does not fit"
    ):
        evaluate_column_function(
            spark,
            lambda col: numbers.checked_cast(col, DECIMAL_AMOUNT),
            [10**10],
            BIGINT,
        )


def test_epoch_micros_ignores_dst_and_supports_full_datetime_range(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]
    expected = {
        timestamp: times.to_micros(timestamp - times.EPOCH) for timestamp in timestamps
    }
    assert_function_outputs(spark, times.epoch_micros, expected, TIMESTAMP_NTZ)


def test_run_timestamp_converts_to_utc(spark):
    noon_in_tokyo = datetime(2026, 6, 1, 12, tzinfo=timezone(timedelta(hours=9)))
    assert evaluate_column_function(
        spark, lambda _: times.run_timestamp(noon_in_tokyo), [""]
    ) == [datetime(2026, 6, 1, 3)]


def test_create_literal_df_enforces_schema(spark):
    schema = struct_of(name=TEXT, size=INT, amount=DECIMAL_AMOUNT, time=TIMESTAMP_NTZ)
    record = {
        "name": 'a "b"',
        "amount": Decimal("0.10"),
        "time": datetime(2026, 3, 8, 2, 30, 0, 1),
    }
    assert collect_sorted_tuples(create_literal_df(spark, [record], schema)) == [
        ('a "b"', None, money("0.10"), record["time"])
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        create_literal_df(spark, [{"size": "large"}], schema).collect()


def test_random_integers_are_uniform_and_independent(spark):
    rng = RowRandomGenerator(0, "id")
    pair = rng.integer("first", 0, 2) * 3 + rng.integer("second", 0, 2)
    counts = Counter(values(spark.range(9_000).select(pair.alias("pair")), "pair"))
    assert sorted(counts) == list(range(9))
    assert all(850 < count < 1_150 for count in counts.values())
