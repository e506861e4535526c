import fnmatch
import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heedwise.functions import dates, fields, numbers, text
from tests.support import evaluate_expression

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
RATIOS = sorted(
    {
        numerator / denominator
        for denominator in (*range(1, 130), 400, 2000)
        for numerator in range(denominator + 1)
    }
)


def assert_evaluates_to(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_parse_timestamp_prefers_month_first_and_ignores_utc_offset(spark):
    expected = {
        "03/02/2025": datetime(2025, 3, 2),
        "13/02/2025": datetime(2025, 2, 13),
        "1/1/2025": datetime(2025, 1, 1),
        "2025/2/3 04:05": datetime(2025, 2, 3, 4, 5),
        "\xa02024-02-29\n": datetime(2024, 2, 29),
        "2025-01-31T23:30:00-08:00": datetime(2025, 1, 31, 23, 30),
        "2025-03-09 02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
    }
    assert_evaluates_to(spark, dates.parse_timestamp(F.col("value")), expected)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    out_of_range = [
        "2025-02-29",
        "31/31/2025",
        "00/00/0000",
        "0000-01-01",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
    ]
    malformed = [
        "2025",
        "2025-01",
        "2025-01/02",
        "2025-01-01Z",
        "2025-01-01 1:00",
        "2025-01-01 10:00:00.1234567",
    ]
    non_dates = [
        None,
        "",
        "nan",
        "None",
        "tomorrow",
        "x 2025-01-01",
        "2025-01-01\nx",
        "٢٠٢٥-01-01",
    ]
    assert_evaluates_to(
        spark,
        dates.parse_timestamp(F.col("value")),
        dict.fromkeys(out_of_range + malformed + non_dates),
    )


@FEW_LARGE_EXAMPLES
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=40, max_size=40))
def test_formatted_timestamps_round_trip(spark, timestamps):
    formats = [
        "{0:%Y-%m-%dT%H:%M:%S.%f}+09:00",
        " {0.month}/{0.day}/{0:%Y %H:%M:%S.%f}",
        "{0:%Y/%m/%d %H:%M:%S.%f}Z",
    ]
    expected = {fmt.format(ts): ts for fmt in formats for ts in timestamps}
    expected |= {f"{ts:%d/%m/%Y %H:%M:%S.%f}": ts for ts in timestamps if ts.day > 12}
    assert_evaluates_to(spark, dates.parse_timestamp(F.col("value")), expected)


def test_parse_flag_truncates_toward_zero_and_defaults_invalid_values_to_zero(spark):
    expected = {"1": 1, " 1.0\t": 1, "1.9": 1, ".1e1": 1, "2": 2, "-1.5": -1, "0.7": 0}
    expected |= {
        "0.99999999999999999999": 0,
        "1.99999999999999999999 ": 1,
        "0.19999999999999e1": 1,
    }
    expected |= {
        "9.9999999999999999999e-1": 0,
        "19999999999999999999.9E-19": 1,
        "-0.00000000000000000001e20": -1,
    }
    expected |= {
        "2147483647.99999999999999": 2147483647,
        "0" * 30 + "2": 2,
        "1" + "0" * 400 + "e-400": 1,
    }
    invalid = [
        None,
        "",
        "true",
        "nan",
        "Infinity",
        "1d",
        "0x1",
        "\xa01",
        "2147483648",
        "1e400",
    ]
    assert_evaluates_to(
        spark, numbers.parse_flag("value"), expected | dict.fromkeys(invalid, 0)
    )


def test_rate_formatting_and_rounding_match_python(spark):
    rate = F.col("value")
    formatted = F.struct(
        numbers.format_percent(rate),
        numbers.format_percent(rate, 1),
        numbers.round_to_thousandths(rate),
    )
    expected = {
        ratio: (f"{ratio:.0%}", f"{ratio:.1%}", round(ratio, 3)) for ratio in RATIOS
    }
    assert_evaluates_to(
        spark, formatted, expected | {None: ("N/A", "N/A", None)}, "double"
    )


def test_format_percent_value_drops_zero_decimal(spark):
    expected = {0.6437: "64.4", 0.5: "50", 0.0: "0", 1.0: "100", 0.1: "10"}
    assert_evaluates_to(
        spark, numbers.format_percent_value(F.col("value")), expected, "double"
    )


def test_rounding_ignores_floating_point_error_at_ties(spark):
    expected = {
        0.25 + 1e-13: 0.2,
        0.35 - 1e-13: 0.4,
        0.25 + 1e-6: 0.3,
        -0.25 - 1e-13: -0.2,
    }
    assert_evaluates_to(
        spark, numbers.round_with_tolerance(F.col("value"), 1), expected, "double"
    )


def test_bucketize_lower_bounds_are_inclusive(spark):
    expected = {0.3099: 0, 0.31: 1, 0.51: 2, 1.0: 3, None: None}
    assert_evaluates_to(
        spark, numbers.bucketize(F.col("value"), (0.31, 0.51, 0.71)), expected, "double"
    )


def test_strip_and_is_blank_agree_on_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    blank_checks = F.struct(text.strip("value") == "", text.is_blank(F.col("value")))
    assert_evaluates_to(
        spark,
        blank_checks,
        {character: (character in text.WHITE_SPACE,) * 2 for character in characters},
    )


def test_matches_glob_agrees_with_fnmatch(spark):
    names = [
        "A_1.txt",
        "A_.txt",
        "a_1.txt",
        "A_1.txt.bak",
        "A_1xtxt",
        "A_12.txt",
        "A_\n.txt",
        "(A).txt",
    ]
    for pattern in ("A_*.txt", "A_?.txt", "A_[0-4].txt", "A_[!1]*", "(A).*"):
        expected = {name: fnmatch.fnmatchcase(name, pattern) for name in names}
        assert_evaluates_to(spark, text.matches_glob(F.col("value"), pattern), expected)


def test_truncate_text_counts_characters_not_bytes(spark):
    expected = {
        "\U0001f642" * 6: "\U0001f642" * 6,
        "\U0001f642" * 7: "\U0001f642" * 3 + "...",
    }
    assert_evaluates_to(spark, text.truncate_text(F.col("value"), 6), expected)


def test_dismissal_reason_strips_numeric_prefix_and_trailing_dots(spark):
    expected = {
        "12.Not now..": "Not now",
        "1. 2. x": "2. x",
        " 3. Kept.": "3. Kept",
        "Away .": "Away ",
        "7.": None,
    }
    assert_evaluates_to(spark, fields.dismissal_reason("value"), expected)


def test_product_parts_splits_on_first_underscore(spark):
    expected = {
        "FR_DELTA_XR": ("FR", "DELTA_XR"),
        "FR": ("FR", None),
        "_": ("", ""),
        None: (None, None),
    }
    assert_evaluates_to(spark, F.struct(*fields.product_parts("value")), expected)
