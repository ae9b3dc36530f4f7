"""Boundary-value tests for column expressions. Names, numbers and malformed strings are synthetic."""

from datetime import timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array

from tallyvault.functions import clock, dates, text
from tallyvault.functions.columns import map_code_to_value
from tallyvault.functions.numbers import percentage
from tallyvault.functions.parsing import parse_timestamp, parse_value
from tallyvault.sources import schemas
from tests.build import parse_date, create_dataframe, time


def assert_function_outputs(spark, input_type, function, expected):
    """Assert that ``function`` maps each key of ``expected`` to its value."""
    df = create_dataframe(
        spark, [(value,) for value in expected], f"value {input_type}"
    )
    assert dict(df.select("value", function("value")).collect()) == expected


def test_epoch_text_has_no_trailing_zeros_and_no_exponent(spark):
    expected = {
        time("2024-11-01T00:00:00.250"): "1730419200.25",
        time("1990-01-01"): "631152000",
        time("1970-01-01"): "0",
        time("1970-01-01T00:00:00.000001"): "0.000001",
        time("1969-12-31T23:59:59.5"): "-0.5",
        time("2024-03-10T02:30"): "1710037800",
        None: None,
    }
    assert_function_outputs(spark, "timestamp_ntz", clock.epoch_text, expected)


def test_load_time_is_strictly_after_landing_time(spark):
    expected = {
        time("2024-12-31T23:50"): time("2025-01-01"),
        time("2024-12-31T23:49:59.999999"): time("2024-12-31T23:50"),
        time("2024-03-10T01:55"): time("2024-03-10T02:00"),
        time("1969-12-31T23:45"): time("1969-12-31T23:50"),
    }
    assert_function_outputs(spark, "timestamp_ntz", clock.load_mark, expected)


def test_timestamp_formatting_truncation_and_parsing(spark):
    whole_second = time("2024-03-10T02:30")
    fractional_second = time("2024-03-10T02:30:00.25")
    expected_strings = {
        whole_second: "2024-03-10 02:30:00.000000",
        fractional_second: "2024-03-10 02:30:00.250000",
    }
    assert_function_outputs(
        spark, "timestamp_ntz", clock.microsecond_text, expected_strings
    )
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        clock.truncate_day,
        {fractional_second: time("2024-03-10")},
    )
    assert_function_outputs(
        spark, "string", parse_timestamp, {"2999/12/31 23:59:59": clock.OPEN_END_TIME}
    )


def test_run_timestamps_are_converted_to_utc():
    local_time = time("2025-02-01T03:17:09").replace(
        tzinfo=timezone(timedelta(hours=3))
    )
    assert clock.run_timestamp(local_time) == time("2025-02-01T00:17:09")
    assert clock.latest_scheduled_load(local_time) == time("2025-02-01T00:10")
    assert clock.run_timestamp().tzinfo is None


def test_calendar_attributes_at_year_boundaries(spark):
    expected_parts = {
        parse_date("2023-01-01"): [2023, 1, 1, 52, 1, 7],
        parse_date("2024-12-30"): [2024, 4, 12, 1, 30, 1],
    }
    assert_function_outputs(
        spark,
        "date",
        lambda value: array(*dates.date_parts(value).values()),
        expected_parts,
    )
    assert_function_outputs(
        spark, "date", dates.date_key, {parse_date("2024-12-30"): 20241230}
    )
    assert_function_outputs(
        spark,
        "date",
        dates.week_start,
        {parse_date("2023-01-01"): parse_date("2022-12-26")},
    )
    assert_function_outputs(
        spark, "int", dates.weekday_name, {1: "Monday", 7: "Sunday", 0: None, 8: None}
    )


def test_percentage_is_exact_and_rounds_half_up(spark):
    expected = {
        (1, 200_000): Decimal("0.001"),
        (10**12 - 1, 2 * 10**17): Decimal("0.000"),
        (2, 3): Decimal("66.667"),
        (7, 2): Decimal("350.000"),
        (5, 0): None,
    }
    df = create_dataframe(spark, expected, "part bigint, whole bigint").select(
        "*", percentage("part", "whole")
    )
    assert {
        (numerator, denominator): percent
        for numerator, denominator, percent in df.collect()
    } == expected


def test_text_normalization_and_code_mapping(spark):
    assert_function_outputs(
        spark,
        "string",
        text.quality_flag,
        {"Good ": True, "NOT_GOOD": True, "BAD": False, None: False},
    )
    expected_digits = {
        "+999 (200) 123-4567": "9992001234567",
        "123-4567": None,
        "١" * 11: None,
    }
    assert_function_outputs(spark, "string", text.phone_digits, expected_digits)
    assert_function_outputs(
        spark,
        "string",
        text.normal_name,
        {" ЛЕЙН   Zoë ": "лейн zoë", "a\tb": "a\tb", None: None},
    )
    assert_function_outputs(
        spark,
        "string",
        lambda code: map_code_to_value(code, {"it's": 2, "\\": 3}),
        {"it's": 2, "\\": 3, "x": 0, None: 0},
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            schemas.INT,
            {"-007": -7, "2147483647": 2**31 - 1},
            ["+7", "7.0", "2147483648", "7\n", "٧"],
        ),
        (schemas.BOOLEAN, {"T": True, "fAlSe": False}, ["yes", "1", "tf"]),
        (
            schemas.DATE,
            {"2024-02-29": parse_date("2024-02-29")},
            ["2023-02-29", "2024-1-05", "0000-01-01", "2024-01-05 10"],
        ),
        (
            schemas.TIME,
            {
                "2024-01-05": time("2024-01-05"),
                "2024-03-10 02:30:00": time("2024-03-10T02:30"),
            },
            ["2024-01-05 24:00:00", "2024-01-05 10:00", "2024-01-05T10:00:00"],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, good, bad):
    assert_function_outputs(
        spark,
        "string",
        lambda value: parse_value(value, data_type),
        good | dict.fromkeys(bad),
    )
