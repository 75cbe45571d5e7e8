"""Tests for label formatting and strict parsing against hand-computed values."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from gridtide.functions.clock import MINUTE, to_epoch_micros, period_start
from gridtide.functions.geo import marker_radius
from gridtide.functions.labels import count_label, format_measurement, time_label
from gridtide.functions.numbers import parse_number
from gridtide.schemas import DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tests.support import at, make_df, collect_tuples


def assert_expression_results(spark, data_type, expression, cases):
    df = make_df(
        spark, list(enumerate(cases)), build_schema(index=INT, value=data_type)
    )
    results = [
        result
        for _, result in collect_tuples(df.select("index", expression(col("value"))))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_format_measurement_rounds_decimal_value_half_away_from_zero(spark):
    cases = {
        16.0: "16.00 kW",
        1234.5: "1,234.50 kW",
        0.125: "0.13 kW",
        1.005: "1.01 kW",
        -2.675: "-2.68 kW",
        999.995: "1,000.00 kW",
        -0.004: "0.00 kW",
        1e39: "1" + ",000" * 13 + ".00 kW",
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_expression_results(
        spark, DOUBLE, lambda value: format_measurement(value, "kW"), cases
    )


def test_count_label_uses_thousands_separators(spark):
    assert_expression_results(
        spark, INT, count_label, {1_250_300: "1,250,300", -1: "-1", 0: "0", None: None}
    )


def test_time_label_uses_utc_and_12_hour_format(spark):
    cases = {
        at(15): "Jan 1, 2024 12:00:15 AM",
        at(12 * 3600): "Jan 1, 2024 12:00:00 PM",
        at(-0.5): "Dec 31, 2023 11:59:59 PM",
        datetime(2024, 2, 12, 15, 4, 5, tzinfo=UTC): "Feb 12, 2024 3:04:05 PM",
        None: None,
    }
    assert_expression_results(spark, TIMESTAMP, time_label, cases)


def test_marker_radius_requires_finite_non_negative_power(spark):
    cases = {
        16.0: 6000.0,
        0.0: 0.0,
        -1.0: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_expression_results(spark, DOUBLE, marker_radius, cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            INT,
            {"7": 7, "-007": -7, " 7": None, "7.0": None, "2147483648": None, "": None},
        ),
        (
            DOUBLE,
            {
                "1e2": 100.0,
                ".5": 0.5,
                "1.5f": None,
                "NaN": None,
                "1e999": None,
                "1 ": None,
            },
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, kind, cases):
    assert_expression_results(
        spark, STRING, lambda text: parse_number(text, kind), cases
    )


def test_period_start_floors_pre_epoch_timestamps(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): datetime(
            1969, 12, 31, 23, 59, tzinfo=UTC
        )
    }
    assert_expression_results(
        spark, TIMESTAMP, lambda ts: period_start(ts, MINUTE), cases
    )


def test_naive_datetime_is_treated_as_utc():
    assert to_epoch_micros(datetime(1970, 1, 1, 0, 0, 1, 5)) == 1_000_005
