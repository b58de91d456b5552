"""Tests for the parsing, calendar and measure column expressions."""

import calendar as plain_calendar
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import values
from tests.support.rows import day, utc
from wattledger.functions import calendar, measures, parsing


def apply_column_function(spark, func, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"at int, given {data_type}")
    return [result for _, result in values(df.select("at", func(col("given"))))]


def assert_cases(spark, func, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, func, cases, data_type))) == cases
    )


def test_parse_date_accepts_only_us_and_iso_formats(spark):
    valid = dict.fromkeys(["1/5/2024", "01/05/2024", "2024-01-05"], day("2024-01-05"))
    invalid = [
        None,
        "",
        "2/30/2024",
        "1/5/24",
        "2024-1-5",
        "2024",
        " 1/5/2024",
        "1/5/2024\n",
    ]
    invalid += ["2024-01-05 00:00:00", "0000-01-01", "١/٥/٢٠٢٤", "Cal 24"]
    assert_cases(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_local_times_round_trip_even_in_dst_gap(spark):
    texts = ["2023-03-12 02:30:00", "2023-03-26 02:30:00"]
    invalid = [
        "2023-03-12 24:00:00",
        "2023-03-12 23:59:60",
        "2023-03-12T02:30:00",
        "(All)",
    ]
    valid = {text: dt.datetime.fromisoformat(text) for text in texts}
    assert_cases(spark, parsing.parse_local_time, valid | dict.fromkeys(invalid))
    format_cases = {time: text for text, time in valid.items()}
    assert_cases(spark, parsing.format_local_time, format_cases, "timestamp_ntz")


def test_parse_instant_requires_and_applies_utc_offset(spark):
    suffixes = ["T06:00:00.250Z", "T00:00:00.250-06:00", "T00:00:00.250-0600"]
    suffixes += ["T11:30:00.250+0530"]
    valid = {
        f"2024-01-01{suffix}": utc("2024-01-01 06:00:00.25") for suffix in suffixes
    }
    invalid = [
        "2024-01-01T06:00:00.000",
        "2024-01-01T06:00:00Z",
        "2024-02-30T06:00:00.000Z",
    ]
    assert_cases(spark, parsing.parse_instant, valid | dict.fromkeys(invalid))


def test_decimals_are_rounded_half_up(spark):
    valid = {
        "1.0000005": Decimal("1.000001"),
        "-.0000005": Decimal("-0.000001"),
        "+3.": 3,
    }
    invalid = ["", " 1", "1,5", "NaN", "1" * 13]
    assert_cases(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_dst_fall_back_maps_two_instants_to_same_local_time(spark):
    cases = {
        utc("2022-11-06 06:00"): dt.datetime(2022, 11, 6, 1),
        utc("2022-11-06 07:00"): dt.datetime(2022, 11, 6, 1),
        utc("2022-10-30 00:30"): dt.datetime(2022, 10, 29, 19, 30),
        utc("2022-10-30 01:30"): dt.datetime(2022, 10, 29, 20, 30),
    }
    assert_cases(spark, calendar.to_local_time, cases, "timestamp")


def test_hours_in_day_accounts_for_dst_transitions(spark):
    cases = {day("2022-11-06"): 25, day("2023-03-12"): 23, day("2023-03-26"): 24}
    assert_cases(spark, calendar.hours_in_day, cases, "date")


def test_next_month_start_advances_even_from_first_of_month(spark):
    cases = {
        day(f"2022-12-{day_num}"): day("2023-01-01") for day_num in ("01", "16", "31")
    }
    assert_cases(spark, calendar.next_month_start, cases, "date")


def test_peak_hours_match_weekday_count(spark):
    cases = {
        dt.date(year, month, 15): 16
        * sum(
            d > 0
            for week in plain_calendar.monthcalendar(year, month)
            for d in week[:5]
        )
        for year in range(2020, 2049)
        for month in range(1, 13)
    }
    assert_cases(spark, calendar.peak_hours_in_month, cases, "date")


def test_composite_keys_are_unpadded_and_propagate_nulls(spark):
    strip = lit(day("2024-02-01"))
    cases = {day("2024-01-05"): "1/5/2024-2/1/2024", None: None}
    assert_cases(spark, lambda date: parsing.composite_key(date, strip), cases, "date")
    assert_cases(
        spark, parsing.snapshot_label, {day("2024-01-05"): "01_05_2024"}, "date"
    )


def test_all_null_total_is_zero_and_division_by_zero_is_null(spark):
    df = spark.sql("SELECT CAST(NULL AS decimal(18,6)) AS x")
    total_col = measures.total("x")
    result_df = df.select(
        total_col, measures.mean("x"), measures.safe_divide(lit(1), total_col)
    )
    assert values(result_df) == [(0, None, None)]


@pytest.mark.parametrize(
    "points, expected",
    [
        ("(1, 3), (2, 5), (4, 9)", (2, 1, 1)),
        ("(1, 0.1), (2, 0.1), (4, 0.1)", (0, 0.1, None)),
        ("(0.1, 1), (0.1, 2), (0.1, 4)", (None, None, None)),
    ],
)
def test_linear_regression_handles_zero_variance(spark, points, expected):
    df = spark.sql(f"SELECT * FROM VALUES {points} AS t(x, y)")
    assert tuple(df.select(*measures.fit_line("x", "y")).first()) == pytest.approx(
        expected
    )
