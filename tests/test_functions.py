"""Unit tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covercast.functions import dates, metrics, numbers, text
from tests.sample_data import MALFORMED_IDS


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over rows and collects the values in order."""

    def run(expression, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_df = spark.createDataFrame(rows, schema).select(expression)
        return [value for (value,) in result_df.collect()]

    return run


def test_forecast_id_round_trips(evaluate):
    ids = ["air_00ab_2024-02-29", "__0001-01-01", "a b_🍜\n_9999-12-31"]
    rebuilt = text.make_forecast_id(
        text.extract_store_id("id"), text.extract_forecast_date("id")
    )
    assert evaluate(rebuilt, "id string", *ids) == ids


def test_malformed_ids_yield_null_date(evaluate):
    assert set(
        evaluate(text.extract_forecast_date("id"), "id string", *MALFORMED_IDS)
    ) == {None}


def test_first_token_splits_only_on_ascii_space(evaluate):
    areas = ["North Town 1", "Cape", " Bay", "Ri　ver End", None]
    expected = ["North", "Cape", "", "Ri　ver", None]
    assert evaluate(text.first_token("area"), "area string", *areas) == expected


def test_timestamp_parts_use_calendar_year_with_iso_week(evaluate):
    parts = F.array(*dates.timestamp_parts("at", "visit", iso_week=True).values())
    timestamps = [
        datetime(2016, 1, 1, 19),
        datetime(2017, 1, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert evaluate(parts, "at timestamp_ntz", *timestamps) == [
        [2016, 1, 1, 4, 19, 53],
        [2017, 1, 1, 6, 0, 52],
        [2024, 3, 70, 6, 2, 10],
    ]


def test_lead_times_use_calendar_days_and_wall_clock_hours(evaluate):
    schema = "due timestamp_ntz, made timestamp_ntz"
    bookings = [
        (datetime(2024, 1, 8, 1), datetime(2024, 1, 7, 23)),
        (datetime(2024, 3, 10, 4), datetime(2024, 3, 10, 1, 30)),
        (datetime(2024, 1, 1), datetime(2024, 1, 3, 0, 0, 1, 800_000)),
    ]
    assert evaluate(dates.lead_days("due", "made"), schema, *bookings) == [1, 0, -2]
    hours = evaluate(dates.lead_time_hours("due", "made"), schema, *bookings)
    assert hours == pytest.approx([2, 2.5, -48.0005], rel=1e-12)


def test_month_key_cardinality_is_bounded(spark):
    df = spark.range(0, 3_000_000, 9).select(
        F.date_add(F.lit("0001-01-01"), F.expr("int(id)"))
    )
    assert df.toDF("day").select(dates.month_key("day")).distinct().count() == 120


def test_strict_parsing_error_includes_invalid_timestamp(evaluate):
    strict_expr = dates.parse_timestamp("text", strict=True)
    parsed = evaluate(strict_expr, "text string", "2024-03-10 02:30:00", None)
    assert parsed == [datetime(2024, 3, 10, 2, 30), None]
    with pytest.raises(PySparkException, match="2023-02-29"):
        evaluate(strict_expr, "text string", "2023-02-29 12:00:00")


def test_date_spine_excludes_end_and_is_null_for_empty_or_reversed_range(evaluate):
    start, end = date(2016, 2, 28), date(2016, 3, 1)
    date_ranges = [(start, end), (start, start), (end, start)]
    days = evaluate(dates.date_spine("a", "b"), "a date, b date", *date_ranges)
    assert days == [[start, date(2016, 2, 29)], None, None]


@pytest.mark.parametrize(
    "weekend, how, expected",
    [((5, 6), "or", [1, 0, 1, 1]), ((1, 2), "xor", [1, 1, 0, 0])],
)
def test_non_workday_flag(evaluate, weekend, how, expected):
    flag = dates.non_workday_flag("holiday", dates.weekend_flag("dow", weekend), how)
    assert (
        evaluate(flag, "dow int, holiday int", (5, 1), (1, 0), (5, 0), (1, 1))
        == expected
    )


def test_is_finite_is_false_for_null_nan_and_infinity(evaluate):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(numbers.is_finite("x"), "x double", *values) == [True] + [False] * 4


def test_error_metrics_skip_rows_with_null_label_or_prediction(evaluate):
    metric_exprs = [
        metric("y", "p") for metric in (metrics.rmse, metrics.rmsle, metrics.peak_gap)
    ]
    rows = [(0, 0.0), (9, 99.0), (500, None), (None, 700.0)]
    (actual,) = evaluate(F.array(metric_exprs), "y bigint, p double", *rows)
    assert actual == pytest.approx([63.639610, 1.628174, -90])


def test_rmsle_rejects_negative_forecasts(evaluate):
    with pytest.raises(PySparkException, match="negative"):
        evaluate(metrics.rmsle("y", "p"), "y bigint, p double", (1, 1.0), (1, -2.0))


def test_pearson_is_null_for_constant_column_despite_rounding_error(evaluate):
    rows = [(0.1, float(i)) for i in range(100)]
    assert evaluate(metrics.pearson("x", "y"), "x double, y double", *rows) == [None]


@pytest.mark.parametrize(
    "scale, r", [(1e100, -1), (1e-100, -1), (1e200, None), (1e-200, None)]
)
def test_pearson_is_never_positive_for_anticorrelated_columns(evaluate, scale, r):
    rows = [(i * scale, -i * scale) for i in range(1, 5)]
    assert evaluate(
        metrics.pearson("x", "y"), "x double, y double", *rows
    ) == pytest.approx([r])
