"""Tests on small datasets with hand-computed expected results, independent of the reference SQL."""

import math

import pytest

from covercast.plans.history.profiles import weekday_profile
from covercast.plans.review.days import forecast_diagnostics
from tests.sample_data import day

MONDAY, TUESDAY, SATURDAY = day(0), day(1), day(5)


@pytest.fixture
def folder(folder_with):
    return folder_with(
        air_visit_data=[
            *[("air_a", MONDAY, 7)] * 2,
            ("air_a", day(7), 1),
            ("air_a", day(14), 2),
            ("air_a", day(21), 30),
            ("air_a", day(28), -1),
            ("air_a", SATURDAY, 0),
            ("air_b", MONDAY, 3),
            ("air_c", MONDAY, None),
        ],
        sample_submission=[
            (f"air_a_{day(40)}", 0.0),
            (f"air_a_{day(41)}", 0.0),
            ("air_b", 0.0),
        ],
        date_info=[(TUESDAY, "Tuesday", 1)],
        forecast_run_a=[
            (f"air_a_{MONDAY}", 3.0),
            (f"air_b_{MONDAY}", 3.0),
            (f"air_c_{MONDAY}", 9.0),
            (f"air_a_{SATURDAY}", -2.0),
            (f"air_b_{SATURDAY}", math.nan),
            ("air_a_2023-02-30", 5.0),
        ],
        forecast_run_b=[(f"air_a_{TUESDAY}", 4.0), (f"air_b_{TUESDAY}", None)],
    )


def test_diagnostics_report_daily_stats_and_rejected_rows(
    spark, folder, tmp_path, caplog
):
    daily_stats = sorted(forecast_diagnostics(spark, folder, str(tmp_path)).collect())
    expected_stddev = pytest.approx(math.sqrt((4 + 4 + 16) / 2))
    assert daily_stats == [
        ("a", MONDAY, 3, 5, 9, 3, expected_stddev, 6, "air_c", "air_a", "workday"),
        ("a", SATURDAY, 1, -2, -2, -2, None, 0, "air_a", "air_a", "weekend"),
        ("b", TUESDAY, 1, 4, 4, 4, None, 0, "air_a", "air_a", "holiday"),
    ]
    rejected_df = spark.read.csv(f"{tmp_path}/v00000001", header=True)
    reasons = sorted(row.reason for row in rejected_df.collect())
    assert reasons == ["malformed_id", "missing_value", "missing_value"]
    assert "unusable forecasts: 3, listed in" in caplog.text


def test_weekday_profile(spark, folder):
    expected_by_dow = {0: (1, 10, 4.5, 30, 4), 5: (0, 0, 0, 0, 1)}
    assert sorted(weekday_profile(spark, folder).collect()) == [
        ("air_a", dow, *expected_by_dow.get(dow, [None] * 5)) for dow in range(7)
    ]
