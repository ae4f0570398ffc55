"""Tests for multi-lag windowing, training and recursive forecasting against reference results."""

import numpy as np
import pytest

from covercast import Catalog
from covercast.models.batches import forecast_recursively
from covercast.operators.framing import SeriesSpec, add_lag_steps
from covercast.plans.forecasting import lag_backtests
from covercast.plans.forecasting.lag_samples import build_univariate_samples
from covercast.sources.forecasts import read_forecast
from tests.comparison import query_rows, run_cases_concurrently


@pytest.mark.parametrize("unbounded", [False, True])
def test_incomplete_lag_windows_are_dropped_or_padded_with_first_value(
    spark, unbounded
):
    rows = [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 5, 30),
        ("a", 6, 40),
        ("b", 1, 7),
        ("b", 9, 8),
    ]
    df = spark.createDataFrame(rows, "shop string, t int, x int")
    spec = SeriesSpec(["shop"], ["t"], unbounded)
    unpadded_df, padded_df = (
        add_lag_steps(df, spec, ["x"], 3, pad) for pad in (False, True)
    )
    assert unpadded_df.columns[3:] == ["prev3_x", "prev2_x", "prev_x"]
    assert unpadded_df.collect() == [("a", 6, 40, None, 20, 30)]
    assert [row[3:] for row in padded_df.orderBy("shop", "t").collect()] == [
        (None, None, None),
        (None, None, 20),
        (None, 20, 30),
        (7, 7, 7),
    ]


def test_lag_windows_do_not_cross_train_test_split(spark, messy):
    samples_df = build_univariate_samples(Catalog(spark, messy), 0.8, look_back=7)
    actual = samples_df.select(
        "air_store_id", "visit_date", "is_train", "prev7_visitors"
    ).collect()
    expected_sql = """
        SELECT air_store_id, visit_date, position < n * 4 // 5 AS is_train,
               lag(visitors, 7) OVER (PARTITION BY air_store_id, is_train ORDER BY visit_date) AS x
        FROM timeline QUALIFY x IS NOT NULL
    """
    assert sorted(actual) == sorted(query_rows(messy, expected_sql))
    assert {row.is_train for row in actual} == {True, False}


@pytest.mark.parametrize("rows_per_batch", ["1", "5", "1000"])
def test_seven_lag_forecast_matches_reference_loop_across_batches(
    spark, set_conf, rows_per_batch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    set_conf("spark.sql.shuffle.partitions", "2")
    weights = np.random.default_rng(0).uniform(-0.2, 0.3, (7, 2))
    history_lengths = {"none": 0, "one": 1, "three": 3, "seven": 7, "ten": 10}
    rows, expected = [], []
    for store, num_days in history_lengths.items():
        steps = []
        for t in range(num_days + 9):
            level = float(t * t) if t < num_days else None
            rows.append((store, t, t % 3 + 0.5, level))
            if level is None and num_days:
                level = np.sum(weights * ([steps[0]] * 7 + steps)[-7:])
            steps.append((t % 3 + 0.5, level))
            expected.append((store, t, pytest.approx(level)))

    def load_model():
        return lambda samples: (samples * weights).sum(axis=(1, 2))

    df = spark.createDataFrame(rows, "store string, t int, x double, level double")
    forecast_df = forecast_recursively(
        df, load_model, ["x"], "level", "store", ["t"], n_in=7
    )
    assert sorted(forecast_df.collect()) == sorted(expected)


def test_seven_lags_outperform_one_lag_on_synthetic_data(spark, planted):
    def compute_rmsle(case):
        job, param_name, lags = case
        return job(spark, planted, **{param_name: lags}).first().rmsle

    jobs = [
        (lag_backtests.univariate_lag_backtest, "look_back"),
        (lag_backtests.multivariate_lag_backtest, "n_in"),
    ]
    errors = run_cases_concurrently(
        compute_rmsle, [(*job, lags) for job in jobs for lags in (1, 7)]
    )
    assert all(
        errors[(*job, 7)].result() < errors[(*job, 1)].result() / 2 for job in jobs
    )


def test_lookback_comparison_matches_least_squares_on_shared_samples(spark, messy):
    windows_sql = """
        SELECT position < n * 4 // 5 AS is_train, list(ln(1 + visitors)) OVER (
            PARTITION BY air_store_id, is_train ORDER BY visit_date ROWS 5 PRECEDING
        ) AS logs
        FROM timeline QUALIFY len(logs) = 6
    """
    is_train, windows = map(np.array, zip(*query_rows(messy, windows_sql)))
    errors = {}
    for lags in (1, 5):
        x = np.column_stack([windows[:, -lags - 1 : -1], np.ones(len(windows))])
        y = windows[:, -1]
        predicted = np.maximum(x @ np.linalg.lstsq(x[is_train], y[is_train])[0], 0)
        errors[lags] = np.sqrt(np.mean((predicted - y)[~is_train] ** 2))

    result_df = lag_backtests.lookback_comparison(spark, messy, look_backs=[5, 1, 5])
    assert result_df.collect() == [
        (
            lags,
            (~is_train).sum(),
            pytest.approx(error, rel=1e-4),
            error == min(errors.values()),
        )
        for lags, error in errors.items()
    ]
