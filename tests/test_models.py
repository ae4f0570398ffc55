"""Tests that models learn a synthetic signal, avoid leakage and handle dirty or missing history."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from covercast.models.batches import forecast_recursively, score_batches
from covercast.models.regression import MLlibLearner
from covercast.plans.forecasting import lag_backtests
from covercast.sources.forecasts import read_forecast
from tests.comparison import query_rows


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_score_batches_reshapes_rows_and_respects_batch_size(spark, batch_size):
    def load_model():
        return (
            lambda samples: samples[:, -1, 0]
            - samples[:, 0, 1]
            + (len(samples) > batch_size)
        )

    df = spark.range(50).selectExpr("id", "array(0, id, 0, 0, 3 * id, 0) AS flat")
    scored_df = df.withColumn(
        "score", score_batches(F.col("flat"), load_model, (3, 2), batch_size)
    )
    assert [row.score for row in scored_df.orderBy("id").collect()] == [
        2 * n for n in range(50)
    ]


@pytest.mark.parametrize("rows_per_batch", ["1", "4", "1000"])
def test_recursive_forecast_carries_state_across_batches_but_not_stores(
    spark, set_conf, rows_per_batch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    initial = {"a": 1.0, "b": None, "c": 100.0}
    rows = [
        (s, t, 10.0 * t, initial[s] if t == 0 else None)
        for s in initial
        for t in range(5)
    ]
    df = spark.createDataFrame(rows, "store string, t int, x double, level double")

    def load_model():
        return lambda samples: samples[:, 0, 0] + 2 * samples[:, 0, 1]

    forecast_df = forecast_recursively(
        df, load_model, ["x"], "level", "store", ["t"]
    ).orderBy("store", "t")
    expected = [1, 2, 14, 48, 126] + [None] * 5 + [100, 200, 410, 840, 1710]
    assert [row.level for row in forecast_df.collect()] == expected


def test_merging_duplicate_feature_rows_preserves_coefficients(spark):
    df = spark.range(500).selectExpr("int(sqrt(id)) AS x", "id + id % 7 AS y")
    baseline_model, merged_model = (
        MLlibLearner(LinearRegression(), merge).fit(df, ["x"], "y").fitted
        for merge in (False, True)
    )
    assert [merged_model.intercept, *merged_model.coefficients] == pytest.approx(
        [baseline_model.intercept, *baseline_model.coefficients]
    )


def test_pooled_backtest_predicts_from_previous_row_in_time_order(spark, planted):
    result = lag_backtests.pooled_lag_backtest(spark, planted).toPandas()
    expected_sql = """
        SELECT air_store_id, visit_date, lag(visitors) OVER (ORDER BY position), visitors
        FROM timeline QUALIFY position > n * 4 // 5
    """
    assert sorted(map(tuple, result.iloc[:, :4].values)) == sorted(
        query_rows(planted, expected_sql)
    )
    assert result.rmsle[0] < np.log1p(result.visitors).std()
