"""Forecast value checks: invalid rows, negative values and the value distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import VISITORS
from covercast.functions.numbers import clip_at_zero
from covercast.operators.outliers import Fences
from covercast.operators.predictions import shift_to_zero
from covercast.operators.quantiles import approx_quartiles
from covercast.sources.catalog import RUNS, Catalog
from covercast.sources.forecasts import unusable


def unusable_forecasts(
    spark: SparkSession, data_dir: str, runs: Sequence[str] = RUNS
) -> DataFrame:
    """Return the rows excluded from all reviews, labelled ``malformed_id`` or ``missing_value``."""
    return unusable(Catalog(spark, data_dir).forecast_rows(runs)).select(
        "run", "id", "reason"
    )


def non_negative_forecasts(
    spark: SparkSession, data_dir: str, runs: Sequence[str] = RUNS
) -> DataFrame:
    """Return each forecast ``clipped`` at zero, and ``shifted`` so its run's minimum is zero."""
    forecasts = Catalog(spark, data_dir).forecasts(runs)
    clipped = forecasts.select(
        "run", "id", VISITORS, clip_at_zero(VISITORS).alias("clipped")
    )
    return shift_to_zero(clipped, VISITORS, "shifted", within="run")


def approx_forecast_quartiles(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str] = RUNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each run's quartiles and outlier fences using a quantile sketch."""
    quartiles = approx_quartiles(VISITORS, rank_error)
    fences = Fences.around(quartiles[0], quartiles[2])
    by_run = Catalog(spark, data_dir).forecasts(runs).groupBy("run")
    return by_run.agg(
        F.count("*").alias("forecasts"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        fences.lower.alias("lower_fence"),
        fences.upper.alias("upper_fence"),
    )
