"""Backtests of models that predict a store's next visitor count from its previous observations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import STORE_DATE_KEY, VISITORS
from covercast.functions.metrics import rmse, rmsle
from covercast.models.regression import PREDICTED, Learner, LeastSquaresLearner
from covercast.models.scaled import ScaledLogModel
from covercast.operators.framing import lag_column_names
from covercast.plans.features.frames import pooled_series_frame
from covercast.plans.features.store_days import INPUTS_WITHOUT_HOLIDAYS
from covercast.plans.forecasting.lag_samples import (
    MULTIVARIATE_STEP,
    PREVIOUS_VISITORS,
    PREVIOUS_TARGET,
    TARGET,
    UNIVARIATE_STEP,
    build_multivariate_samples,
    build_univariate_samples,
    with_log_counts,
)
from covercast.plans.forecasting.shared import with_global_aggregates
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog, load_catalog
from covercast.sources.scratch import materialize, create_small_df


def linear_lag_model(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.8
) -> DataFrame:
    """Regress each log count on its store's previous one; return the OLS fit and its test RMSLE."""
    samples = build_univariate_samples(Catalog(spark, data_dir), train_fraction)
    is_train = F.col("is_train")
    x = F.when(is_train, F.col(PREVIOUS_TARGET))
    y = F.col(TARGET)
    ols_fit = F.struct(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")
    )
    coeffs = samples.agg(F.when(F.min(x) < F.max(x), ols_fit)).scalar()
    samples = samples.withColumns(
        {"slope": coeffs["slope"], "intercept": coeffs["intercept"]}
    )
    prediction = F.col("intercept") + F.col("slope") * F.col(PREVIOUS_TARGET)
    return samples.agg(
        F.count_if(is_train).alias("train_samples"),
        F.count_if(~is_train).alias("test_samples"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        rmse(F.when(~is_train, y), prediction).alias("test_rmsle"),
    )


def univariate_lag_backtest(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = LeastSquaresLearner(),
    train_fraction: float = 0.8,
    look_back: int = 1,
) -> DataFrame:
    """Backtest a model on per-store lagged counts alone; return test predictions and the RMSLE.

    Each sample has ``look_back`` lags and never crosses the train/test boundary.
    """
    samples = build_univariate_samples(
        Catalog(spark, data_dir), train_fraction, look_back
    )
    return _backtest(samples, lag_column_names(UNIVARIATE_STEP, look_back), learner)


def lookback_comparison(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = LeastSquaresLearner(),
    train_fraction: float = 0.8,
    look_backs: Sequence[int] = (1, 2, 3, 7, 14),
) -> DataFrame:
    """Compare the test RMSLE of the univariate model across lookback lengths.

    All models use the train and test samples of the longest lookback, so only the length differs.
    The one with the lowest RMSLE is marked ``best``, with ties going to the shortest lookback.
    """
    lengths = sorted(set(look_backs))
    samples = build_univariate_samples(
        Catalog(spark, data_dir), train_fraction, lengths[-1]
    )
    columns = [
        *STORE_DATE_KEY,
        VISITORS,
        "is_train",
        *lag_column_names(UNIVARIATE_STEP, lengths[-1]),
        TARGET,
    ]
    samples = materialize(samples.select(columns), "samples")

    def evaluate_lookback(look_back: int) -> tuple[int, int, float | None]:
        input_cols = lag_column_names(UNIVARIATE_STEP, look_back)
        model = ScaledLogModel.fit(
            learner, samples.where("is_train"), input_cols, TARGET
        )
        predictions = model.predict(samples.where(~F.col("is_train")))
        return (
            look_back,
            *predictions.agg(F.count("*"), rmsle(VISITORS, PREDICTED)).first(),
        )

    results = run_concurrently(
        spark, [partial(evaluate_lookback, length) for length in lengths]
    )
    best = min(results, key=lambda row: row[-1] or 0.0)
    schema = "look_back int, test_samples bigint, rmsle double, best boolean"
    return create_small_df(spark, [(*row, row == best) for row in results], schema)


def pooled_lag_backtest(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = LeastSquaresLearner(),
    train_fraction: float = 0.8,
) -> DataFrame:
    """Run the lag-1 backtest with all stores pooled into one series, ordered by date and store.

    The lagged count then usually belongs to another store. The difference in RMSLE from
    :func:`univariate_lag_backtest` measures the benefit of per-store series.
    """
    pooled_df = pooled_series_frame(spark, data_dir, train_fraction)
    samples = with_log_counts(
        pooled_df.withColumnRenamed("previous_visitors", PREVIOUS_VISITORS)
    )
    samples = samples.withColumn("is_train", F.col("role") == "train")
    return _backtest(samples, [PREVIOUS_TARGET], learner)


def multivariate_lag_backtest(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = LeastSquaresLearner(),
    train_fraction: float = 0.7,
    n_in: int = 1,
) -> DataFrame:
    """Backtest a model on ``n_in`` steps of lagged features; return test predictions and the RMSLE.

    To avoid leakage, the weekday statistics, scaler and model are fitted without any test target.
    """
    catalog = load_catalog(spark, data_dir, INPUTS_WITHOUT_HOLIDAYS)
    samples = build_multivariate_samples(catalog, train_fraction, n_in)
    return _backtest(samples, lag_column_names(MULTIVARIATE_STEP, n_in), learner)


def _backtest(
    samples: DataFrame, input_cols: Sequence[str], learner: Learner
) -> DataFrame:
    """Train on the samples marked ``is_train``; return the rest with predictions and the RMSLE."""
    prev_visitors = F.col(PREVIOUS_VISITORS).alias("previous_visitors")
    projected = samples.select(
        *STORE_DATE_KEY, prev_visitors, VISITORS, "is_train", *input_cols, TARGET
    )
    samples = materialize(projected, "samples")
    model = ScaledLogModel.fit(learner, samples.where("is_train"), input_cols, TARGET)
    predictions = model.predict(samples.where(~F.col("is_train"))).drop("is_train")
    return with_global_aggregates(predictions, {"rmsle": rmsle(VISITORS, PREDICTED)})
