"""Samples for the lag models, pairing each target with its store's previous observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, VISITORS
from covercast.functions.numbers import log_target
from covercast.operators.framing import SeriesSpec, add_lag_steps, lag_column_names
from covercast.operators.splits import RowOrder, Split, ordered_split, ordered_splits
from covercast.plans.features.frames import STORE_SERIES
from covercast.plans.features.sides import union_history_and_horizon, history_rows
from covercast.plans.features.store_days import (
    FEATURES_WITHOUT_HOLIDAYS,
    build_base_features,
    fit_categories,
    with_fitted_profile,
)
from covercast.plans.forecasting.shared import replace_infinite_features
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import materialize

TARGET = "target"
PREVIOUS_TARGET = f"prev_{TARGET}"
PREVIOUS_VISITORS = f"prev_{VISITORS}"
NEXT_VISITORS = f"next_{VISITORS}"

# Model input columns for each lag step.
UNIVARIATE_STEP = [TARGET]
MULTIVARIATE_STEP = [*FEATURES_WITHOUT_HOLIDAYS, TARGET]
MULTIVARIATE_INPUTS = lag_column_names(MULTIVARIATE_STEP, 1)


def with_log_counts(samples: DataFrame) -> DataFrame:
    """Add the log-transformed counts: ``prev_target`` as input and ``target`` as label."""
    log_columns = {
        PREVIOUS_TARGET: log_target(PREVIOUS_VISITORS),
        TARGET: log_target(VISITORS),
    }
    return samples.withColumns(log_columns)


def build_lag_samples(
    df: DataFrame,
    features: Sequence[str] = (),
    n_in: int = 1,
    series: SeriesSpec = STORE_SERIES,
) -> DataFrame:
    """Add the log count as ``target``, and ``n_in`` lags of the count, log count and ``features``.

    Rows with fewer than ``n_in`` preceding rows in their series are dropped.
    """
    labeled_df = df.withColumn(TARGET, log_target(VISITORS))
    return add_lag_steps(labeled_df, series, [*features, VISITORS, TARGET], n_in)


def build_univariate_samples(
    catalog: Catalog, train_fraction: float, look_back: int = 1
) -> DataFrame:
    """Split chronologically and build lag samples within each split, flagged by ``is_train``."""
    split = ordered_split(catalog.valid_visits(), DATE, STORE_ID, train_fraction)
    return build_samples_per_split(catalog, split, look_back)


def build_samples_per_split(
    catalog: Catalog, split: Split, look_back: int
) -> DataFrame:
    """Build samples with ``look_back`` lags, treating train and test as separate series."""
    history = catalog.observations_by_store().withColumn("is_train", split.is_train)
    return build_lag_samples(
        history, n_in=look_back, series=SeriesSpec([STORE_ID, "is_train"], [DATE])
    )


def build_multivariate_samples(
    catalog: Catalog, train_fraction: float, n_in: int = 1
) -> DataFrame:
    """Build samples with ``n_in`` steps of lagged features, flagging the earliest as ``is_train``.

    The weekday statistics exclude test targets to avoid leakage. The split boundary is always
    that of ``n_in=1``, so that results are comparable across lookback lengths.
    """
    steps = [
        lambda: _split_targets(catalog, train_fraction),
        lambda: fit_categories(catalog),
    ]
    split, categories = run_concurrently(catalog.spark, steps)
    history = history_rows(catalog.observations_by_store())
    base_df = _base_features_by_store(history, catalog, categories)
    features = replace_infinite_features(
        with_fitted_profile(base_df, fit_on=split.is_train)
    )
    samples = build_lag_samples(features, FEATURES_WITHOUT_HOLIDAYS, n_in)
    return samples.withColumn("is_train", split.is_train)


def materialize_steps(catalog: Catalog) -> DataFrame:
    """Materialize all observations and requests with their features and the next observed count."""
    df = union_history_and_horizon(catalog.observations_by_store(), catalog.requests())
    base_df = _base_features_by_store(df, catalog, fit_categories(catalog))
    features = replace_infinite_features(with_fitted_profile(base_df))
    next_visitors = F.lead(VISITORS).over(
        Window.partitionBy(STORE_ID, "side").orderBy(DATE)
    )
    return materialize(features.withColumn(NEXT_VISITORS, next_visitors), "samples")


def _base_features_by_store(
    df: DataFrame, catalog: Catalog, categories: DataFrame
) -> DataFrame:
    """Build base features partitioned by store, so weekday statistics and lags share one shuffle.

    For a large history, the base features are already partitioned by store.
    """
    base_df = build_base_features(df, catalog, categories, holidays=False)
    return base_df if catalog.tasks() else base_df.repartition(STORE_ID)


def _split_targets(catalog: Catalog, train_fraction: float) -> Split:
    """Split the targets chronologically. Every observation except a store's first is a target."""
    targets = RowOrder.after_first_days(catalog.valid_visits(), DATE, STORE_ID)
    return ordered_splits(targets, [train_fraction])[0]
