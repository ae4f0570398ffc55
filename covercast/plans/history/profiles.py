"""Visitor statistics per store and weekday."""

from pyspark.sql import DataFrame, SparkSession

from covercast.conventions import DATE, MISSING, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.operators import profiles
from covercast.operators.splits import ordered_split
from covercast.sources.catalog import Catalog


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor statistics for every requested store and weekday, null without history."""
    catalog = Catalog(spark, data_dir)
    grid = profiles.entity_weekday_grid(catalog.requests(), STORE_ID)
    profile = profiles.weekday_profile(catalog.observations(), STORE_ID, DATE, VISITORS)
    return profiles.join_profile(grid, profile, STORE_ID)


def approx_weekday_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute visitor statistics per store and weekday, approximating the median with a sketch."""
    history = Catalog(spark, data_dir).observations()
    return profiles.weekday_profile(history, STORE_ID, DATE, VISITORS, rank_error)


def leak_free_profile_features(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.7
) -> DataFrame:
    """Add weekday statistics to every observation, fitted on the chronological training split.

    Fitting on all rows would leak the validation targets into the features.
    """
    history = Catalog(spark, data_dir).observations()
    split = ordered_split(history, DATE, STORE_ID, train_fraction)
    df = history.select(
        *STORE_DATE_KEY, split.role("validation").alias("role"), VISITORS
    )
    features = profiles.with_weekday_profile(
        df, STORE_ID, DATE, VISITORS, fit_on=split.is_train
    )
    return features.fillna(MISSING, profiles.statistic_names(VISITORS))
