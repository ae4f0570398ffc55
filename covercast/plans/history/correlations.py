"""Correlations of visitor counts with weekday, location and holidays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.functions.dates import WEEKEND_DAYS, non_workday_flag, weekend_flag
from covercast.functions.numbers import log_target
from covercast.operators.calendars import join_calendar
from covercast.operators.correlation import correlation_matrix
from covercast.plans.history.outliers import trimmed_history
from covercast.plans.inputs.stores import air_stores
from covercast.sources.catalog import Catalog, load_catalog

_INPUTS = ["air_visit_data", "air_store_info", "date_info"]
_VARIABLES = [
    VISITORS,
    "dow",
    "latitude",
    "longitude",
    "holiday_flg",
    "weekend_flg",
    "not_workday_flg",
]


def enrich_history(
    history: DataFrame, catalog: Catalog, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    """Add store attributes and day flags, dropping rows with no matching store or calendar date."""
    df = join_calendar(
        history.join(air_stores(catalog), STORE_ID), catalog["date_info"], DATE
    )
    weekend = weekend_flag(F.weekday(DATE), weekend_days)
    return df.select(
        *STORE_DATE_KEY,
        VISITORS,
        log_target(VISITORS).alias("log_visitors"),
        "air_genre_name",
        "prefecture",
        "latitude",
        "longitude",
        F.weekday(DATE).alias("dow"),
        "holiday_flg",
        weekend.alias("weekend_flg"),
        non_workday_flag("holiday_flg", weekend).alias("not_workday_flg"),
        non_workday_flag("holiday_flg", weekend, "xor").alias("one_flag_only"),
    )


def enriched_visits(
    spark: SparkSession, data_dir: str, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    """Build the analysis table of observations with log counts, store attributes and day flags."""
    catalog = Catalog(spark, data_dir)
    return enrich_history(catalog.observations(), catalog, weekend_days)


def raw_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of raw visitor counts, weekday, coordinates and day flags."""
    catalog = load_catalog(spark, data_dir, _INPUTS)
    return correlation_matrix(
        enrich_history(catalog.observations(), catalog), _VARIABLES
    )


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations on log counts without outliers, so that no extreme day dominates."""
    catalog = Catalog(spark, data_dir)
    df = enrich_history(trimmed_history(catalog), catalog)
    return correlation_matrix(
        df.withColumn(VISITORS, F.col("log_visitors")), _VARIABLES
    )
