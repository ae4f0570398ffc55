"""The main feature table: calendar, weekday profile, store attributes and booking totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, MISSING, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.functions.dates import calendar_features
from covercast.operators.calendars import attach_holidays
from covercast.operators.encoding import apply_dictionary, fit_dictionary
from covercast.operators.joins import join_with_prefixes
from covercast.operators.partitions import repartition_by_entity
from covercast.operators.profiles import (
    DOW,
    join_profile,
    statistic_names,
    with_weekday_profile,
    with_weekday_profiles,
)
from covercast.plans.bookings.systems import BookingSystems
from covercast.plans.features.sides import union_history_and_horizon
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog, load_catalog
from covercast.sources.reports import publish_report
from covercast.sources.scratch import create_scratch_folder

INPUTS_WITHOUT_HOLIDAYS = [
    "air_visit_data",
    "air_reserve",
    "hpg_reserve",
    "air_store_info",
    "store_id_relation",
    "sample_submission",
]
INPUTS = [*INPUTS_WITHOUT_HOLIDAYS, "date_info"]

STORE_FEATURES = ["genre_code", "area_code", "latitude", "longitude"]
BOOKING_FEATURES = ["air_lead_days", "air_reserved", "hpg_lead_days", "hpg_reserved"]
FEATURES_WITHOUT_HOLIDAYS = [
    "dow",
    "year",
    "month",
    *statistic_names(VISITORS),
    *STORE_FEATURES,
    *BOOKING_FEATURES,
]
FEATURES = [*FEATURES_WITHOUT_HOLIDAYS, "holiday_flg"]
# DDL schema of FEATURES, for the tables that store them.
FEATURE_SCHEMA_DDL = (
    "dow int, year int, month int, min_visitors bigint, mean_visitors double, "
    "median_visitors double, max_visitors bigint, count_observations bigint, genre_code bigint, "
    "area_code bigint, latitude double, longitude double, air_lead_days bigint, "
    "air_reserved bigint, hpg_lead_days bigint, hpg_reserved bigint, holiday_flg int"
)

_CODE_COLUMNS = {"air_genre_name": "genre_code", "air_area_name": "area_code"}


def store_day_features(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    holidays: bool = True,
) -> DataFrame:
    """Build the main model's features for every observation and every well-formed request.

    Weekday statistics and store attributes exist only for requested stores. Missing values are
    filled with -1. Malformed request ids are written to ``report_dir``.
    """
    catalog = load_catalog(
        spark, data_dir, INPUTS if holidays else INPUTS_WITHOUT_HOLIDAYS
    )
    folder = report_dir or create_scratch_folder(spark, "report")
    steps = [
        lambda: fit_categories(catalog),
        lambda: publish_report(
            catalog.malformed_requests(), folder, "malformed request ids"
        ),
    ]
    categories, _ = run_concurrently(spark, steps)
    df = union_history_and_horizon(catalog.observations_by_store(), catalog.requests())
    return with_fitted_profile(build_base_features(df, catalog, categories, holidays))


def fit_categories(catalog: Catalog) -> DataFrame:
    """Fit the encoding dictionary for the genres and areas of the requested stores."""
    return fit_dictionary((_requested_stores(catalog), list(_CODE_COLUMNS)))


def build_base_features(
    df: DataFrame,
    catalog: Catalog,
    categories: DataFrame,
    holidays: bool = True,
    sizing_table: str = "air_visit_data",
    bookings: BookingSystems | None = None,
) -> DataFrame:
    """Add the features that are independent of visitor counts, and so the same for any split.

    ``sizing_table`` names the input table that most rows come from; it sets the partition count.
    ``bookings`` replaces the catalog's bookings with the subset relevant to ``df``.
    """
    stores = apply_dictionary(
        _requested_stores(catalog), categories, _CODE_COLUMNS
    ).drop(*_CODE_COLUMNS)
    totals = (bookings or BookingSystems.of(catalog)).totals()
    base_df = join_base_features(df, totals, stores, catalog.tasks(sizing_table))
    return attach_holidays(base_df, catalog["date_info"], DATE) if holidays else base_df


def join_base_features(
    df: DataFrame,
    totals: Mapping[str, DataFrame],
    stores: DataFrame,
    num_partitions: int = 0,
) -> DataFrame:
    """Add calendar features, each system's booking totals and the requested stores' features.

    If ``num_partitions`` is set, the result is partitioned by store. The sort for the bookings
    join is then reused for the weekday statistics.
    """
    date_parts = calendar_features(DATE)
    weekday = {DOW: date_parts.pop(DOW)} if num_partitions else {}
    totals = {system: table.withColumns(weekday) for system, table in totals.items()}
    stores = repartition_by_entity(stores, STORE_ID, num_partitions).withColumn(
        "requested", F.lit(True)
    )
    # A shuffle hash join preserves the left side's sort order; a sort-merge join does not.
    return (
        join_with_prefixes(
            df.withColumns(weekday), totals, [STORE_ID, *weekday, DATE], num_partitions
        )
        .join(
            stores.hint("shuffle_hash") if num_partitions else stores, STORE_ID, "left"
        )
        .withColumns(date_parts)
    )


def with_fitted_profile(base_df: DataFrame, fit_on: Column | None = None) -> DataFrame:
    """Finalize the base features with weekday statistics fitted on the rows matching ``fit_on``."""
    fit_filter = F.col("requested") if fit_on is None else F.col("requested") & fit_on
    return _finalize_features(
        with_weekday_profile(base_df, STORE_ID, None, VISITORS, fit_filter)
    )


def with_fitted_profiles(
    base_df: DataFrame, fit_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add weekday statistics for each named fit condition, for :func:`with_selected_profile`."""
    fit_filters = {
        name: F.col("requested") & fit_on for name, fit_on in fit_conditions.items()
    }
    df = with_weekday_profiles(base_df, STORE_ID, None, VISITORS, fit_filters)
    return df.drop(
        *set(base_df.columns) - {"side", *STORE_DATE_KEY, VISITORS, *FEATURES}
    )


def with_selected_profile(df: DataFrame, profile_name: str) -> DataFrame:
    """Select one of the fitted profiles, giving the same output as :func:`with_fitted_profile`."""
    selected_stats = {
        name: F.col(profile_name + name) for name in statistic_names(VISITORS)
    }
    return _finalize_features(df.withColumns(selected_stats))


def with_saved_profile(base_df: DataFrame, profile: DataFrame) -> DataFrame:
    """Finalize the base features with previously fitted weekday statistics."""
    return _finalize_features(join_profile(base_df, profile, STORE_ID))


def _finalize_features(df: DataFrame) -> DataFrame:
    features = FEATURES if "holiday_flg" in df.columns else FEATURES_WITHOUT_HOLIDAYS
    return df.select("side", *STORE_DATE_KEY, VISITORS, *features).fillna(
        MISSING, features
    )


def _requested_stores(catalog: Catalog) -> DataFrame:
    return catalog.requested_stores.join(catalog["air_store_info"], STORE_ID, "left")
