"""Demand aggregates by weekday, holiday, region and restaurant genre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, VISITORS
from covercast.functions.dates import day_name
from covercast.operators.calendars import join_calendar, with_day_kind
from covercast.plans.inputs.stores import air_stores
from covercast.sources.catalog import Catalog


def mean_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean visitors per weekday over all store-days."""
    grouped = (
        Catalog(spark, data_dir).observations().groupBy(F.weekday(DATE).alias("dow"))
    )
    means = grouped.agg(
        F.count("*").alias("observations"), F.avg(VISITORS).alias("mean_visitors")
    )
    return means.select(
        "dow", day_name("dow").alias("day_name"), "observations", "mean_visitors"
    )


def mean_by_weekday_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean visitors on holidays and non-holidays for each of the seven weekdays."""
    catalog = Catalog(spark, data_dir)
    df = join_calendar(catalog.observations(), catalog["date_info"], DATE)
    holiday_visitors = F.when(F.col("holiday_flg") == 1, F.col(VISITORS))
    non_holiday_visitors = F.when(F.col("holiday_flg") != 1, F.col(VISITORS))
    means = df.groupBy(F.weekday(DATE).alias("dow")).agg(
        F.count(holiday_visitors).alias("holiday_observations"),
        F.count(non_holiday_visitors).alias("ordinary_observations"),
        F.avg(holiday_visitors).alias("holiday_mean"),
        F.avg(non_holiday_visitors).alias("ordinary_mean"),
    )
    weekdays = spark.range(0, 7, numPartitions=1).select(
        F.col("id").cast("int").alias("dow")
    )
    count_cols = ["holiday_observations", "ordinary_observations"]
    return weekdays.join(F.broadcast(means), "dow", "left").fillna(0, count_cols)


def prefecture_genre_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active stores and their visitors by prefecture, genre and month.

    Pre-aggregating by store and month means the long name strings are joined to few rows, and a
    plain row count gives the number of distinct stores.
    """
    catalog = Catalog(spark, data_dir)
    store_months = (
        catalog.observations()
        .groupBy(STORE_ID, F.year(DATE).alias("year"), F.month(DATE).alias("month"))
        .agg(F.count("*").alias("days"), F.sum(VISITORS).alias("guests"))
    )
    return (
        store_months.join(air_stores(catalog), STORE_ID)
        .groupBy("prefecture", "air_genre_name", "year", "month")
        .agg(
            F.count("*").alias("stores"),
            F.sum("days").alias("observations"),
            F.sum("guests").alias("total_visitors"),
            (F.sum("guests") / F.sum("days")).alias("mean_visitors"),
        )
    )


def store_special_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store mean visitors by day type, and weekend and holiday lift over workdays."""
    catalog = Catalog(spark, data_dir)

    def mean_visitors(kind: str) -> Column:
        return F.avg(F.when(F.col("day_kind") == kind, F.col(VISITORS)))

    df = with_day_kind(catalog.observations(), catalog["date_info"], DATE)
    return df.groupBy(STORE_ID).agg(
        *[
            mean_visitors(kind).alias(f"{kind}_mean")
            for kind in ("workday", "weekend", "holiday")
        ],
        F.try_divide(mean_visitors("weekend"), mean_visitors("workday")).alias(
            "weekend_lift"
        ),
        F.try_divide(mean_visitors("holiday"), mean_visitors("workday")).alias(
            "holiday_lift"
        ),
    )
