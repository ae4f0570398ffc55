"""Jobs that aggregate daily bookings per store and compare them with actual visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, PARTY_SIZE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.functions.metrics import pearson
from covercast.operators.calendars import with_day_kind
from covercast.operators.joins import join_with_prefixes
from covercast.operators.unions import union_with_label
from covercast.plans.bookings.systems import BookingSystems
from covercast.sources.catalog import Catalog


def reservation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total bookings, lead days and booked guests per system, air store and visit date."""
    return union_with_label(
        BookingSystems.of(Catalog(spark, data_dir)).totals(), "source"
    )


def latest_booking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join observations to each system's latest booking for the same store and date."""
    catalog = Catalog(spark, data_dir)
    return join_with_prefixes(
        catalog.observations(), BookingSystems.of(catalog).latest(), STORE_DATE_KEY
    )


def walk_ins_by_day_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate walk-ins and no-shows per store and ``day_kind``.

    Both are computed per day before summing, so one day's walk-ins don't offset another's no-shows.
    """
    catalog = Catalog(spark, data_dir)
    daily_df = with_day_kind(_with_booked_guests(catalog), catalog["date_info"], DATE)
    excess_visitors = F.col(VISITORS) - F.col("booked")
    return daily_df.groupBy(STORE_ID, "day_kind").agg(
        F.count("*").alias("days"),
        F.sum(VISITORS).alias(VISITORS),
        F.sum("booked").alias("booked"),
        F.sum(F.greatest(excess_visitors, F.lit(0))).alias("walk_ins"),
        F.sum(F.greatest(-excess_visitors, F.lit(0))).alias("unfulfilled"),
    )


def store_booking_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between booked guests and actual visitors per store."""
    daily_df = _with_booked_guests(Catalog(spark, data_dir))
    return daily_df.groupBy(STORE_ID).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("booked") > 0).alias("booked_days"),
        pearson("booked", VISITORS).alias("r"),
    )


def _with_booked_guests(catalog: Catalog) -> DataFrame:
    """Return observations with ``booked``, the sum of positive party sizes across both systems."""
    valid_bookings = BookingSystems.of(catalog).where(F.col(PARTY_SIZE) > 0)
    daily_df = join_with_prefixes(
        catalog.observations(), valid_bookings.totals(), STORE_DATE_KEY
    )
    booked = F.zeroifnull("air_reserved") + F.zeroifnull("hpg_reserved")
    return daily_df.select(*STORE_DATE_KEY, VISITORS, booked.alias("booked"))
