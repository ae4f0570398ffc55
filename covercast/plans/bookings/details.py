"""Booking-level jobs: store id mapping, timestamp features and lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import (
    DATE,
    HPG_STORE_ID,
    RESERVED_AT,
    PARTY_SIZE,
    STORE_ID,
    VISIT_AT,
)
from covercast.functions.dates import (
    lead_days,
    lead_time_hours,
    timestamp_parts,
    truncate_to_date,
)
from covercast.operators.joins import join_dimension, remap_keys
from covercast.operators.quantiles import approx_quartiles
from covercast.operators.unions import union_with_label
from covercast.plans.bookings.systems import union_with_source_ids
from covercast.sources.catalog import Catalog


def remap_hpg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hpg bookings to air store ids, dropping rows with nulls or an unmapped store."""
    catalog = Catalog(spark, data_dir)
    complete_bookings = catalog["hpg_reserve"].dropna()
    return remap_keys(
        complete_bookings, catalog["store_id_relation"], HPG_STORE_ID, STORE_ID
    )


def booking_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings for air stores from both systems, with their lead time in days."""
    catalog = Catalog(spark, data_dir)
    mapped_hpg = join_dimension(
        catalog["hpg_reserve"], catalog["store_id_relation"], HPG_STORE_ID
    )
    return union_with_label(
        {"air": catalog["air_reserve"], "hpg": mapped_hpg.drop(HPG_STORE_ID)}, "source"
    ).select(
        "source",
        STORE_ID,
        truncate_to_date(VISIT_AT).alias(DATE),
        truncate_to_date(RESERVED_AT).alias("reserve_date"),
        lead_days(VISIT_AT, RESERVED_AT).alias("lead_days"),
        PARTY_SIZE,
    )


def booking_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar fields for the booking and visit timestamps; only hpg rows get the ISO week."""
    catalog = Catalog(spark, data_dir)
    parts = timestamp_parts(RESERVED_AT, "made") | timestamp_parts(
        VISIT_AT, "visit", iso_week=True
    )
    parts["visit_week"] = F.when(F.col("source") == "hpg", parts["visit_week"])
    return union_with_source_ids(
        catalog["air_reserve"], catalog["hpg_reserve"]
    ).withColumns(parts)


def approx_booking_lead_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate quartiles of booking lead time in hours, per source system and store."""
    catalog = Catalog(spark, data_dir)
    bookings = union_with_source_ids(
        catalog["air_reserve"], catalog["hpg_reserve"]
    ).dropna(subset=[VISIT_AT, RESERVED_AT])
    lead_times = bookings.withColumn("hours", lead_time_hours(VISIT_AT, RESERVED_AT))
    quartiles = approx_quartiles("hours", rank_error)
    # Spark sorts by the grouping keys, which is much faster with the high-cardinality key first.
    store_stats = lead_times.groupBy("store_id", "source").agg(
        F.count("*").alias("bookings"),
        quartiles[0].alias("q1_hours"),
        quartiles[1].alias("median_hours"),
        quartiles[2].alias("q3_hours"),
    )
    return store_stats.select("source", "store_id", *store_stats.columns[2:])
