"""Aggregate bookings to one row per store and visit date.

Both operators use partial aggregation before the shuffle, so a hot key, such as a central account
with a large share of all bookings, costs no more to shuffle than any other store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.conventions import DATE, RESERVED_AT, PARTY_SIZE, VISIT_AT
from covercast.functions.dates import lead_days, truncate_to_date
from covercast.operators.joins import max_per_key

TOTAL_COLUMNS = ["bookings", "lead_days", "reserved"]


def _with_visit_date(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col(VISIT_AT).isNotNull()).withColumn(
        DATE, truncate_to_date(VISIT_AT)
    )


def reservation_rollup(bookings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return total ``bookings``, ``lead_days`` and ``reserved`` guests per key and visit date.

    Each sum ignores nulls independently. Bookings with a null visit time are excluded.
    """
    return (
        _with_visit_date(bookings)
        .groupBy(*keys, DATE)
        .agg(
            F.count("*").alias("bookings"),
            F.sum(lead_days(VISIT_AT, RESERVED_AT)).alias("lead_days"),
            F.sum(PARTY_SIZE).alias("reserved"),
        )
    )


def latest_booking(bookings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest booking's ``made_at``, ``visit_at`` and ``size`` per key and visit date.

    Ties on booking time are broken by the later visit time, then by the larger party size.
    """
    renames = {RESERVED_AT: "made_at", VISIT_AT: "visit_at", PARTY_SIZE: "size"}
    latest = max_per_key(_with_visit_date(bookings), [*keys, DATE], list(renames))
    return latest.withColumnsRenamed(renames)
