"""Tests that processing only the forecast horizon does not aggregate historical bookings."""

import pytest
from pyspark.sql import functions as F

from covercast import Catalog
from covercast.operators.profiles import weekday_profile
from covercast.plans.bookings.systems import BookingSystems
from covercast.plans.features.store_days import fit_categories
from covercast.plans.upkeep.bookings import StoreBookingTotals


@pytest.fixture
def catalog(spark, messy):
    """Return a catalog with old bookings whose visitor counts overflow if summed."""
    catalog = Catalog(spark, messy)
    visit_ts = F.lit("2001-01-01").cast("timestamp_ntz")
    air_df = catalog["air_reserve"]
    old_df = air_df.withColumns(
        {"visit_datetime": visit_ts, "reserve_visitors": F.lit(2**62)}
    )
    return catalog.replacing(air_reserve=air_df.union(old_df).union(old_df))


def test_stored_totals_skip_bookings_outside_horizon(spark, messy, catalog, tmp_path):
    stored = StoreBookingTotals(spark, str(tmp_path), buckets=2)
    requests_df = catalog.requests()
    stored.start(catalog, requests_df)
    actual = stored.totals(catalog.requested_stores)
    for system, totals_df in BookingSystems.of(Catalog(spark, messy)).totals().items():
        expected_df = totals_df.join(
            requests_df, ["air_store_id", "visit_date"], "semi"
        )
        assert sorted(actual[system].collect()) == sorted(expected_df.collect())
