"""Tests that unmapped bookings are filtered at scan time when the ID mapping can't be broadcast."""

from collections import Counter

from covercast import Catalog
from covercast.operators.joins import bloom_prefilter
from covercast.plans.bookings.systems import BookingSystems
from tests.comparison import explain_plan


def test_undersized_bloom_filter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("covercast.operators.joins._SIEVE_WORDS", 16)
    df = spark.range(4000).selectExpr("id", "string(nullif(id % 2000, 1)) key")
    matched_ids = [
        row.id for row in bloom_prefilter(df, df.where("id % 20 = 0"), "key").collect()
    ]
    assert set(matched_ids) >= set(range(0, 4000, 20))
    assert len(set(matched_ids)) == len(matched_ids) < 800


def test_prefiltering_large_booking_tables_preserves_results(
    spark, messy, set_conf, monkeypatch
):
    bookings = BookingSystems.of(Catalog(spark, messy))
    aggregations = [bookings.totals, bookings.latest]
    expected = [Counter(aggregate()["hpg"].collect()) for aggregate in aggregations]
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("covercast.operators.partitions.STORED_BYTES_PER_TASK", 1)
    assert [
        Counter(aggregate()["hpg"].collect()) for aggregate in aggregations
    ] == expected
    assert all(
        "LeftSemi" in explain_plan(aggregate()["hpg"]) for aggregate in aggregations
    )
