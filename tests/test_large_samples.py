"""Tests that lag samples for a large history are built across multiple partitions."""

import re
from collections import Counter

from covercast import Catalog
from covercast.plans.forecasting.lag_samples import build_multivariate_samples
from tests.comparison import explain_plan


def test_partition_count_scales_without_changing_samples(spark, messy, twelve_tasks):
    expected = Counter(build_multivariate_samples(Catalog(spark, messy), 0.7).collect())
    twelve_tasks(Catalog(spark, messy)["air_visit_data"])
    samples_df = build_multivariate_samples(Catalog(spark, messy), 0.7)
    assert Counter(samples_df.collect()) == expected
    assert samples_df.rdd.getNumPartitions() == 12


def test_bookings_and_weekday_statistics_share_a_sort(
    spark, messy, twelve_tasks, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    twelve_tasks(Catalog(spark, messy)["air_visit_data"])
    plan = explain_plan(build_multivariate_samples(Catalog(spark, messy), 0.7))
    assert len(re.findall(r"Sort \[air_store_id#\d+ ASC NULLS FIRST, ", plan)) == 2
