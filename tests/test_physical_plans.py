"""Tests that physical plans avoid unnecessary shuffles and scans on large inputs."""

import re

import pytest
from covercast.plans.registry import jobs
from tests.comparison import explain_plan

JOBS = jobs()


@pytest.fixture
def at_scale(set_conf):
    """Disable auto-broadcast joins and AQE to get the initial plans used for large inputs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("ordered_split", 1),
        ("time_series_folds", 1),
        ("lag_lead_columns", 2),
        ("leak_free_profile_features", 2),
        ("sequence_tensors", 2),
    ],
)
def test_history_jobs_have_expected_shuffle_count(spark, planted, name, shuffles):
    assert (
        len(re.findall(r"- Exchange ", explain_plan(JOBS[name](spark, planted))))
        == shuffles
    )


@pytest.mark.usefixtures("at_scale")
def test_bookings_are_aggregated_before_joining_large_id_mapping(spark, planted):
    plan = explain_plan(JOBS["reservation_rollup"](spark, planted))
    assert "Broadcast" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[hpg_store_id#\d+, visit_date#\d+\].*partial_sum", plan
    )


def count_scans(table, df):
    return len(
        re.findall(rf"Location: .*/{table}\.parquet", explain_plan(df, "formatted"))
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name, most", [("booking_lead_days", 3), ("remap_hpg_bookings", 2)]
)
def test_bookings_are_scanned_once_with_large_store_tables(spark, planted, name, most):
    result_df = JOBS[name](spark, planted)
    assert count_scans("hpg_reserve", result_df) == 1
    assert explain_plan(result_df).count("FileScan") <= most
