"""Tests that large feature tables are partitioned by store without changing the results."""

from collections import Counter

import pytest

from covercast import Catalog
from covercast.operators.joins import join_with_prefixes
from covercast.plans.definitions import load_sql_definitions
from covercast.plans.registry import jobs
from covercast.sources.scratch import create_small_df
from tests.comparison import assert_same_table, run_sql


@pytest.mark.parametrize("name", ["store_day_features"])
def test_partition_count_scales_with_row_count(
    spark, messy, twelve_tasks, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "16")
    twelve_tasks(Catalog(spark, messy)["air_visit_data"])
    features_df = jobs()[name](spark, messy)
    assert_same_table(features_df, run_sql(messy, load_sql_definitions()[name]))
    assert features_df.rdd.getNumPartitions() == 12


def test_entity_partitioned_join_matches_left_join_with_duplicate_and_null_keys(spark):
    keys = [("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 1), ("b", 1)]
    left_df = create_small_df(
        spark, [(7, *key) for key in keys], "n int, shop string, day int"
    )
    right_rows = [
        ("a", 1, 5),
        ("a", None, 6),
        (None, 1, 7),
        ("b", 1, None),
        ("c", 1, 8),
    ]
    right_df = create_small_df(spark, right_rows, "shop string, day int, size int")
    tables = {"all": right_df, "large": right_df.where("size > 5")}
    expected_df, actual_df = (
        join_with_prefixes(left_df, tables, ["shop", "day"], tasks) for tasks in (0, 3)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
