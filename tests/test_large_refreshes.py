"""Tests that refreshing a large feature table keeps each store's rows in one partition."""

import re

from covercast import Catalog
from covercast.plans.definitions import load_sql_definitions
from covercast.plans.upkeep.features import feature_table_refresh
from covercast.sources.tables import StoredTable
from tests.comparison import assert_same_table, explain_plan, run_sql


def test_full_feature_rows_are_shuffled_by_store_only(
    spark, messy, twelve_tasks, set_conf, monkeypatch
):
    twelve_tasks(Catalog(spark, messy)["air_visit_data"])
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr("covercast.operators.partitions.STORED_BYTES_PER_TASK", 10_000)
    original_add, plans = StoredTable.add, []

    def spy_add(table, df, *args, **kwargs):
        plans.append(explain_plan(df))
        original_add(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "add", spy_add)
    features_df = feature_table_refresh(spark, messy)
    plans.append(explain_plan(features_df))
    assert not re.search(r"hashpartitioning\((coalesce\()?side#", "".join(plans))
    assert_same_table(
        features_df, run_sql(messy, load_sql_definitions()["feature_table_refresh"])
    )
