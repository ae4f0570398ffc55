"""Tests that new store-days in a micro-batch of visits are identified with a single shuffle."""

from covercast import Catalog
from covercast.operators.profiles import weekday_profile
from covercast.sources.scratch import materialize
from covercast.streaming import visits
from covercast.streaming.jobs import read_stream
from tests.comparison import assert_same_table, explain_plan


def test_visits_are_deduplicated_with_one_shuffle_per_batch(
    spark, messy, tmp_path, twelve_tasks, set_conf, monkeypatch
):
    catalog, plans = Catalog(spark, messy), []
    visits_df = catalog["air_visit_data"]
    input_dir = f"{tmp_path}/inbox"
    twelve_tasks(visits_df)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_materialize(df, purpose):
        plans.append(explain_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(visits, "materialize", spy_materialize)
    job = visits.WeekdayProfileJob(spark, f"{tmp_path}/job")
    for batch_id, batch_df in enumerate(
        [visits_df.where("day(visit_date) % 2 = 0"), visits_df]
    ):
        batch_df.write.parquet(f"{input_dir}/{batch_id}")
        job.start(read_stream(spark, "air_visit_data", input_dir)).awaitTermination()

    assert [plan.count("Exchange hashpartitioning(air_store_id") for plan in plans] == [
        1,
        1,
    ]
    assert not any(
        "SortMergeJoin" in plan or "ShuffledHashJoin" in plan for plan in plans
    )
    expected_df = weekday_profile(
        catalog.observations(), "air_store_id", "visit_date", "visitors"
    )
    assert_same_table(job.read(), expected_df.toArrow())
