"""Tests that streaming jobs match batch results across micro-batches, restarts and crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from covercast import Catalog
from covercast.plans.definitions import with_shared_ctes
from covercast.sources.schemas import SCHEMAS
from covercast.streaming.bookings import BookingTotalsJob
from covercast.streaming.jobs import read_stream
from covercast.streaming.updates import HistoryUpdateJob, OutlierScreenJob
from covercast.streaming.visits import (
    ForecastErrorJob,
    LatestCountsJob,
    WeekdayProfileJob,
)
from tests.comparison import query_rows, assert_same_table, count_stored_rows, run_sql
from tests.sample_data import day, make_edge_case_tables, write_table

NUM_PARTS = 4


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a file to a table's source directory and returns its stream."""

    def add_file(table, rows):
        source_dir = tmp_path / table
        source_dir.mkdir(exist_ok=True)
        write_table(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet", table, rows
        )
        return read_stream(spark, table, str(source_dir), files_per_batch=1)

    return add_file


@pytest.fixture
def run_with_crash(spark, tmp_path, deliver, stop_at):
    """Stream the edge-case tables in micro-batches, restarting after a clean stop and a crash."""

    def run(job_type, tables, *static_args):
        def start_job(*parts):
            for part in parts:
                streams[:] = [
                    deliver(name, make_edge_case_tables()[name][part::NUM_PARTS])
                    for name in tables
                ]
            job = job_type(spark, str(tmp_path / "job"))
            job.start(*streams, *static_args).awaitTermination()
            return job

        streams = []
        start_job(0)
        with stop_at(2), pytest.raises(StreamingQueryException, match="stopped"):
            start_job(*range(1, NUM_PARTS))
        return start_job()

    return run


def query_expected(folder, statement):
    return run_sql(folder, with_shared_ctes(statement))


def test_booking_totals(spark, messy, run_with_crash):
    store_mapping_df = Catalog(spark, messy)["store_id_relation"]
    job = run_with_crash(
        BookingTotalsJob, ["air_reserve", "hpg_reserve"], store_mapping_df
    )
    assert_same_table(job.read(), query_expected(messy, "SELECT * FROM booking_totals"))


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, messy, tmp_path, deliver
):
    streams = [
        deliver(name, make_edge_case_tables()[name])
        for name in ("air_reserve", "hpg_reserve")
    ]
    store_mapping_df = Catalog(spark, messy)["store_id_relation"]
    job = BookingTotalsJob(spark, str(tmp_path / "job"))
    job.start(*streams, store_mapping_df).awaitTermination()
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()

    replay_query = job.start(*streams, store_mapping_df)
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0]["batchId"] == 0
    assert_same_table(job.read(), query_expected(messy, "SELECT * FROM booking_totals"))


def test_weekday_profile(messy, run_with_crash):
    job = run_with_crash(WeekdayProfileJob, ["air_visit_data"])
    assert_same_table(
        job.read(), query_expected(messy, "SELECT * FROM weekday_statistics")
    )


@pytest.mark.parametrize("look_back", [1, 7])
def test_latest_counts(messy, run_with_crash, look_back):
    job = run_with_crash(LatestCountsJob, ["air_visit_data"], look_back)
    series_sql = """
        SELECT air_store_id,
               list(visit_date ORDER BY visit_date), list(visitors ORDER BY visit_date)
        FROM observations GROUP BY ALL
    """
    assert sorted(job.read().collect()) == [
        (store, dates[-look_back:][0], dates[-1], counts[-look_back:])
        for store, dates, counts in sorted(query_rows(messy, series_sql))
    ]


def test_forecast_errors(spark, messy, run_with_crash):
    job = run_with_crash(
        ForecastErrorJob, ["air_visit_data"], Catalog(spark, messy).forecasts()
    )
    errors_sql = """
        SELECT run, visit_date, count(actual) AS pairs,
               sqrt(avg(squared_error)) AS rmse, sqrt(avg(squared_log_error)) AS rmsle
        FROM scored GROUP BY ALL HAVING pairs > 0
    """
    assert_same_table(job.read(), query_expected(messy, errors_sql))


def test_history_updates_and_quarantine(spark, messy, run_with_crash):
    job = run_with_crash(
        HistoryUpdateJob, ["visit_updates"], Catalog(spark, messy).observations()
    )
    assert_same_table(
        job.read(),
        query_expected(messy, "SELECT * EXCLUDE (first_count) FROM corrected"),
    )
    invalid_sql = "SELECT * FROM visit_updates WHERE visitors IS NULL OR visitors < 0"
    assert_same_table(job.history.rejected(), query_expected(messy, invalid_sql))


@pytest.mark.parametrize(
    "job_type, table, static",
    [
        (WeekdayProfileJob, "air_visit_data", None),
        (LatestCountsJob, "air_visit_data", None),
        (ForecastErrorJob, "air_visit_data", Catalog.forecasts),
        (HistoryUpdateJob, "visit_updates", Catalog.observations),
    ],
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, messy, tmp_path, deliver, job_type, table, static
):
    def run_and_count_stored_rows(rows):
        inputs = [static(Catalog(spark, messy))] if static else []
        job_type(spark, f"{tmp_path}/job").start(
            deliver(table, rows), *inputs
        ).awaitTermination()
        return count_stored_rows(tmp_path / "job")

    late_row = ("air_once", day(70), 9, datetime(2024, 4, 1))[: len(SCHEMAS[table])]
    count_before = run_and_count_stored_rows(make_edge_case_tables()[table])
    assert 1 <= run_and_count_stored_rows([late_row]) - count_before <= 4


def test_outlier_screen_preserves_bounds_and_all_updates_across_restart(
    spark, tmp_path, deliver
):
    def run_job(history, reported):
        rows = [("a", day(offset), count) for offset, count in enumerate(history)]
        observations_df = spark.createDataFrame(rows, SCHEMAS["air_visit_data"])
        updates_df = deliver(
            "visit_updates", [("a", day(0), count, None) for count in reported]
        )
        job = OutlierScreenJob(spark, str(tmp_path / "job"))
        job.start(updates_df, observations_df).awaitTermination()
        return job

    run_job(history=[20, 20, 22, 25, 25], reported=[0, 6, 7, None])
    job = run_job(history=[900, 1000], reported=[7, 38, 39, -1])

    assert sorted(row.visitors for row in job.accepted().collect()) == [0, 7, 7, 38]
    quarantined_df = job.quarantined().orderBy("visitors").select("visitors", "verdict")
    assert quarantined_df.collect() == [
        (None, "invalid"),
        (-1, "invalid"),
        (6, "outlier"),
        (39, "outlier"),
    ]
    assert job.read().count() == 8


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path, deliver):
    job = LatestCountsJob(spark, str(tmp_path / "job"), interval="100 milliseconds")
    query = job.start(deliver("air_visit_data", [("a", day(5), 50)]))
    try:
        query.processAllAvailable()
        deliver("air_visit_data", [("a", day(1), 10)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().collect() == [("a", day(1), day(5), [10, 50])]
