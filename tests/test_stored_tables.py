"""Tests that stored tables stay consistent across failures and replays and write incrementally."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from covercast import Catalog
from covercast.operators.reservations import reservation_rollup
from covercast.plans.definitions import load_sql_definitions
from covercast.plans.registry import jobs
from covercast.plans.upkeep.bookings import BookingImports, apply_booking_loads
from covercast.plans.upkeep.features import StoredFeatures
from covercast.plans.upkeep.forecasts import PublishedForecasts
from covercast.plans.upkeep.history import VisitHistory, visit_history_upsert
from covercast.plans.upkeep.profiles import StoredProfile
from covercast.sources.schemas import SCHEMAS
from covercast.sources.tables import MAX_SEGMENTS, LoadId, StoredTable
from tests.comparison import assert_same_table, count_stored_rows, run_sql
from tests.sample_data import EXPORT_LINES, day


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, amount bigint")


@pytest.fixture
def table(spark, rows, tmp_path):
    """Return a table that sums amounts by key, with keys 1, 2 and 11 in separate partitions."""
    aggs = {"amount": F.sum("amount")}
    stored_table = StoredTable(
        spark, str(tmp_path), "key int, amount bigint", ["key"], aggs, "key"
    )
    stored_table.add(rows((1, 1), (2, 1), (11, 1)))
    return stored_table


def make_reports(spark, *entries):
    """Build one store's visit updates from (day offset, visitors, day of month received) tuples."""
    rows = [
        ("a", day(offset), count, datetime(2024, 1, dom))
        for offset, count, dom in entries
    ]
    return spark.createDataFrame(rows, SCHEMAS["visit_updates"])


def test_add_writes_only_changed_rows_and_preserves_earlier_snapshots(
    table, rows, tmp_path
):
    snapshot_df = table.read()
    table.add(rows((1, 5), (3, 5)))

    assert dict(table.read().collect()) == {1: 6, 2: 1, 3: 5, 11: 1}
    assert dict(snapshot_df.collect()) == {1: 1, 2: 1, 11: 1}
    assert count_stored_rows(tmp_path) == 3 + 2


def test_lookup_prunes_partitions(table, rows):
    result_df = table.read(among=rows((2, 0), (5, 0)).select("key"))
    assert result_df.collect() == [(2, 1)]
    assert all("/part=2/" in file for file in result_df.inputFiles())


def test_compacts_small_segments_without_rewriting_base_segment(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key int, amount bigint", ["key"])
    table.add(spark.range(50_000).selectExpr("id AS key", "id AS amount"))
    for amount in range(MAX_SEGMENTS + 1):
        table.add(rows((1, amount), (100 + amount, None)))

    assert count_stored_rows(tmp_path) < 50_000 + 40
    assert len(table.superseded_folders()) == MAX_SEGMENTS - 1
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    changed = dict(table.read().where("NOT key <=> amount").collect())
    assert changed == {1: MAX_SEGMENTS} | dict.fromkeys(range(100, 101 + MAX_SEGMENTS))


@pytest.mark.parametrize("segments, failing", [(8, 1), (2, 1), (2, 2)])
def test_failed_write_leaves_table_unchanged_and_retry_is_idempotent(
    table, rows, stop_at, monkeypatch, segments, failing
):
    table.add(rows((1, 0), (2, 0), (3, 0), (11, 0)))
    monkeypatch.setattr("covercast.sources.tables.MAX_SEGMENTS", segments)
    with stop_at(failing), pytest.raises(OSError, match="stopped"):
        table.add(rows((1, 5), (11, 5)), LoadId("monday"))
    assert dict(table.read().collect()) == {1: 1, 2: 1, 3: 0, 11: 1}

    for _ in range(2):
        table.add(rows((1, 5), (11, 5)), LoadId("monday"))
    assert dict(table.read().collect()) == {1: 6, 2: 1, 3: 0, 11: 6}


def test_loads_are_applied_only_in_increasing_sequence_order(table, rows):
    for sequence_number in (0, 1, 1, 0, 2):
        table.add(rows((20 + sequence_number, 1)), LoadId("feed", sequence_number))
    assert sorted(row.key for row in table.read().collect()) == [1, 2, 11, 20, 21, 22]


@pytest.mark.parametrize(
    "name",
    [
        "booking_csv_ingest",
        "feature_table_refresh",
        "forecast_file_export",
        "forecast_table_upsert",
        "visit_history_upsert",
        "weekday_profile_refresh",
    ],
)
def test_job_is_idempotent(spark, messy, tmp_path, name):
    job = jobs()[name]
    job(spark, messy, str(tmp_path))
    assert_same_table(
        job(spark, messy, str(tmp_path)), run_sql(messy, load_sql_definitions()[name])
    )


def test_stale_update_does_not_overwrite_newer_record(spark, tmp_path):
    history = VisitHistory(spark, str(tmp_path))
    history.start(spark.createDataFrame([("a", day(0), 9)], SCHEMAS["air_visit_data"]))
    history.apply(make_reports(spark, (0, 4, 5), (0, None, 6)))
    history.apply(make_reports(spark, (0, 70, 2), (0, 3, 5), (0, -1, 7)))

    assert history.read().collect() == [
        ("a", day(0), 4, datetime(2024, 1, 5), "updated")
    ]
    assert {row.visitors for row in history.rejected().collect()} == {None, -1}


def test_quarantine_is_consistent_after_failure_and_rerun(
    spark, messy, tmp_path, stop_at
):
    with stop_at(3), pytest.raises(OSError, match="stopped"):
        visit_history_upsert(spark, messy, str(tmp_path))
    invalid_updates = run_sql(
        messy, "FROM visit_updates WHERE visitors IS NULL OR visitors < 0"
    )
    for _ in range(2):
        visit_history_upsert(spark, messy, str(tmp_path))
        assert_same_table(
            VisitHistory(spark, str(tmp_path)).rejected(), invalid_updates
        )


def test_profile_refresh_does_not_restore_superseded_counts(spark, tmp_path):
    visits = [("a", day(0), 500), ("a", day(7), 10), ("a", day(1), 3)]
    profile = StoredProfile(spark, str(tmp_path))
    profile.start(spark.createDataFrame(visits, SCHEMAS["air_visit_data"]))
    profile.refresh(make_reports(spark, (0, 5, 1)))
    profile.refresh(make_reports(spark, (7, 11, 2)))
    assert sorted(profile.read().collect()) == [
        ("a", 0, 5, 8, 8, 11, 2, True),
        ("a", 1, 3, 3, 3, 3, 1, False),
    ]


def test_revised_run_is_published_under_same_label(spark, tmp_path):
    published = PublishedForecasts(spark, str(tmp_path))
    for run, values in [("a", [1.0, 1.0]), ("b", [2.0, 2.0]), ("b", [2.0, 3.0, 4.0])]:
        rows = [("s", day(offset), value) for offset, value in enumerate(values)]
        published.publish(
            run, spark.createDataFrame(rows, SCHEMAS["air_visit_data"].names)
        )
    assert sorted(published.read().collect()) == [
        ("s", day(0), 2.0, "b", 1.0),
        ("s", day(1), 3.0, "b", 2.0),
        ("s", day(2), 4.0, "b", None),
    ]


def test_incremental_feature_refresh_matches_full_recompute(spark, supplied, tmp_path):
    def get_row_counts():
        return [
            count_stored_rows(tmp_path / name)
            for name in ("features", "quarantine", "rejected")
        ]

    catalog = Catalog(spark, supplied)
    features = StoredFeatures(catalog, str(tmp_path))
    features.start()
    for parity in (1, 0, 0):
        counts_before = get_row_counts()
        features.refresh(
            catalog["visit_updates"].where(f"pmod(hash(received_at), 2) = {parity}"),
            catalog["reserve_csv_lines"].where(f"line_no % 2 = {parity}"),
        )
    assert get_row_counts() == counts_before
    expected = run_sql(supplied, load_sql_definitions()["feature_table_refresh"])
    assert_same_table(features.read(), expected)


def test_ingesting_partial_then_full_file_creates_no_duplicates(spark, messy, tmp_path):
    lines_df = Catalog(spark, messy)["reserve_csv_lines"].where("file_name = 'a.csv'")
    imports = BookingImports(spark, str(tmp_path))
    imports.ingest(lines_df.where("line_no BETWEEN 4 AND 12"))
    imports.ingest(lines_df)

    quarantined_df = (
        imports.quarantine.read().orderBy("line_no").select("line_text", "status")
    )
    assert quarantined_df.collect() == [
        line for line in EXPORT_LINES if line[1] != "ok"
    ]
    assert imports.read().count() == len(EXPORT_LINES)


def test_booking_loads_resume_after_failure(spark, messy, tmp_path, stop_at):
    bookings_df = Catalog(spark, messy)["hpg_reserve"]
    loads = dict(zip("abc", bookings_df.randomSplit([1.0, 1.0, 1.0], seed=1)))
    with stop_at(2), pytest.raises(OSError, match="stopped"):
        apply_booking_loads(spark, str(tmp_path), loads)

    totals_df = apply_booking_loads(spark, str(tmp_path), loads)
    assert_same_table(
        totals_df, reservation_rollup(bookings_df, ["hpg_store_id"]).toArrow()
    )
