"""Tests that incremental refreshes read only affected partitions and keep statistics exact."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from covercast import Catalog, InputError
from covercast.functions import alias_columns
from covercast.operators.histograms import (
    histogram_statistics,
    merge_histograms,
    histogram_delta,
)
from covercast.plans.definitions import load_sql_definitions
from covercast.plans.upkeep.features import StoredFeatures
from covercast.plans.upkeep.profiles import StoredProfile
from covercast.sources.schemas import SCHEMAS
from covercast.sources.scratch import create_small_df
from covercast.sources.tables import StoredTable
from tests.comparison import assert_same_table, explain_plan, count_stored_rows, run_sql
from tests.sample_data import day


@pytest.fixture
def opened(monkeypatch, tmp_path):
    """Track the input files of Parquet scans per stored table, accumulating until cleared."""
    files_by_table = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        for file in (Path(urlparse(uri).path) for uri in df.inputFiles()):
            if file.is_relative_to(tmp_path):
                files_by_table[file.relative_to(tmp_path).parts[0]].add(file)
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return files_by_table


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_df(spark, table_name, rows):
    return create_small_df(spark, rows, SCHEMAS[table_name].toDDL())


def expected_statistics(counts):
    mean = statistics.fmean(counts)
    median = statistics.median(counts)
    return min(counts), pytest.approx(mean), median, max(counts), len(counts)


def test_histogram_merge_supports_retractions_and_is_associative(spark):
    changes = [
        ("a", None, 5),
        ("a", None, 5),
        ("a", None, 1),
        ("a", None, 900),
        ("a", 900, 2),
    ]
    changes += [("b", None, 4), ("b", 4, 4), ("c", None, 7), ("c", 7, None)]
    df = create_small_df(spark, changes, "key string, old bigint, new bigint")
    df = df.withColumn("histogram", histogram_delta(F.col("old"), F.col("new")))
    direct_df = merge_histograms(df, ["key"])
    staged_df = merge_histograms(merge_histograms(df, ["key", "old"]), ["key"])

    assert sorted(direct_df.collect()) == sorted(staged_df.collect())
    assert sorted(
        direct_df.select("key", *alias_columns(histogram_statistics("x"))).collect()
    ) == [
        ("a", *expected_statistics([1, 2, 5, 5])),
        ("b", *expected_statistics([4])),
        ("c", None, None, None, None, 0),
    ]


@pytest.mark.parametrize("failing", [1, 3, 4])
def test_medians_stay_exact_after_corrections_and_failure(
    spark, tmp_path, stop_at, failing
):
    rng = random.Random(failing)
    visits = [(store, day(n), rng.randrange(9)) for store in "abc" for n in range(60)]

    def make_update():
        received_at = datetime(2024, 4, rng.randint(1, 3))
        return (
            rng.choice("abd"),
            day(rng.randrange(50, 70)),
            rng.randrange(30),
            received_at,
        )

    first_batch, failed_batch, last_batch = (
        [make_update() for _ in range(40)] for _ in range(3)
    )
    profile = StoredProfile(spark, str(tmp_path))
    profile.start(make_df(spark, "air_visit_data", visits))
    profile.refresh(make_df(spark, "visit_updates", first_batch))
    with stop_at(failing), pytest.raises(OSError, match="stopped"):
        profile.refresh(make_df(spark, "visit_updates", failed_batch))
    for batch in (last_batch, failed_batch + first_batch):
        profile.refresh(make_df(spark, "visit_updates", batch))

    updates = sorted(
        first_batch + failed_batch + last_batch, key=lambda row: (row[3], row[2])
    )
    latest = {row[:2]: row[2] for row in visits + updates}
    by_weekday = defaultdict(list)
    for (store, date), visitors in latest.items():
        by_weekday[store, date.weekday()].append(visitors)
    actual = {row[:2]: row[2:-1] for row in profile.read().collect()}
    assert actual == {
        key: expected_statistics(counts) for key, counts in by_weekday.items()
    }


def test_correction_reads_only_affected_month_and_histogram_bucket(
    spark, supplied, tmp_path, opened
):
    observations_df = Catalog(spark, supplied).observations()
    store, date, _ = observations_df.orderBy(F.desc("visitors"), "air_store_id").first()
    profile = StoredProfile(spark, str(tmp_path))
    profile.start(observations_df)
    opened.clear()
    profile.refresh(
        make_df(spark, "visit_updates", [(store, date, 3, datetime(2025, 5, 1))])
    )

    for table in ("history", "profile"):
        assert len({file.parent.name for file in opened[table]}) == 1
        assert (
            count_parquet_rows(opened[table]) < count_stored_rows(tmp_path / table) / 5
        )
    same_weekday_df = observations_df.where(F.weekday("visit_date") == date.weekday())
    counts = {
        row[1]: row[2] for row in same_weekday_df.collect() if row[0] == store
    } | {date: 3}
    assert profile.read().where("refreshed").collect() == [
        (store, date.weekday(), *expected_statistics(counts.values()), True)
    ]


@pytest.mark.parametrize("booked_as", ["air_store_id", "hpg_store_id"])
def test_refreshing_one_store_reads_only_its_buckets(
    spark, supplied, tmp_path, opened, booked_as
):
    catalog = Catalog(spark, supplied)
    StoredFeatures(catalog, str(tmp_path)).start()
    df = catalog.requests().join(catalog["store_id_relation"], "air_store_id")
    store, date, booked_id = (
        df.select("air_store_id", "visit_date", booked_as).orderBy("id").first()
    )
    updates_df = make_df(
        spark, "visit_updates", [(store, day(30), 77, datetime(2025, 5, 1))]
    )
    line = f"{booked_id},{date} 19:00:00,2025-04-01 10:00:00,6"
    lines_df = make_df(spark, "reserve_csv_lines", [("new.csv", 2, line)])

    large = [
        "air_visit_data",
        "air_reserve",
        "hpg_reserve",
        "sample_submission",
        "air_store_info",
    ]
    large += ["store_id_relation"]
    unreadable = {
        name: catalog[name].where(F.raise_error("read again").isNull())
        for name in large
    }
    features = StoredFeatures(catalog.replacing(**unreadable), str(tmp_path))
    features.start()
    features.refresh(updates_df, lines_df)

    hpg_tables = ["links_by_hpg"] if booked_id != store else []
    for table in ("features", "history", "booked", "links_by_air", *hpg_tables):
        assert len({file.parent.name for file in opened[table]}) == 1
        assert (
            count_parquet_rows(opened[table]) < count_stored_rows(tmp_path / table) / 4
        )
    changes = {
        "visit_updates": updates_df.toArrow(),
        "reserve_csv_lines": lines_df.toArrow(),
    }
    expected = run_sql(
        supplied, load_sql_definitions()["feature_table_refresh"], **changes
    )
    assert_same_table(features.read(), expected)


@pytest.fixture
def by_shop(spark, tmp_path):
    def open_table(buckets=4):
        layout = {"partition_by": "shop", "buckets": buckets}
        return StoredTable(
            spark, str(tmp_path), "shop string, n bigint", ["shop"], **layout
        )

    open_table().add(
        spark.range(1000).selectExpr("nullif(string(id), '0') AS shop", "id AS n")
    )
    return open_table


def test_lookup_pushes_down_small_key_sets_and_matches_null_keys(spark, by_shop):
    def look_up(*shops):
        return by_shop().read(
            among=create_small_df(spark, [(shop,) for shop in shops], "shop string")
        )

    assert "EqualTo(shop,7)" in explain_plan(look_up("7"), "formatted")
    assert set(look_up("7", None, "unknown").collect()) == {("7", 7), (None, 0)}
    assert look_up(*map(str, range(1, 300))).count() == 299


@pytest.mark.parametrize("threshold, shuffled", [("10m", False), ("-1", True)])
def test_small_changes_are_merged_without_shuffling_unchanged_rows(
    spark, by_shop, set_conf, threshold, shuffled
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_shop().add(
        create_small_df(
            spark, [(None, -1), ("5", -5), ("new", 0)], "shop string, n bigint"
        )
    )
    result_df = by_shop().read()

    assert ("LeftAnti" not in explain_plan(result_df)) == shuffled
    expected = {str(n): n for n in range(1, 1000)} | {None: -1, "5": -5, "new": 0}
    assert Counter(map(tuple, result_df.collect())) == Counter(expected.items())


def test_read_rejects_mismatched_bucket_count(by_shop):
    with pytest.raises(InputError, match="has 4 buckets, not 5"):
        by_shop(5).read()
