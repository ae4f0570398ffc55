"""Tests for input readers and write/read round trips."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covercast import Catalog, InputError, InputFolder, load_catalog
from covercast.plans.inputs.validation import describe_inputs, source_validation_report
from covercast.plans.upkeep.forecasts import forecast_file_export
from covercast.sources.booking_lines import parse_booking_lines
from covercast.sources.csv_files import infer_csv_schema, read_csv, write_csv
from covercast.sources.forecasts import (
    read_forecast,
    read_forecasts,
    read_rejected_rows,
    write_forecast,
)
from covercast.sources.schemas import FORECAST, FORECAST_INPUTS
from covercast.sources.scratch import materialize, get_shared_folder
from tests.sample_data import EXPORT_LINES, make_edge_case_tables


def as_loaded_from_csv(value):
    if value == "" or (isinstance(value, float) and math.isnan(value)):
        return None
    return value.replace(microsecond=0) if isinstance(value, datetime) else value


@pytest.mark.parametrize("name", FORECAST_INPUTS)
def test_csv_round_trip_preserves_values(spark, messy, tmp_path, name):
    write_csv(Catalog(spark, messy)[name].repartition(3), f"{tmp_path}/{name}.csv")
    actual = [
        tuple(row) for row in load_catalog(spark, tmp_path, [name])[name].collect()
    ]
    expected = [
        tuple(map(as_loaded_from_csv, row)) for row in make_edge_case_tables()[name]
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_external_csv_is_discovered_and_mapped_by_header(spark, tmp_path):
    file = tmp_path / "data" / "air" / "air_visit_data.csv"
    file.parent.mkdir(parents=True)
    text = "visitors,note,visit_date,air_store_id\r\n5,x,2024-01-02,air_a\r\n"
    file.write_bytes(text.encode("utf-8-sig"))
    assert Catalog(spark, tmp_path)["air_visit_data"].collect() == [
        ("air_a", date(2024, 1, 2), 5)
    ]


def test_large_csv_is_splittable_when_declared_single_line(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "100k")
    lines = [f"air_{i},2024-01-02,{i}" for i in range(20_000)]
    text = "\n".join(["air_store_id,visit_date,visitors", *lines])
    (tmp_path / "air_visit_data.csv").write_text(text)
    multiline_df, single_line_df = (
        Catalog(spark, InputFolder(tmp_path, single_line_tables))["air_visit_data"]
        for single_line_tables in ([], ["air_visit_data"])
    )
    assert (
        multiline_df.rdd.getNumPartitions() == 1 < single_line_df.rdd.getNumPartitions()
    )
    assert sorted(single_line_df.collect()) == sorted(multiline_df.collect())


def test_read_csv_accepts_python_and_java_non_finite_literals(spark, tmp_path):
    file = tmp_path / "forecast.csv"
    file.write_text("id,visitors\na,nan\nb,NaN\nc,inf\nd,-inf\ne,Infinity\n")
    values = [row.visitors for row in read_csv(spark, str(file), FORECAST).collect()]
    assert values == [None, None, math.inf, -math.inf, math.inf]


def test_schema_inference_respects_explicit_date_and_timestamp_columns(spark, tmp_path):
    file = tmp_path / "bookings.csv"
    file.write_text("day,made,size,share\n2024-03-10,2024-03-10 02:30:00,4,0.5\n")
    schema = infer_csv_schema(spark, str(file), dates=["day"], timestamps=["made"])
    rows = read_csv(spark, str(file), schema, line_breaks=False).collect()
    assert rows == [(date(2024, 3, 10), datetime(2024, 3, 10, 2, 30), 4, 0.5)]
    assert read_csv(spark, str(file)).select("size", "share").collect() == [(4, 0.5)]


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    file = tmp_path / "forecast.csv"
    file.write_text("id,visitors\nair_a_2024-01-01,many\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="forecast.csv"):
        read_csv(spark, str(file), FORECAST).collect()


def test_error_identifies_missing_table_or_csv_column(spark, tmp_path):
    with pytest.raises(InputError, match="date_info.csv"):
        load_catalog(spark, tmp_path, ["date_info"])
    (tmp_path / "date_info.csv").write_text("calendar_date,day_of_week\n")
    with pytest.raises(InputError, match="holiday_flg"):
        load_catalog(spark, tmp_path, ["date_info"])


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"id": ["a"]}, "lacks the columns"),
        ({"id": ["a"], "visitors": ["1"]}, "must be double"),
    ],
)
def test_error_describes_parquet_schema_mismatch(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "sample_submission.parquet")
    with pytest.raises(InputError, match=complaint):
        Catalog(spark, tmp_path).requests()


def test_reads_partitioned_parquet_table(spark, planted, tmp_path):
    df = Catalog(spark, planted)["air_visit_data"].where("visit_date < '2023-12-28'")
    df.write.partitionBy("visit_date").parquet(f"{tmp_path}/air_visit_data.parquet")
    assert sorted(Catalog(spark, tmp_path)["air_visit_data"].collect()) == sorted(
        df.collect()
    )


def test_reads_parquet_with_narrower_types_and_reordered_columns(spark, tmp_path):
    columns = {"visitors": pa.array([3], pa.int32()), "other": [1], "id": ["a"]}
    pq.write_table(pa.table(columns), tmp_path / "sample_submission.parquet")
    catalog = load_catalog(spark, tmp_path, ["sample_submission"])
    assert catalog["sample_submission"].collect() == [("a", 3.0)]


def test_describe_inputs_registers_sql_views(spark, folder_with):
    folder = folder_with(sample_submission=[("a", 1.0), ("b", 1.0), ("c", None)])
    column_stats = describe_inputs(spark, folder).collect()
    assert ("sample_submission", "visitors", "double", 3, 1, 1) in column_stats
    assert spark.sql("SELECT count(*) FROM sample_submission").first()[0] == 3


def test_validation_fails_on_duplicate_store_mapping_key(spark, folder_with):
    folder = folder_with(store_id_relation=[("air_a", "hpg_1"), ("air_b", "hpg_1")])
    with pytest.raises(
        InputError, match="store_id_relation.hpg_store_id .* 'hpg_1' 2 times"
    ):
        source_validation_report(spark, folder)


def test_parse_booking_lines_reports_first_error_per_line(spark, messy):
    lines_df = Catalog(spark, messy)["reserve_csv_lines"].where("file_name = 'b.csv'")
    parsed_df = parse_booking_lines(lines_df).orderBy("line_no")
    assert parsed_df.select("line_text", "status").collect() == EXPORT_LINES


def test_write_forecast_replaces_previous_version_only_on_success(spark, tmp_path):
    folder = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of any forecast")
    write_forecast(spark.createDataFrame([("a", 1.0), ("b", 2.0)], FORECAST), folder)
    new_df = spark.createDataFrame([("a", 1 / 3)], FORECAST)
    path = write_forecast(new_df, folder)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        write_forecast(
            new_df.withColumn("id", F.raise_error("stopped").cast("string")), folder
        )

    assert read_forecast(spark, folder).collect() == [("a", 1 / 3)]
    assert {file.read_text().split("\n")[0] for file in Path(path).glob("*.csv")} == {
        "id,visitors"
    }
    assert unrelated_file.exists()


def test_read_forecast_fails_without_completed_version(spark, tmp_path):
    write_csv(spark.createDataFrame([("a", 1.0)], FORECAST), f"{tmp_path}/v00000001")
    with pytest.raises(InputError, match="completed"):
        read_forecast(spark, str(tmp_path))


def test_export_writes_valid_rows_and_reports_rejected_rows(
    spark, folder_with, tmp_path, caplog
):
    rows = [("a_b_2024-01-01", -0.5), ("a_b_2024-01-02", math.inf), ("a_b", 1.0)]
    exported_df = forecast_file_export(
        spark, folder_with(forecast_run_a=rows), str(tmp_path)
    )
    reasons = dict(
        read_rejected_rows(spark, str(tmp_path)).select("id", "reason").collect()
    )

    assert exported_df.collect() == rows[:1]
    assert reasons == {"a_b_2024-01-02": "missing_value", "a_b": "malformed_id"}
    assert "left out of the forecast: 2" in caplog.text


def test_read_forecasts_loads_csv_files_and_versioned_folders_as_runs(spark, tmp_path):
    (tmp_path / "old.csv").write_text("id,visitors\na_b_2024-01-01,NaN\nodd,2.5\n")
    write_forecast(
        spark.createDataFrame([("a_b_2024-01-01", 4.0)], FORECAST), f"{tmp_path}/new"
    )
    runs_df = read_forecasts(
        spark, {"old": f"{tmp_path}/old.csv", "new": f"{tmp_path}/new"}
    )
    assert sorted(runs_df.collect()) == [
        ("new", "a_b_2024-01-01", "a_b", date(2024, 1, 1), 4.0),
        ("old", "a_b_2024-01-01", "a_b", date(2024, 1, 1), None),
        ("old", "odd", None, None, 2.5),
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=yarn_sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=yarn_sc, conf={}))


def test_shared_folder_falls_back_to_warehouse_dir_in_local_mode():
    local_sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/tables"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=local_sc, conf=conf))
        == "file:/tables"
    )
