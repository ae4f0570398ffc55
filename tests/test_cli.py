"""Tests for running jobs from the command line."""

import pytest

from covercast.cli import main
from covercast.plans.registry import jobs
from covercast.sources.forecasts import read_forecast
from tests.comparison import query_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_writes_output_to_result_dir(spark, messy, tmp_path, caplog):
    job_args = ["--run", "a", "--stores", "['air_g', 'air_G', 'air_g']"]
    main(["store_series", messy, *job_args, "--result-dir", f"{tmp_path}/out"])
    expected_sql = """
        SELECT air_store_id, visit_date, visitors, day_kind
        FROM (
            SELECT DISTINCT run, unnest(['air_g', 'air_G']) AS air_store_id, visit_date
            FROM forecasts WHERE run = 'a'
        )
        LEFT JOIN forecasts USING (run, air_store_id, visit_date) JOIN day_kinds USING (visit_date)
    """
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == sorted(
        query_rows(messy, expected_sql)
    )
    assert "no forecast for the stores ['air_G']" in caplog.text


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["raw_correlation_report", str(tmp_path)])
    assert exc_info.value.code == 1
    assert (
        "neither air_visit_data.parquet nor air_visit_data.csv"
        in capsys.readouterr().err
    )
