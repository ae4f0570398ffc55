"""Daily summary statistics and extremes of forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.operators import calendars, cross_section
from covercast.session import run_concurrently
from covercast.sources.catalog import RUNS, Catalog, load_catalog, run_table
from covercast.sources.forecasts import unusable
from covercast.sources.reports import publish_report
from covercast.sources.scratch import create_scratch_folder


def forecast_diagnostics(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    runs: Sequence[str] = RUNS,
) -> DataFrame:
    """Return cross-store statistics, the top and bottom stores, and the day type per run and date.

    Rows with malformed ids or missing values are excluded and reported in ``report_dir``.
    """
    catalog = load_catalog(spark, data_dir, [*map(run_table, runs), "date_info"])
    folder = report_dir or create_scratch_folder(spark, "report")

    def compute_daily_stats() -> DataFrame:
        forecasts = catalog.forecasts(runs)
        stats = cross_section.cross_section_stats(
            forecasts, ["run", DATE], STORE_ID, VISITORS
        )
        renames = {"entities": "stores", "top": "top_store", "bottom": "bottom_store"}
        return calendars.with_day_kind(
            stats.withColumnsRenamed(renames), catalog["date_info"], DATE
        )

    def report_invalid_rows() -> None:
        publish_report(
            unusable(catalog.forecast_rows(runs)), folder, "unusable forecasts"
        )

    stats, _ = run_concurrently(spark, [compute_daily_stats, report_invalid_rows])
    return stats


def compare_forecast_runs(
    spark: SparkSession, data_dir: str, runs: tuple[str, str] = RUNS
) -> DataFrame:
    """Return daily statistics for two runs and their mean absolute difference on shared stores."""
    first_run, second_run = runs
    pivoted = pivot_runs(Catalog(spark, data_dir).forecasts(runs), runs)
    stats_by_run = {run: cross_section.summary_stats(run) for run in runs}
    abs_diff = F.abs(F.col(first_run) - F.col(second_run))
    return pivoted.groupBy(DATE).agg(
        *[F.count(run).alias(f"stores_{run}") for run in runs],
        *[
            stats_by_run[run][statistic].alias(f"{statistic}_{run}")
            for statistic in ("mean", "stddev", "range")
            for run in runs
        ],
        F.count(abs_diff).alias("shared_stores"),
        F.avg(abs_diff).alias("mean_abs_difference"),
    )


def pivot_runs(forecasts: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Pivot forecasts to one row per store and date, with a column named after each run."""
    columns = {run: run for run in runs}
    return cross_section.pivot_by_entity(
        forecasts, STORE_DATE_KEY, "run", VISITORS, columns
    )


def daily_leaders(
    spark: SparkSession, data_dir: str, runs: Sequence[str] = RUNS
) -> DataFrame:
    """Return each run's daily top stores and the number of days each has the highest forecast."""
    forecasts = Catalog(spark, data_dir).forecasts(runs)
    return cross_section.get_daily_leaders(forecasts, "run", DATE, STORE_ID, VISITORS)


def daily_column_maxima(
    spark: SparkSession, data_dir: str, run: str = "a"
) -> DataFrame:
    """Return the maximum id, store id and forecast per day, each computed independently.

    The maximum store id does not identify the busiest store; see :func:`forecast_diagnostics`.
    """
    by_date = Catalog(spark, data_dir).forecasts([run]).groupBy(DATE)
    return by_date.agg(
        F.max("id").alias("max_id"),
        F.max(STORE_ID).alias("max_store_id"),
        F.max(VISITORS).alias("max_visitors"),
    )


def special_days(spark: SparkSession, data_dir: str, run: str = "b") -> DataFrame:
    """Return the holidays and weekend days within a run's date range."""
    catalog = Catalog(spark, data_dir)
    return calendars.get_non_workdays(
        catalog.forecasts([run]), catalog["date_info"], DATE
    )
