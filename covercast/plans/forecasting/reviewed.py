"""End-to-end pipeline from the raw tables to two published forecasts and their diagnostics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_DATE_KEY, VISITORS
from covercast.models.boosting import BoostedTrees
from covercast.plans.forecasting.boosted import COUNT_TREES, boosted_forecast
from covercast.plans.forecasting.boosted_log import LOG_TREES, boosted_log_forecast
from covercast.plans.review.days import forecast_diagnostics
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog, InputFolder
from covercast.sources.scratch import create_scratch_folder


def forecast_and_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_trees: BoostedTrees = LOG_TREES,
    count_trees: BoostedTrees = COUNT_TREES,
) -> DataFrame:
    """Publish both boosted forecasts and join them to their diagnostics on run and date.

    The log model is run ``a`` and the main model run ``b``, each in a sub-folder of that name. The
    diagnostics read the latest output there, so they evaluate exactly what was published.
    """
    folder = output_dir or create_scratch_folder(spark, "reviewed")
    run_dirs = {"a": f"{folder}/a", "b": f"{folder}/b"}
    forecast_jobs = [
        partial(boosted_log_forecast, spark, data_dir, run_dirs["a"], log_trees),
        partial(boosted_forecast, spark, data_dir, run_dirs["b"], count_trees),
    ]
    run_concurrently(spark, forecast_jobs)
    review_inputs = InputFolder(data_dir, forecasts=run_dirs)
    diagnostics = F.broadcast(
        forecast_diagnostics(spark, review_inputs, f"{folder}/unusable")
    )
    forecasts = (
        Catalog(spark, review_inputs).forecasts().join(diagnostics, ["run", DATE])
    )
    return forecasts.select("run", *STORE_DATE_KEY, VISITORS, *diagnostics.columns[2:])
