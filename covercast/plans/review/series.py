"""Forecast time series by store and date, shaped for plotting."""

import logging
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.operators import cross_section
from covercast.operators.calendars import filter_date_range, with_day_kind
from covercast.operators.ordering import POSITION, add_row_index
from covercast.sources.catalog import RUNS, Catalog

logger = logging.getLogger(__name__)


def forecast_week_slice(
    spark: SparkSession,
    data_dir: str,
    run: str = "b",
    first_day: int = -7,
    last_day: int = -1,
) -> DataFrame:
    """Return one week of forecasts for all stores, with the day type to show the weekend effect.

    ``first_day`` and ``last_day`` are inclusive day offsets from the last date of the run.
    """
    catalog = Catalog(spark, data_dir)
    forecasts = catalog.forecasts([run]).select(*STORE_DATE_KEY, VISITORS)
    max_date = forecasts.agg(F.max(DATE)).scalar()
    week = filter_date_range(
        forecasts, DATE, F.date_add(max_date, first_day), F.date_add(max_date, last_day)
    )
    return with_day_kind(week, catalog["date_info"], DATE)


def extreme_store_series(
    spark: SparkSession,
    data_dir: str,
    run: str = "b",
    top_day: int = 15,
    bottom_day: int = 4,
) -> DataFrame:
    """Return the full series of the top store on ``top_day`` and bottom store on ``bottom_day``.

    Both are day offsets from the first date of the run. A day without forecasts selects no store.
    """
    catalog = Catalog(spark, data_dir)
    forecasts = catalog.forecasts([run])
    with_offset = forecasts.withColumn(
        "day", F.datediff(DATE, forecasts.agg(F.min(DATE)).scalar())
    )
    day, value = F.col("day"), F.col(VISITORS)
    extremes = with_offset.where(day.isin(top_day, bottom_day)).agg(
        cross_section.top_entity(STORE_ID, F.when(day == top_day, value)).alias("top"),
        cross_section.bottom_entity(STORE_ID, F.when(day == bottom_day, value)).alias(
            "bottom"
        ),
    )
    selected_stores = F.broadcast(extremes.unpivot([], None, "pick", STORE_ID))
    series = forecasts.join(selected_stores, STORE_ID).select(
        "pick", *STORE_DATE_KEY, VISITORS
    )
    return with_day_kind(series, catalog["date_info"], DATE)


def store_series(
    spark: SparkSession,
    data_dir: str,
    stores: Sequence[str] | None = None,
    run: str = "b",
) -> DataFrame:
    """Return the given stores' series over all dates of a run, with day types and nulls for gaps.

    Ids must match exactly; those missing from the run are logged. If ``stores`` is None, the first,
    middle and last stores by id are used as a spot check.
    """
    catalog = Catalog(spark, data_dir)
    forecasts = catalog.forecasts([run]).select(*STORE_DATE_KEY, VISITORS)
    store_ids = sorted(
        set(_select_first_middle_last_stores(forecasts) if stores is None else stores)
    )
    selected = forecasts.where(F.col(STORE_ID).isin(store_ids))
    if stores:
        found_ids = {
            store_id for (store_id,) in selected.select(STORE_ID).distinct().collect()
        }
        if missing_ids := sorted(set(store_ids) - found_ids):
            logger.warning("run %s has no forecast for the stores %s", run, missing_ids)
    exploded_ids = F.explode(F.lit(store_ids).cast("array<string>")).alias(STORE_ID)
    grid = forecasts.select(DATE).distinct().select(exploded_ids, DATE)
    return with_day_kind(
        grid.join(selected, STORE_DATE_KEY, "left"), catalog["date_info"], DATE
    )


def _select_first_middle_last_stores(forecasts: DataFrame) -> list[str]:
    stores = add_row_index(forecasts.select(STORE_ID).distinct(), [STORE_ID]).rows
    count = stores.count()
    selected = stores.where(F.col(POSITION).isin(0, count // 2, count - 1))
    return [row[STORE_ID] for row in selected.collect()]


def leader_series(
    spark: SparkSession,
    data_dir: str,
    leading_in: str = "a",
    runs: Sequence[str] = RUNS,
) -> DataFrame:
    """Return every run's series, with day types, for the daily top stores of run ``leading_in``.

    Shows whether a store that stands out in one run also stands out in the others.
    """
    catalog = Catalog(spark, data_dir)
    top_store = cross_section.top_entity(STORE_ID, F.col(VISITORS)).alias(STORE_ID)
    leaders = F.broadcast(
        catalog.forecasts([leading_in]).groupBy(DATE).agg(top_store).drop(DATE)
    )
    series = catalog.forecasts(runs).join(leaders, STORE_ID, "semi")
    return with_day_kind(
        series.select("run", *STORE_DATE_KEY, VISITORS), catalog["date_info"], DATE
    )


def top_store_pivot(
    spark: SparkSession, data_dir: str, run: str = "b", stores: int = 5
) -> DataFrame:
    """Pivot the top stores by peak forecast to one row per date and one column per rank."""
    forecasts = Catalog(spark, data_dir).forecasts([run])
    top_stores = cross_section.get_top_entities_by_peak(
        forecasts, STORE_ID, VISITORS, stores
    )
    columns = dict(
        zip_longest([f"store_{rank + 1}" for rank in range(stores)], top_stores)
    )
    pivoted = cross_section.pivot_by_entity(
        forecasts, [DATE], STORE_ID, VISITORS, columns
    )
    return pivoted.withColumn("store_ids", F.lit(top_stores).cast("array<string>"))


def date_by_store_matrix(
    spark: SparkSession, data_dir: str, runs: Sequence[str] = RUNS
) -> DataFrame:
    """Return each run's dense date-by-store matrix, with nulls for missing forecasts."""
    forecasts = Catalog(spark, data_dir).forecasts(runs)
    return cross_section.dense_matrix(forecasts, "run", DATE, STORE_ID, VISITORS)
