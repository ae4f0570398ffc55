"""Store time series as samples for sequence models. A time step is one row, ignoring date gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import (
    DATE,
    MISSING,
    STORE_ID,
    STORE_DATE_KEY,
    TIME_SORT_KEYS,
    VISITORS,
)
from covercast.functions.dates import calendar_features
from covercast.functions.numbers import log_target
from covercast.operators import framing
from covercast.operators.ordering import POSITION, add_row_index
from covercast.operators.reservations import reservation_rollup
from covercast.sources.catalog import Catalog
from covercast.sources.visits import has_valid_count

# After deduplication a store has one row per day, regardless of its raw row count.
STORE_SERIES = framing.SeriesSpec(by=[STORE_ID], order_by=[DATE])

_PREVIOUS = "previous_visitors"


def lag_lead_columns(
    spark: SparkSession, data_dir: str, n_lags: int = 3, n_leads: int = 2
) -> DataFrame:
    """Return each visitor count with per-store ``lag_<k>`` and ``lead_<k>`` columns."""
    lags = {
        f"lag_{offset}": (F.col(VISITORS), -offset) for offset in range(n_lags, 0, -1)
    }
    leads = {
        f"lead_{offset}": (F.col(VISITORS), offset) for offset in range(1, n_leads + 1)
    }
    history = Catalog(spark, data_dir).observations()
    shifted = framing.shift_columns(history, STORE_SERIES, lags | leads)
    return shifted.select(*STORE_DATE_KEY, *lags, VISITORS, *leads)


def supervised_frame(
    spark: SparkSession, data_dir: str, n_in: int = 1, n_out: int = 2
) -> DataFrame:
    """Build complete weekday and visitor samples with ``n_in`` input and ``n_out`` output steps.

    An invalid count stays in the series as a null, so that no sample spans that day.
    """
    visits = Catalog(spark, data_dir)["air_visit_data"].distinct()
    variables = {
        "dow": F.weekday(DATE),
        VISITORS: F.when(has_valid_count(), F.col(VISITORS)),
    }
    df = visits.withColumns(variables)
    return framing.supervised_frame(df, STORE_SERIES, list(variables), n_in, n_out)


def lookback_windows(
    spark: SparkSession, data_dir: str, look_back: int = 7
) -> DataFrame:
    """Pair each visitor count with its store's previous ``look_back`` counts, oldest first."""
    history = Catalog(spark, data_dir).observations()
    samples = framing.lookback_windows(
        history, STORE_SERIES, F.col(VISITORS), _PREVIOUS, look_back
    )
    return samples.select(*STORE_DATE_KEY, _PREVIOUS, VISITORS)


def next_step_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each log count target with features from only its store's previous observation."""
    catalog = Catalog(spark, data_dir)
    totals = reservation_rollup(catalog["air_reserve"], [STORE_ID])
    df = (
        catalog.observations()
        .join(totals, STORE_DATE_KEY, "left")
        .fillna(MISSING, ["reserved"])
    )
    df = df.withColumns({"date": F.col(DATE), "target": log_target(VISITORS)})
    return framing.add_previous_step(
        df, STORE_SERIES, ["date", "reserved", "target"]
    ).select(
        *STORE_DATE_KEY,
        "prev_date",
        *[
            column.alias(f"prev_{name}")
            for name, column in calendar_features("prev_date").items()
        ],
        "prev_reserved",
        "prev_target",
        "target",
    )


def pooled_series_frame(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.8
) -> DataFrame:
    """Build lag-1 samples from all stores pooled into one series, ordered by date and store.

    The series is split first, so that no sample has its input in training and its target in test.
    """
    history = add_row_index(Catalog(spark, data_dir).observations(), TIME_SORT_KEYS)
    test_start = int(history.size * train_fraction)
    lagged = framing.shift_by_position(history.rows, {_PREVIOUS: (F.col(VISITORS), -1)})
    role = F.when(F.col(POSITION) < test_start, "train").otherwise("test")
    samples = lagged.where(~F.col(POSITION).isin(0, test_start))
    return samples.select(
        *STORE_DATE_KEY, POSITION, role.alias("role"), _PREVIOUS, VISITORS
    )


def sequence_tensors(
    spark: SparkSession, data_dir: str, timesteps: int = 4
) -> DataFrame:
    """Build sequence model tensors with the weekday, month and log count at each time step."""
    history = Catalog(spark, data_dir).observations()
    features = [F.weekday(DATE), F.month(DATE), log_target(VISITORS)]
    return framing.sequence_tensor(history, STORE_SERIES, features, timesteps).select(
        *STORE_DATE_KEY,
        "tensor",
        "flat",
        log_target(VISITORS).cast("float").alias("target"),
    )
