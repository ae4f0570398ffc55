"""Helpers shared by the forecast jobs."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import DATE, MISSING, STORE_ID
from covercast.functions import alias_columns
from covercast.functions.numbers import finite_or_null
from covercast.functions.text import make_forecast_id
from covercast.sources.catalog import Catalog
from covercast.sources.forecasts import read_forecast, write_forecast
from covercast.sources.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)


def replace_infinite_features(features: DataFrame) -> DataFrame:
    """Replace infinite values with ``MISSING``, since no model accepts them."""
    double_cols = [name for name, data_type in features.dtypes if data_type == "double"]
    return features.withColumns(
        {name: F.coalesce(finite_or_null(name), F.lit(MISSING)) for name in double_cols}
    )


def materialize_training_table(features: DataFrame) -> DataFrame:
    """Materialize a feature table to avoid recomputing it on every training pass."""
    return materialize(replace_infinite_features(features), "features")


def request_id() -> Column:
    """Build the request ``id`` column from the store id and date."""
    return make_forecast_id(STORE_ID, DATE).alias("id")


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add table-wide aggregates to every row, materializing ``df`` so it is computed only once."""
    df = materialize(df, "predictions")
    global_values = df.agg(F.struct(*alias_columns(aggregates))).scalar()
    return df.withColumns({name: global_values[name] for name in aggregates})


def publish_forecast(
    forecast: DataFrame,
    catalog: Catalog,
    output_dir: str | None,
    metrics: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Write a forecast with its metrics and the malformed requests, then read it back."""
    folder = output_dir or create_scratch_folder(catalog.spark, "forecast")
    path = write_forecast(forecast, folder, catalog.malformed_requests(), metrics)
    kind = "forecast" if output_dir else "temporary forecast"
    logger.info("wrote a %s to %s with the metrics %s", kind, path, dict(metrics or {}))
    return read_forecast(catalog.spark, folder)
