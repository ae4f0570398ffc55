"""Forecast files: CSV with the header ``id,visitors``, where each id encodes a store and date."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from covercast.conventions import DATE, STORE_ID, VISITORS
from covercast.functions.numbers import finite_or_null, is_finite
from covercast.functions.text import extract_forecast_date, extract_store_id
from covercast.operators.unions import union_with_label
from covercast.session import run_concurrently
from covercast.sources.csv_files import read_csv, write_csv
from covercast.sources.reports import write_report
from covercast.sources.schemas import FORECAST, InputError
from covercast.sources.versions import VersionedFolder

# Spark ignores folders that start with an underscore, so rejected rows are never read as forecasts.
_REJECTED_PATH = "_set_aside/rows"
_REJECTED_SCHEMA = StructType([*FORECAST, StructField("reason", StringType())])


def decode_ids(df: DataFrame) -> DataFrame:
    """Add store and date columns parsed from ``id``. Both are null if the id is malformed."""
    # explode() blocks predicate pushdown, so filters on store or date don't parse the id again.
    with_date_df = df.withColumn(DATE, F.explode(F.array(extract_forecast_date("id"))))
    store_id = F.when(F.col(DATE).isNotNull(), extract_store_id("id"))
    return with_date_df.select(*df.columns, store_id.alias(STORE_ID), DATE)


def well_formed(df: DataFrame) -> DataFrame:
    """Return rows with a well-formed id, adding store and date columns."""
    return decode_ids(df).where(F.col(DATE).isNotNull())


def malformed(df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`well_formed`, as ``id, visitors, reason``."""
    malformed_df = decode_ids(df).where(F.col(DATE).isNull())
    return malformed_df.select(*df.columns, F.lit("malformed_id").alias("reason"))


def filter_valid_forecasts(df: DataFrame) -> DataFrame:
    """Return rows with a well-formed id and a finite value, adding store and date columns."""
    return well_formed(df.where(is_finite(VISITORS)))


def unusable(df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_forecasts`, with a ``reason`` column."""
    has_malformed_id = extract_forecast_date("id").isNull()
    has_missing_value = ~is_finite(VISITORS)
    reason = F.when(has_malformed_id, "malformed_id").when(
        has_missing_value, "missing_value"
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def write_forecast(
    forecast: DataFrame,
    folder: str,
    set_aside: DataFrame | None = None,
    metadata: Mapping[str, object] | None = None,
) -> str:
    """Write a forecast as a new version of ``folder`` and return the version's path.

    Each version fully supersedes the previous one for :func:`read_forecast`. Any rejected rows
    (``set_aside``) and ``metadata`` are stored with it.
    """
    with VersionedFolder(forecast.sparkSession, folder).new_version() as version:
        write_csv(forecast.select(FORECAST.names), version.path)
        if set_aside is not None:
            rejected_df = set_aside.select(_REJECTED_SCHEMA.names)
            write_report(
                rejected_df,
                f"{version.path}/{_REJECTED_PATH}",
                "rows left out of the forecast",
            )
        version.notes.update(metadata or {})
    return version.path


def read_forecast(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read the latest committed forecast in a folder, or an externally produced CSV.

    NaN and infinite values become null. If no id contains a line break, pass
    ``line_breaks=False`` to let Spark split large files across tasks.
    """
    df = read_csv(spark, _resolve_current_path(spark, path), FORECAST, line_breaks)
    return df.select(
        F.coalesce("id", F.lit("")).alias("id"),
        finite_or_null(VISITORS).alias(VISITORS),
    )


def read_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected rows of the latest committed forecast, with their rejection reasons."""
    return read_csv(
        spark,
        f"{_resolve_current_path(spark, folder)}/{_REJECTED_PATH}",
        _REJECTED_SCHEMA,
    )


def read_forecasts(
    spark: SparkSession, paths_by_run: Mapping[str, str], line_breaks: bool = True
) -> DataFrame:
    """Read and union several forecasts, labelled by run, with store and date parsed from the id."""
    readers = [
        partial(read_forecast, spark, path, line_breaks)
        for path in paths_by_run.values()
    ]
    runs_df = union_with_label(
        dict(zip(paths_by_run, run_concurrently(spark, readers))), "run"
    )
    return decode_ids(runs_df).select("run", "id", STORE_ID, DATE, VISITORS)


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    versions = VersionedFolder(spark, path)
    if latest := versions.latest():
        return latest.path
    if versions.names():
        raise InputError(f"no delivery to {path} was completed")
    return path
