"""Forecast publishing: file exports and a table of the latest value per store and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_DATE_KEY, VISITORS
from covercast.sources.catalog import RUNS, Catalog
from covercast.sources.forecasts import (
    read_forecast,
    unusable,
    filter_valid_forecasts,
    write_forecast,
)
from covercast.sources.scratch import cached, create_scratch_folder
from covercast.sources.tables import StoredTable


def forecast_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run: str = "a"
) -> DataFrame:
    """Export a run's valid forecasts as CSV, replacing any previous export, and read them back.

    Rejected rows are counted in the log and written alongside the export with the reason.
    """
    forecasts = Catalog(spark, data_dir).forecast_rows([run])
    folder = output_dir or create_scratch_folder(spark, "export")
    write_forecast(
        filter_valid_forecasts(forecasts), folder, set_aside=unusable(forecasts)
    )
    return read_forecast(spark, folder)


class PublishedForecasts:
    """The latest valid forecast per store and date, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        schema_ddl = (
            "air_store_id string, visit_date date, visitors double, run string, "
            "replaced_visitors double"
        )
        self._table = StoredTable(
            spark, folder, schema_ddl, keys=STORE_DATE_KEY, partition_by=DATE
        )

    def publish(self, run: str, forecasts: DataFrame) -> None:
        """Upsert a run's forecasts into the table.

        Rows that already have the same run and value are skipped, so republishing a run is
        idempotent, while a revised run under the same label still takes effect.
        """
        with cached(
            forecasts.select(*STORE_DATE_KEY, F.col(VISITORS).alias("new"))
        ) as incoming:
            joined = incoming.join(
                self._table.read(among=incoming.select(STORE_DATE_KEY)),
                STORE_DATE_KEY,
                "left",
            )
            is_unchanged = F.col("run").eqNullSafe(run) & F.col(VISITORS).eqNullSafe(
                F.col("new")
            )
            changed = joined.where(~is_unchanged).withColumn(
                "replaced_visitors", F.col(VISITORS)
            )
            self._table.add(
                changed.withColumns({VISITORS: F.col("new"), "run": F.lit(run)})
            )

    def read(self) -> DataFrame:
        """Return each current forecast with its ``run`` and the value it replaced."""
        return self._table.read()


def forecast_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] = RUNS,
) -> DataFrame:
    """Upsert runs in order into a table of the latest forecast per store and date."""
    catalog = Catalog(spark, data_dir)
    published = PublishedForecasts(
        spark, output_dir or create_scratch_folder(spark, "published")
    )
    for run in runs:
        published.publish(run, catalog.forecasts([run]))
    return published.read()
