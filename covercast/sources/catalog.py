"""Access the input tables in a folder by name, using their declared schemas."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from operator import getitem
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from covercast.conventions import STORE_ID, STORE_DATE_KEY
from covercast.operators.partitions import repartition_by_entity, num_partitions_by_rows
from covercast.operators.unions import union_with_label
from covercast.session import run_concurrently
from covercast.sources import forecasts, visits
from covercast.sources.csv_files import read_csv
from covercast.sources.filesystem import Location
from covercast.sources.schemas import (
    FORECAST_INPUTS,
    InputError,
    require_schema,
    get_schema,
)
from covercast.sources.scratch import materialize

# Table search paths in priority order, covering flat and per-source-system layouts.
_SUB_FOLDERS = ("", "air/", "hpg/", "data/", "data/air/", "data/hpg/")

# Default forecast runs to review. Each is stored as ``forecast_run_<run>``.
RUNS = ("a", "b")


class InputFolder(str):
    """An input folder path with read options. Any job accepts one as its input folder.

    ``single_line`` lists the CSV tables with no multiline values. Only their files can be split
    across tasks. ``forecasts`` maps runs stored outside the folder to their paths, each either a
    CSV file or the output folder of a forecast job.
    """

    def __new__(
        cls,
        path: str,
        single_line: Collection[str] = (),
        forecasts: Mapping[str, str] | None = None,
    ) -> "InputFolder":
        folder = super().__new__(cls, str(path).rstrip("/"))
        folder.single_line = frozenset(single_line)
        folder.forecasts = {
            run_table(run): run_path for run, run_path in (forecasts or {}).items()
        }
        return folder


def run_table(run: str) -> str:
    """Return the table name for a forecast run."""
    return f"forecast_run_{run}"


class Catalog:
    """Lazy scans of ``<name>.parquet`` or ``<name>.csv``, each a file or a folder of files.

    Tables are validated on first access. A missing table, missing column or type mismatch
    raises an :class:`InputError`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder if isinstance(folder, InputFolder) else InputFolder(folder)
        self._tables: dict[str, DataFrame] = {}
        self._history: DataFrame | None = None
        self._tasks: dict[str, int] = {}
        self._derived: dict[Callable, DataFrame] = {}
        self._building: dict[Callable, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def tables(self, names: Sequence[str]) -> list[DataFrame]:
        """Return the named tables, opening and validating them concurrently."""
        unopened = [name for name in names if name not in self._tables]
        run_concurrently(
            self.spark, [partial(getitem, self, name) for name in unopened]
        )
        return [self[name] for name in names]

    def replacing(self, **overrides: DataFrame) -> "Catalog":
        """Return a new catalog with the named tables overridden by the given DataFrames."""
        new_catalog = Catalog(self.spark, self.folder)
        new_catalog._tables = self._tables | overrides
        return new_catalog

    def once(self, build_fn: Callable[["Catalog"], DataFrame]) -> DataFrame:
        """Return the result of ``build_fn``, memoized per catalog and shared by concurrent jobs."""
        with self._building.setdefault(build_fn, Lock()):
            if build_fn not in self._derived:
                self._derived[build_fn] = build_fn(self)
        return self._derived[build_fn]

    def with_stored_history(self) -> "Catalog":
        """Return a catalog with materialized observations to avoid repeated deduplication."""
        if self._history is not None:
            return self
        new_catalog = self.replacing()
        new_catalog._history = materialize(self.observations_by_store(), "history")
        return new_catalog

    def create_views(self, names: Sequence[str] = FORECAST_INPUTS) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def valid_visits(self) -> DataFrame:
        """Return rows with a valid count, including duplicates. Sufficient for min and max."""
        return self["air_visit_data"].where(visits.has_valid_count())

    def observations(self) -> DataFrame:
        """Return the visit history, with one valid count per store and date."""
        if self._history is not None:
            return self._history
        return visits.observations(self["air_visit_data"])

    def observations_by_store(self) -> DataFrame:
        """Return the visit history, repartitioned by store into :meth:`tasks` partitions if large.

        Deduplication reuses that partitioning, which avoids a second shuffle.
        """
        if self._history is not None:
            return repartition_by_entity(self._history, STORE_ID, self.tasks())
        return visits.observations(
            repartition_by_entity(self["air_visit_data"], STORE_ID, self.tasks())
        )

    def tasks(self, name: str = "air_visit_data") -> int:
        """Return the partition count for a store-day table, or 0 if the session default is enough."""
        if name not in self._tasks:
            self._tasks[name] = num_partitions_by_rows(self[name])
        return self._tasks[name]

    def requests(self) -> DataFrame:
        """Return the forecast horizon: the id, store and date of every well-formed request."""
        return forecasts.well_formed(self["sample_submission"]).select(
            "id", *STORE_DATE_KEY
        )

    @property
    def requested_stores(self) -> DataFrame:
        """The distinct stores in the forecast horizon, materialized so ids are parsed only once."""
        return self.once(_requested_stores)

    def malformed_requests(self) -> DataFrame:
        """Return the requests rejected because their id cannot be parsed into a store and date."""
        return forecasts.malformed(self["sample_submission"])

    def forecast_rows(self, runs: Sequence[str] = RUNS) -> DataFrame:
        """Return the union of the given forecast runs, labelled by run."""
        tables = self.tables([run_table(run) for run in runs])
        return union_with_label(dict(zip(runs, tables)), "run")

    def forecasts(self, runs: Sequence[str] = RUNS) -> DataFrame:
        """Return the valid forecasts of the given runs, with store and date columns."""
        return forecasts.filter_valid_forecasts(self.forecast_rows(runs))

    def _open(self, name: str) -> DataFrame:
        line_breaks = name not in self.folder.single_line
        if name in self.folder.forecasts:
            return forecasts.read_forecast(
                self.spark, self.folder.forecasts[name], line_breaks
            )
        path = self._locate(name)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, get_schema(name), line_breaks)
        return _read_parquet(self.spark, path, get_schema(name))

    def _locate(self, name: str) -> str:
        for sub_folder in _SUB_FOLDERS:
            for extension in ("parquet", "csv"):
                path = f"{self.folder}/{sub_folder}{name}.{extension}"
                if Location(self.spark, path).exists():
                    return path
        raise InputError(f"{self.folder} holds neither {name}.parquet nor {name}.csv")


def load_catalog(
    spark: SparkSession, folder: str, names: Sequence[str] = FORECAST_INPUTS
) -> Catalog:
    """Open an input folder and validate the named tables up front to fail fast."""
    catalog = Catalog(spark, folder)
    catalog.tables(names)
    return catalog


def _requested_stores(catalog: Catalog) -> DataFrame:
    return materialize(catalog.requests().select(STORE_ID).distinct(), "stores")


def _read_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    df = spark.read.parquet(path)
    require_schema(path, df.schema, expected_schema)
    if df.schema == expected_schema:
        return df
    return (
        spark.read.schema(expected_schema).parquet(path).select(expected_schema.names)
    )
