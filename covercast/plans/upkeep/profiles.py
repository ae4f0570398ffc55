"""Exact weekday statistics, maintained incrementally without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, VISITORS
from covercast.functions import alias_columns
from covercast.operators.histograms import (
    HISTOGRAM,
    histogram_statistics,
    merge_histograms,
    histogram_delta,
)
from covercast.operators.profiles import DOW
from covercast.plans.upkeep.history import VisitHistory
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import create_scratch_folder
from covercast.sources.tables import NUM_BUCKETS, LoadId, open_store_bucketed_table
from covercast.sources.versions import VersionedFolder

_KEYS = [STORE_ID, DOW]


class WeekdayHistograms:
    """Histograms of visitor counts per store and weekday, bucketed by store."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        histogram_ddl = f"{HISTOGRAM} array<struct<value: bigint, rows: bigint>>"
        schema_ddl = f"{STORE_ID} string, {DOW} int, {histogram_ddl}, refreshed boolean"
        self._table = open_store_bucketed_table(
            spark, folder, schema_ddl, buckets, _KEYS
        )

    def start(self, observations: DataFrame) -> None:
        """Initialize the histogram table from ``observations`` if it does not exist."""
        if not self._table.exists():
            histograms = merge_histograms(
                _as_histograms(as_insert_changes(observations)), _KEYS
            )
            self._table.add(histograms.withColumn("refreshed", F.lit(False)))

    def apply(self, changes: DataFrame, load_id: LoadId) -> None:
        """Apply change records with ``before`` and ``after`` counts, exactly once per load.

        Only the histograms of the affected stores and weekdays are read and written.
        """
        if not self._table.holds(load_id):
            deltas = _as_histograms(changes)
            existing = self._table.read(among=deltas.select(_KEYS)).drop("refreshed")
            merged = merge_histograms(existing.union(deltas), _KEYS)
            self._table.add(merged.withColumn("refreshed", F.lit(True)), load_id)

    def statistics(self) -> DataFrame:
        """Return statistics per store and weekday, flagged ``refreshed`` if a change was applied."""
        stat_cols = alias_columns(histogram_statistics(VISITORS))
        return self._table.read().select(*_KEYS, *stat_cols, "refreshed")


def as_insert_changes(observations: DataFrame) -> DataFrame:
    """Convert observations to insert records, with a null ``before`` and the count as ``after``."""
    typed_null = F.lit(None).cast("bigint")
    return observations.withColumns({"before": typed_null, "after": F.col(VISITORS)})


def _as_histograms(changes: DataFrame) -> DataFrame:
    delta = histogram_delta(F.col("before"), F.col("after"))
    return changes.select(STORE_ID, F.weekday(DATE).alias(DOW), delta.alias(HISTOGRAM))


class StoredProfile:
    """Visitor statistics per store and weekday, kept in sync with the corrected visit history."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self._spark = spark
        self._history = VisitHistory(spark, folder)
        self._histograms = WeekdayHistograms(spark, f"{folder}/profile", buckets)
        self._changes = VersionedFolder(spark, f"{folder}/changes")

    def start(self, observations: DataFrame) -> None:
        """Initialize the uncorrected history and its histograms if they do not exist."""
        self._history.start(observations)
        self._histograms.start(self._history.read())

    def refresh(self, updates: DataFrame) -> None:
        """Apply updates to the history and histograms, retracting each replaced count.

        Only the affected store-days are read. A count must be retracted exactly once, so changes go
        to a write-ahead log before either table is updated. After an interruption, the next refresh
        replays the pending changes first.
        """
        self._complete_changes()

        def write_change_log() -> None:
            with self._changes.new_version() as version:
                self._history.changes_by(updates).write.parquet(version.path)

        run_concurrently(
            self._spark, [write_change_log, lambda: self._history.quarantine(updates)]
        )
        self._complete_changes()

    def read(self) -> DataFrame:
        """Return the current statistics."""
        return self._histograms.statistics()

    def _complete_changes(self) -> None:
        if version := self._changes.latest():
            changes = self._spark.read.parquet(version.path)
            load_id = LoadId("changes", version.number)
            steps = [
                lambda: self._history.merge(changes, load_id),
                lambda: self._histograms.apply(changes, load_id),
            ]
            run_concurrently(self._spark, steps)


def weekday_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Initialize the weekday statistics and refresh those affected by corrections.

    Later runs on the same folder apply their corrections on top of earlier ones.
    """
    catalog = Catalog(spark, data_dir)
    profile = StoredProfile(
        spark, output_dir or create_scratch_folder(spark, "weekday-profile"), buckets
    )
    profile.start(catalog.observations())
    profile.refresh(catalog["visit_updates"])
    return profile.read()
