"""Incremental refresh of the feature table from visit corrections and booking exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY
from covercast.operators.calendars import attach_holidays
from covercast.operators.partitions import repartition_by_entity, num_partitions_by_size
from covercast.plans.features.sides import union_history_and_horizon, is_history
from covercast.plans.features.store_days import (
    FEATURE_SCHEMA_DDL,
    INPUTS,
    STORE_FEATURES,
    build_base_features,
    join_base_features,
    fit_categories,
    with_fitted_profile,
)
from covercast.plans.upkeep.bookings import StoreBookingTotals
from covercast.plans.upkeep.history import VisitHistory
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog, load_catalog
from covercast.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)
from covercast.sources.tables import NUM_BUCKETS, open_store_bucketed_table

_SCHEMA_DDL = f"side string, air_store_id string, visit_date date, visitors bigint, {FEATURE_SCHEMA_DDL}"


class StoredFeatures:
    """The main model's feature table, with its underlying corrections and imported bookings.

    Features, visitor counts, booking totals and links are all bucketed by store. ``catalog``
    provides the inputs for the initial load; after that, only its calendar is read.
    """

    def __init__(self, catalog: Catalog, folder: str, buckets: int = NUM_BUCKETS):
        spark = catalog.spark
        keys = ["side", *STORE_DATE_KEY]
        self._catalog = catalog
        self.history = VisitHistory(spark, folder, buckets)
        self.bookings = StoreBookingTotals(spark, folder, buckets)
        self._table = open_store_bucketed_table(
            spark, f"{folder}/features", _SCHEMA_DDL, buckets, keys
        )

    def start(self) -> None:
        """Initialize the uncorrected history, booking totals and features if they do not exist."""
        catalog = self._catalog

        def write_features() -> None:
            if not self._table.exists():
                store_days = union_history_and_horizon(
                    catalog.observations_by_store(), catalog.requests()
                )
                base_features = build_base_features(
                    store_days, catalog, fit_categories(catalog)
                )
                self._table.add(
                    with_fitted_profile(base_features), balanced=catalog.tasks() > 0
                )

        def write_history() -> None:
            if not self.history.exists():
                self.history.start(catalog.observations_by_store())

        steps = [write_features, write_history, lambda: self.bookings.start(catalog)]
        run_concurrently(catalog.spark, steps)

    def refresh(self, updates: DataFrame, booking_lines: DataFrame) -> None:
        """Refresh features from visit updates and raw booking lines, quarantining invalid records.

        No feature depends on another store's counts or bookings, so only the affected stores are
        recomputed and only their buckets are read. Only new or changed rows are written back to
        the table.
        """
        affected_stores = (
            updates.select(STORE_ID)
            .union(self.bookings.stores_named(booking_lines))
            .distinct()
        )
        steps = [
            lambda: self.history.apply(updates),
            lambda: self.bookings.imports.ingest(booking_lines),
            lambda: materialize(affected_stores, "stores"),
        ]
        *_, stores = run_concurrently(self._catalog.spark, steps)
        reads = [
            lambda: self._table.read(among=stores),
            lambda: self.history.read(stores),
            lambda: self.bookings.totals(stores),
        ]
        existing, observations, totals = run_concurrently(self._catalog.spark, reads)

        # A requested store's codes and coordinates are static and present on all its request rows.
        requests = existing.where(~is_history())
        attributes = requests.select(STORE_ID, *STORE_FEATURES).distinct()
        num_partitions = num_partitions_by_size(existing)
        base_features = join_base_features(
            union_history_and_horizon(observations, requests),
            totals,
            attributes,
            num_partitions,
        )
        recomputed = with_fitted_profile(
            attach_holidays(base_features, self._catalog["date_info"], DATE)
        )
        self._table.add(_changed_rows(recomputed, existing, num_partitions))
        release_materialized(stores)

    def read(self) -> DataFrame:
        """Return the current features."""
        return self._table.read()


def _changed_rows(
    recomputed: DataFrame, existing: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the distinct rows of ``recomputed`` that are not in ``existing``.

    The comparison is partitioned by store. A store's rows share most of their values and compress
    well together, whereas a shuffle on all columns would scatter them across partitions.
    """
    new, old = (
        df.withColumn("_stored", F.lit(df is existing)) for df in (recomputed, existing)
    )
    grouped = repartition_by_entity(new.union(old), STORE_ID, num_partitions).groupBy(
        recomputed.columns
    )
    return (
        grouped.agg(F.max("_stored").alias("_stored"))
        .where("NOT _stored")
        .drop("_stored")
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Initialize the main feature table and incrementally apply corrections and new booking lines.

    The result matches a full recompute. Later runs on the same folder preserve earlier changes,
    and reruns are idempotent.
    """
    catalog = load_catalog(
        spark, data_dir, [*INPUTS, "visit_updates", "reserve_csv_lines"]
    )
    features = StoredFeatures(
        catalog, output_dir or create_scratch_folder(spark, "features"), buckets
    )
    features.start()
    features.refresh(catalog["visit_updates"], catalog["reserve_csv_lines"])
    return features.read()
