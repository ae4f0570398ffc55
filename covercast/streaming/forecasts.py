"""Streaming job that rescores the published forecast as new bookings arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covercast.conventions import MISSING, STORE_DATE_KEY, VISITORS
from covercast.models.regression import PREDICTED
from covercast.models.trees import TreeSum
from covercast.operators.joins import join_with_prefixes
from covercast.plans.features.store_days import BOOKING_FEATURES, FEATURE_SCHEMA_DDL
from covercast.plans.forecasting.saved import Forecaster, load_trees, save_trees
from covercast.plans.forecasting.shared import request_id
from covercast.plans.upkeep.bookings import StoreBookingTotals
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import materialize, release_materialized
from covercast.sources.tables import LoadId, StoredTable, open_store_bucketed_table
from covercast.sources.versions import VersionedFolder
from covercast.streaming.jobs import StreamingJob

_INITIAL_VISITORS = "first_visitors"


class ForecastRescoringJob(StreamingJob):
    """Updates the raw predictions of a saved main model from a stream of booking records.

    Each request is stored with all its features, bucketed by store. A micro-batch reads only the
    buckets of the stores it references, and upserts only the requests whose bookings have changed.
    Trees, encodings and weekday statistics are fixed at training time.
    """

    @cached_property
    def bookings(self) -> StoreBookingTotals:
        """The booking totals used by the forecast, and the quarantined booking records."""
        return StoreBookingTotals(self.spark, self.folder, self.buckets)

    @cached_property
    def _published(self) -> StoredTable:
        prediction_ddl = f"{_INITIAL_VISITORS} double, {PREDICTED} double"
        schema = f"air_store_id string, visit_date date, {FEATURE_SCHEMA_DDL}, {prediction_ddl}"
        path = f"{self.folder}/published"
        return open_store_bucketed_table(
            self.spark, path, schema, self.buckets, STORE_DATE_KEY
        )

    def start(
        self, raw_bookings: DataFrame, catalog: Catalog, model_dir: str
    ) -> StreamingQuery:
        """Start the streaming query over raw booking records.

        The first run scores the requests and bookings in ``catalog`` with the model in
        ``model_dir``, publishes the predictions and snapshots the trees. Restarts load that
        snapshot, so a newer model is never applied to features built for this one.
        """
        model = self._publish_first(catalog, model_dir)

        def rescore_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            self.bookings.imports.ingest(batch_df)
            stores_df = materialize(self.bookings.stores_named(batch_df), "stores")
            stored_df = self._published.read(among=stores_df)
            previous_df = stored_df.withColumn(
                "before", F.array(BOOKING_FEATURES)
            ).drop(*BOOKING_FEATURES)
            updated_df = join_with_prefixes(
                previous_df, self.bookings.totals(stores_df), STORE_DATE_KEY
            )
            updated_df = updated_df.fillna(MISSING, BOOKING_FEATURES)
            changed_df = updated_df.where(F.col("before") != F.array(BOOKING_FEATURES))
            self._published.add(model.predict(changed_df), load_id)
            release_materialized(stores_df)

        return self._start_loading(raw_bookings, rescore_batch)

    def read(self) -> DataFrame:
        """Return each request's booking totals, ``first_visitors`` and current ``visitors``."""
        current_visitors = F.col(PREDICTED).alias(VISITORS)
        return self._published.read().select(
            request_id(), *BOOKING_FEATURES, _INITIAL_VISITORS, current_visitors
        )

    def _publish_first(self, catalog: Catalog, model_dir: str) -> TreeSum:
        model_snapshots = VersionedFolder(self.spark, f"{self.folder}/model")
        if not self._published.exists():
            forecaster = Forecaster.load(self.spark, model_dir)
            with model_snapshots.new_version() as version:
                save_trees(self.spark, version, forecaster.model)
            scored_df = forecaster.model.predict(forecaster.features(catalog))
            self._published.add(
                scored_df.withColumn(_INITIAL_VISITORS, F.col(PREDICTED))
            )
        self.bookings.start(catalog, days=catalog.requests())
        return load_trees(self.spark, model_snapshots.latest())
