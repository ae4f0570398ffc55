"""Upserts of late-arriving records and corrections into the visit history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.operators.joins import max_per_key
from covercast.session import run_concurrently
from covercast.sources.catalog import Catalog
from covercast.sources.schemas import SCHEMAS
from covercast.sources.scratch import create_scratch_folder
from covercast.sources.tables import LoadId, StoredTable
from covercast.sources.visits import has_valid_count

_RECEIVED_AT = "received_at"


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the last received valid update per store and date, breaking ties by higher count."""
    return max_per_key(
        updates.where(has_valid_count()), STORE_DATE_KEY, [_RECEIVED_AT, VISITORS]
    )


class VisitHistory:
    """The current visitor count per store and date, with a quarantine for rejected updates.

    Counts are partitioned by month or, if ``buckets`` is set, bucketed for lookups by store.

    Each row records when its update was received, so updates are idempotent and can be applied in
    any order: an older one never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 0):
        self._spark = spark
        self._counts = StoredTable(
            spark,
            f"{folder}/history",
            "air_store_id string, visit_date date, first_count bigint, "
            "report struct<received_at: timestamp_ntz, visitors: bigint>",
            keys=STORE_DATE_KEY,
            combine={name: F.max(name) for name in ("first_count", "report")},
            partition_by=STORE_ID if buckets else DATE,
            buckets=buckets,
        )
        updates_ddl = SCHEMAS["visit_updates"].toDDL()
        self._rejected = StoredTable(
            spark, f"{folder}/rejected", updates_ddl, partition_by=DATE
        )

    def exists(self) -> bool:
        """Return whether the history table exists."""
        return self._counts.exists()

    def start(self, observations: DataFrame) -> None:
        """Initialize the history from ``observations`` if it does not exist."""
        if not self.exists():
            initial_cols = {"first_count": F.col(VISITORS), "report": F.lit(None)}
            self._counts.add(observations.withColumns(initial_cols))

    def apply(self, updates: DataFrame, load_id: LoadId | None = None) -> None:
        """Merge valid updates and quarantine the rest, without reading the history.

        With a ``load_id``, the batch is applied in full exactly once. Without one, only rows not
        already in the quarantine are added to it, so replaying the batch is still idempotent.
        """
        steps = [
            lambda: self.merge(updates, load_id),
            lambda: self.quarantine(updates, load_id),
        ]
        run_concurrently(self._spark, steps)

    def merge(self, updates: DataFrame, load_id: LoadId | None = None) -> None:
        """Upsert the valid updates into the history."""
        update_cols = {
            "first_count": F.lit(None),
            "report": F.struct(_RECEIVED_AT, VISITORS),
        }
        self._counts.add(
            get_latest_valid_updates(updates).withColumns(update_cols), load_id
        )

    def quarantine(self, updates: DataFrame, load_id: LoadId | None = None) -> None:
        """Write the invalid updates to the quarantine table."""
        rejected = updates.where(~has_valid_count()).select(
            SCHEMAS["visit_updates"].names
        )
        if load_id is None:
            rejected = rejected.exceptAll(
                self._rejected.read(among=rejected.select(STORE_DATE_KEY))
            )
        self._rejected.add(rejected, load_id)

    def changes_by(self, updates: DataFrame) -> DataFrame:
        """Return the latest valid updates with the visitor count ``before`` and ``after`` merging.

        Only the affected store-days are read. ``before`` is null for a new store-day, and an update
        older than the stored one leaves the count unchanged.
        """
        latest = get_latest_valid_updates(updates)
        existing = self._counts.read(
            among=updates.where(has_valid_count()).select(STORE_DATE_KEY)
        )
        before = F.coalesce(F.col("report")[VISITORS], "first_count").alias("before")
        after = F.greatest("report", F.struct(_RECEIVED_AT, VISITORS))[VISITORS].alias(
            "after"
        )
        return latest.join(existing, STORE_DATE_KEY, "left").select(
            *latest.columns, before, after
        )

    def read(self, stores: DataFrame | None = None) -> DataFrame:
        """Read all or the given stores' rows, labelled ``inserted``, ``updated`` or ``unchanged``."""
        report = F.col("report")
        first_count = F.col("first_count")
        outcome = (
            F.when(first_count.isNull(), "inserted")
            .when(first_count != report[VISITORS], "updated")
            .otherwise("unchanged")
        )
        return self._counts.read(among=stores).select(
            *STORE_DATE_KEY,
            F.coalesce(report[VISITORS], first_count).alias(VISITORS),
            report[_RECEIVED_AT].alias(_RECEIVED_AT),
            outcome.alias("outcome"),
        )

    def rejected(self) -> DataFrame:
        """Return the updates rejected for a null or negative count."""
        return self._rejected.read()


def visit_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_name: str | None = None,
) -> DataFrame:
    """Initialize the history, upsert late records and corrections, and return each row's outcome.

    ``load_name`` identifies this batch of updates; a batch that was already merged is skipped.
    """
    catalog = Catalog(spark, data_dir)
    history = VisitHistory(
        spark, output_dir or create_scratch_folder(spark, "visit-history")
    )
    history.start(catalog.observations())
    history.apply(catalog["visit_updates"], LoadId(load_name) if load_name else None)
    return history.read()
