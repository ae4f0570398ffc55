"""Streaming jobs that validate late reports and corrections and merge them into the history."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covercast.conventions import VISITORS
from covercast.operators.outliers import FENCE_WIDTH, Fences
from covercast.operators.quantiles import exact_quartiles
from covercast.plans.upkeep.history import VisitHistory
from covercast.sources.schemas import SCHEMAS
from covercast.sources.versions import VersionedFolder
from covercast.sources.visits import has_valid_count
from covercast.streaming.jobs import StreamingJob


class HistoryUpdateJob(StreamingJob):
    """Merges reports into the stored history as they arrive, and quarantines the invalid ones."""

    @cached_property
    def history(self) -> VisitHistory:
        """The stored history and its rejected reports."""
        return VisitHistory(self.spark, self.folder)

    def start(self, updates: DataFrame, observations: DataFrame) -> StreamingQuery:
        """Start the streaming query. The first run seeds the history with ``observations``."""
        self.history.start(observations)
        return self._start_loading(updates, self.history.apply)

    def read(self) -> DataFrame:
        """Return the current count per store and date, with the report time for late reports."""
        return self.history.read().drop("outcome")


class OutlierScreenJob(StreamingJob):
    """Labels each report with a ``verdict`` and routes it to ``accepted`` or ``quarantine``.

    Both are partitions of one file sink, so each micro-batch is committed to them atomically and
    exactly once.
    """

    def start(
        self,
        updates: DataFrame,
        observations: DataFrame,
        iqr_multiplier: float = FENCE_WIDTH,
    ) -> StreamingQuery:
        """Start the streaming query over incoming reports.

        The first run saves the quartiles of ``observations``. Restarts reuse them, so a report's
        verdict never depends on when it was processed.
        """
        verdict = (
            F.when(~has_valid_count(), "invalid")
            .when(self._fences(observations, iqr_multiplier).admit(VISITORS), "ok")
            .otherwise("outlier")
        )
        target_table = F.when(F.col("verdict") == "ok", "accepted").otherwise(
            "quarantine"
        )
        labeled_df = updates.withColumn("verdict", verdict).withColumn(
            "table", target_table
        )
        writer = self._writer(labeled_df).format("parquet").partitionBy("table")
        return writer.start(f"{self.folder}/reports")

    def read(self) -> DataFrame:
        """Return every processed report with its verdict: ``ok``, ``outlier`` or ``invalid``."""
        return self._reports().drop("table")

    def accepted(self) -> DataFrame:
        """Return the reports that passed the validity and outlier checks."""
        return self._reports().where(F.col("table") == "accepted").drop("table")

    def quarantined(self) -> DataFrame:
        """Return the outliers and the invalid reports."""
        return self._reports().where(F.col("table") == "quarantine").drop("table")

    def _reports(self) -> DataFrame:
        schema = f"{SCHEMAS['visit_updates'].toDDL()}, verdict string, table string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/reports")

    def _fences(self, observations: DataFrame, iqr_multiplier: float) -> Fences:
        quartile_snapshots = VersionedFolder(self.spark, f"{self.folder}/quartiles")
        if (version := quartile_snapshots.latest()) is None:
            with quartile_snapshots.new_version() as version:
                version.notes.update(
                    exact_quartiles(observations, VISITORS).first().asDict()
                )
        q1, q3 = (F.lit(version.notes[name]).cast("double") for name in ("q1", "q3"))
        return Fences.around(q1, q3, iqr_multiplier)
