"""Aggregate booking totals from the air and hpg streams."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covercast.conventions import HPG_STORE_ID, STORE_ID
from covercast.operators.unions import union_with_label
from covercast.plans.bookings.systems import BookingSystems, union_with_source_ids
from covercast.plans.upkeep.bookings import open_totals_table
from covercast.sources.tables import LoadId, StoredTable
from covercast.streaming.jobs import StreamingJob


class BookingTotalsJob(StreamingJob):
    """Maintains total bookings, lead days and booked guests per source, air store and visit date."""

    @cached_property
    def _totals(self) -> StoredTable:
        return open_totals_table(
            self.spark, f"{self.folder}/totals", ["source", STORE_ID]
        )

    def start(
        self, air: DataFrame, hpg: DataFrame, store_id_mapping: DataFrame
    ) -> StreamingQuery:
        """Start consuming both booking streams. ``store_id_mapping`` is a static lookup table."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            def filter_by_source(source: str, store_id_col: str) -> DataFrame:
                return batch_df.where(F.col("source") == source).withColumnRenamed(
                    "store_id", store_id_col
                )

            systems = BookingSystems(
                filter_by_source("air", STORE_ID),
                filter_by_source("hpg", HPG_STORE_ID),
                store_id_mapping,
            )
            self._totals.add(union_with_label(systems.totals(), "source"), load_id)

        return self._start_loading(union_with_source_ids(air, hpg), process_batch)

    def read(self) -> DataFrame:
        """Return the current booking totals."""
        return self._totals.read()
