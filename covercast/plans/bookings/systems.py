"""Bookings from the air and hpg systems, aggregated by air store id and visit date."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import DATE, HPG_STORE_ID, STORE_ID, VISIT_AT
from covercast.functions.dates import truncate_to_date
from covercast.operators.joins import fits_in_broadcast, bloom_prefilter
from covercast.operators.partitions import num_partitions_by_size
from covercast.operators.reservations import latest_booking, reservation_rollup
from covercast.operators.unions import union_with_label
from covercast.sources.catalog import Catalog


@dataclass(frozen=True)
class BookingSystems:
    """The air and hpg booking tables, and the one-to-one mapping between their store ids."""

    air: DataFrame
    hpg: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> "BookingSystems":
        """Load the booking tables and the store id mapping from a catalog."""
        return cls(*catalog.tables(["air_reserve", "hpg_reserve", "store_id_relation"]))

    def where(self, condition: Column) -> "BookingSystems":
        """Filter both booking tables by a condition."""
        return replace(
            self, air=self.air.where(condition), hpg=self.hpg.where(condition)
        )

    def during(self, df: DataFrame) -> "BookingSystems":
        """Filter to bookings whose visit date is within the date range of ``df``, inclusive."""
        date_range = df.agg(F.unix_date(F.min(DATE)), F.unix_date(F.max(DATE))).first()
        start, end = (
            F.date_from_unix_date(F.lit(day).cast("int")) for day in date_range
        )
        return self.where(truncate_to_date(VISIT_AT).between(start, end))

    def totals(self) -> dict[str, DataFrame]:
        """Aggregate each system's bookings, lead days and guests by air store and visit date."""
        return self._reduce(reservation_rollup)

    def latest(self) -> dict[str, DataFrame]:
        """Return each system's latest booking per air store and visit date.

        Rows from hpg with a null in any column are ignored.
        """
        return replace(self, hpg=self.hpg.dropna())._reduce(latest_booking)

    def _reduce(
        self, aggregate_daily: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> dict[str, DataFrame]:
        """Aggregate both tables by store and date, dropping unmapped hpg stores.

        A small mapping is broadcast and joined first, which discards most hpg rows in the scan. A
        large one is joined after aggregation, when each store has at most one row per day. In that
        case, a large hpg table is Bloom-filtered first to avoid aggregating most unmapped rows.
        """
        if fits_in_broadcast(self.links):
            hpg = aggregate_daily(
                self.hpg.join(F.broadcast(self.links), HPG_STORE_ID), [STORE_ID]
            )
        else:
            hpg = (
                bloom_prefilter(self.hpg, self.links, HPG_STORE_ID)
                if num_partitions_by_size(self.hpg)
                else self.hpg
            )
            hpg = aggregate_daily(hpg, [HPG_STORE_ID]).join(self.links, HPG_STORE_ID)
        air = aggregate_daily(self.air, [STORE_ID])
        return {"air": air, "hpg": hpg.select(air.columns)}


def union_with_source_ids(air: DataFrame, hpg: DataFrame) -> DataFrame:
    """Union all bookings, mapped or not, with their ``source`` and its native ``store_id``."""
    renames = {STORE_ID: "store_id", HPG_STORE_ID: "store_id"}
    systems = {
        "air": air.withColumnsRenamed(renames),
        "hpg": hpg.withColumnsRenamed(renames),
    }
    return union_with_label(systems, "source")
