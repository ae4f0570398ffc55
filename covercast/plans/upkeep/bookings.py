"""Ingestion of booking exports into typed tables, and incremental updates of daily totals."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, HPG_STORE_ID, STORE_ID, STORE_DATE_KEY, VISIT_AT
from covercast.operators.reservations import TOTAL_COLUMNS, reservation_rollup
from covercast.operators.unions import union_with_label
from covercast.plans.bookings.systems import BookingSystems
from covercast.session import run_concurrently
from covercast.sources.booking_lines import FIELDS, LINE_KEY, parse_booking_lines
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import cached, create_scratch_folder
from covercast.sources.tables import (
    NUM_BUCKETS,
    LoadId,
    StoredTable,
    open_store_bucketed_table,
)


class BookingImports:
    """Bookings from export files, partitioned by visit month, with a quarantine for invalid lines.

    If ``buckets`` is set, bookings are bucketed by store instead, and the quarantine by file name.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 0):
        line_key_ddl = "file_name string, line_no bigint"
        booking_ddl = (
            "store_id string, visit_datetime timestamp_ntz, reserve_datetime timestamp_ntz, "
            "reserve_visitors bigint"
        )
        self._spark = spark
        self._stored_by = "store_id" if buckets else VISIT_AT

        def open_table(
            name: str, schema_ddl: str, partition_col: str | None
        ) -> StoredTable:
            path = f"{folder}/{name}"
            schema_ddl = f"{line_key_ddl}, {schema_ddl}"
            return StoredTable(
                spark, path, schema_ddl, partition_by=partition_col, buckets=buckets
            )

        self.bookings = open_table("bookings", booking_ddl, self._stored_by)
        bucket_col = "file_name" if buckets else None
        self.quarantine = open_table(
            "quarantine", "status string, line_text string", bucket_col
        )

    def ingest(self, lines: DataFrame) -> None:
        """Insert new lines only. Re-ingesting all or part of a file is idempotent."""

        def insert_new_rows(
            table: StoredTable, df: DataFrame, lookup_cols: Sequence[str]
        ) -> None:
            table.add(
                df.join(table.read(among=df.select(*lookup_cols)), LINE_KEY, "anti")
            )

        is_valid = F.col("status") == "ok"
        lookup_cols = [*LINE_KEY, self._stored_by]
        with cached(parse_booking_lines(lines)) as parsed:
            steps = [
                lambda: insert_new_rows(
                    self.bookings, parsed.where(is_valid), lookup_cols
                ),
                lambda: insert_new_rows(
                    self.quarantine, parsed.where(~is_valid), LINE_KEY
                ),
            ]
            run_concurrently(self._spark, steps)

    def read(self) -> DataFrame:
        """Return every ingested line with its ``status``, plus the parsed fields if it is ``ok``."""
        valid_lines = self.bookings.read().withColumn("status", F.lit("ok"))
        lines = valid_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.select(*LINE_KEY, "status", *FIELDS)


class StoreLinks:
    """The mapping between air and hpg store ids, stored twice to support lookups by either id."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self._spark = spark
        schema_ddl = f"{STORE_ID} string, {HPG_STORE_ID} string"
        self._tables = {
            key: StoredTable(
                spark, f"{folder}/{name}", schema_ddl, partition_by=key, buckets=buckets
            )
            for name, key in (
                ("links_by_air", STORE_ID),
                ("links_by_hpg", HPG_STORE_ID),
            )
        }

    def start(self, links: DataFrame) -> None:
        """Initialize any link table that does not exist yet."""
        missing = [table for table in self._tables.values() if not table.exists()]
        run_concurrently(self._spark, [partial(table.add, links) for table in missing])

    def of(self, ids: DataFrame) -> DataFrame:
        """Look up the links for a single column of air or hpg ids, reading only their buckets."""
        (key,) = ids.columns
        return self._tables[key].read(among=ids)


class StoreBookingTotals:
    """Booking totals for both systems, bucketed for efficient lookups of a few stores.

    Totals combine the initial snapshot of the booking tables with all subsequent ``imports``. Both
    use the store links captured at initialization.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self.imports = BookingImports(spark, folder, buckets)
        self._links = StoreLinks(spark, folder, buckets)
        totals_ddl = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)
        schema_ddl = f"source string, {STORE_ID} string, {DATE} date, {totals_ddl}"
        self._first = open_store_bucketed_table(
            spark, f"{folder}/booked", schema_ddl, buckets
        )

    def start(self, catalog: Catalog, days: DataFrame | None = None) -> None:
        """Initialize links and totals if absent, optionally limiting the totals to ``days``."""
        self._links.start(catalog["store_id_relation"])
        if not self._first.exists():
            bookings = BookingSystems.of(catalog)
            totals = union_with_label(
                (bookings if days is None else bookings.during(days)).totals(), "source"
            )
            self._first.add(
                totals if days is None else totals.join(days, STORE_DATE_KEY, "semi")
            )

    def stores_named(self, lines: DataFrame) -> DataFrame:
        """Return the air stores referenced by raw booking lines, directly or via an hpg link."""
        raw_ids = (
            parse_booking_lines(lines)
            .select(F.col("store_id").alias(HPG_STORE_ID))
            .distinct()
        )
        air_id = F.when(F.col(HPG_STORE_ID).startswith("air"), F.col(HPG_STORE_ID))
        links = self._links.of(
            raw_ids.where(air_id.isNull() & F.isnotnull(HPG_STORE_ID))
        )
        stores = raw_ids.join(links, HPG_STORE_ID, "left").select(
            F.coalesce(air_id, STORE_ID).alias(STORE_ID)
        )
        return stores.dropna().distinct()

    def totals(self, stores: DataFrame) -> dict[str, DataFrame]:
        """Return each system's daily totals for the given air stores, reading only their buckets."""
        links = self._links.of(stores)
        store_ids = stores.union(links.select(HPG_STORE_ID)).toDF("store_id")
        imported = self.imports.bookings.read(among=store_ids)

        def filter_by_system(system: str, store_col: str) -> DataFrame:
            bookings = imported.where(F.col("store_id").startswith(system))
            return bookings.withColumnRenamed("store_id", store_col)

        deltas = BookingSystems(
            filter_by_system("air", STORE_ID),
            filter_by_system("hpg", HPG_STORE_ID),
            links,
        ).totals()
        combined = self._first.read(among=stores).unionByName(
            union_with_label(deltas, "source")
        )
        totals = combined.groupBy("source", *STORE_DATE_KEY).agg(
            *(F.sum(c).alias(c) for c in TOTAL_COLUMNS)
        )
        return {
            system: totals.where(F.col("source") == system).drop("source")
            for system in deltas
        }


def booking_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw booking export lines, store valid ones and quarantine the rest with a reason."""
    imports = BookingImports(
        spark, output_dir or create_scratch_folder(spark, "booking-imports")
    )
    imports.ingest(Catalog(spark, data_dir)["reserve_csv_lines"])
    return imports.read()


def open_totals_table(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> StoredTable:
    """Open a booking totals table that sums added rows by the given string keys and visit date."""
    columns = [
        *(f"{key} string" for key in keys),
        f"{DATE} date",
        *(f"{c} bigint" for c in TOTAL_COLUMNS),
    ]
    sums = {name: F.sum(name) for name in TOTAL_COLUMNS}
    return StoredTable(
        spark, folder, ", ".join(columns), [*keys, DATE], sums, partition_by=DATE
    )


def apply_booking_loads(
    spark: SparkSession, folder: str, loads: Mapping[str, DataFrame]
) -> DataFrame:
    """Add named loads of hpg bookings to the stored totals per store and day; return the totals.

    Loads that were already applied are skipped without being read. After an interruption, resubmit
    all loads: the job resumes from the first unapplied one.
    """
    totals = open_totals_table(spark, folder, [HPG_STORE_ID])
    for name, bookings in loads.items():
        totals.add(reservation_rollup(bookings, [HPG_STORE_ID]), LoadId(name))
    return totals.read()
