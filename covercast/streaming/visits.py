"""Streaming jobs for weekday statistics, model inputs and forecast errors from daily counts."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.functions import alias_columns
from covercast.operators.calendars import filter_to_reference_dates
from covercast.operators.partitions import repartition_by_entity, num_partitions_by_rows
from covercast.plans.review.accuracy import ACTUAL, forecast_errors
from covercast.plans.upkeep.profiles import WeekdayHistograms, as_insert_changes
from covercast.sources.scratch import materialize, release_materialized
from covercast.sources.tables import LoadId, StoredTable, open_store_bucketed_table
from covercast.sources.visits import has_valid_count, observations
from covercast.streaming.jobs import StreamingJob

_OBSERVATION_SCHEMA_DDL = "air_store_id string, visit_date date, visitors bigint"


class WeekdayProfileJob(StreamingJob):
    """Maintains visitor statistics per store and weekday, including an exact median.

    Each micro-batch is deduplicated against previously seen counts, reading only the dates it
    contains. New counts are added to the histogram for their store and weekday.
    """

    @cached_property
    def _seen(self) -> StoredTable:
        path = f"{self.folder}/counts"
        return StoredTable(self.spark, path, _OBSERVATION_SCHEMA_DDL, partition_by=DATE)

    @cached_property
    def _histograms(self) -> WeekdayHistograms:
        return WeekdayHistograms(self.spark, f"{self.folder}/profile", self.buckets)

    def start(self, visits: DataFrame) -> StreamingQuery:
        """Start the streaming query over daily counts."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            seen_df = self._seen.read(
                among=F.broadcast(batch_df.select(DATE).distinct())
            )
            new_df = materialize(_filter_new_observations(batch_df, seen_df), "counts")
            # Mark counts as seen last, so a batch replayed after a failure still treats them as new.
            self._histograms.apply(as_insert_changes(new_df), load_id)
            self._seen.add(new_df, load_id)
            release_materialized(new_df)

        return self._start_loading(visits, process_batch)

    def read(self) -> DataFrame:
        """Return the current statistics per store and weekday."""
        return self._histograms.statistics().drop("refreshed")


def _filter_new_observations(reports_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the observations in ``reports_df`` whose store and date are not in ``seen_df``.

    A single shuffle by store covers both the lookup and the deduplication. Sorting by store and
    date also improves compression in downstream shuffles and files.
    """
    incoming_df, existing_df = (
        df.select(*STORE_DATE_KEY, VISITORS, F.lit(df is seen_df).alias("_seen"))
        for df in (reports_df.where(has_valid_count()), seen_df)
    )
    union_df = incoming_df.union(existing_df)
    num_partitions = num_partitions_by_rows(union_df)
    by_store_df = (
        repartition_by_entity(union_df, STORE_ID, num_partitions)
        if num_partitions
        else union_df.repartition(STORE_ID)
    )
    flagged_df = by_store_df.withColumn(
        "_seen", F.max("_seen").over(Window.partitionBy(STORE_DATE_KEY))
    )
    return observations(flagged_df.where("NOT _seen")).sortWithinPartitions(
        STORE_DATE_KEY
    )


class LatestCountsJob(StreamingJob):
    """Maintains each store's most recent counts as input for its next lag forecast.

    A micro-batch reads only the buckets of the stores it references, and upserts one row per store.
    """

    @cached_property
    def _latest(self) -> StoredTable:
        schema = (
            f"{STORE_ID} string, days array<struct<visit_date: date, visitors: bigint>>"
        )
        return open_store_bucketed_table(
            self.spark, f"{self.folder}/latest", schema, self.buckets, [STORE_ID]
        )

    def start(self, visits: DataFrame, look_back: int = 7) -> StreamingQuery:
        """Start the streaming query, retaining the latest ``look_back`` daily counts per store."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            stored_df = self._latest.read(among=batch_df.select(STORE_ID).distinct())
            merged_df = observations(
                stored_df.select(STORE_ID, F.inline("days")).unionByName(batch_df)
            )
            recency_rank = F.row_number().over(
                Window.partitionBy(STORE_ID).orderBy(F.desc(DATE))
            )
            latest_df = merged_df.withColumn("age", recency_rank).where(
                F.col("age") <= look_back
            )
            daily_counts = F.sort_array(F.collect_list(F.struct(DATE, VISITORS)))
            self._latest.add(
                latest_df.groupBy(STORE_ID).agg(daily_counts.alias("days")), load_id
            )

        return self._start_loading(visits, process_batch)

    def read(self) -> DataFrame:
        """Return each store's ``recent_visitors``, oldest first, and their first and last dates."""
        dates = F.col("days")[DATE]
        counts = F.col("days")[VISITORS]
        return self._latest.read().select(
            STORE_ID,
            F.array_min(dates).alias("first_date"),
            F.array_max(dates).alias("last_date"),
            counts.alias("recent_visitors"),
        )


class ForecastErrorJob(StreamingJob):
    """Maintains error metrics per forecast run and date as actual counts arrive.

    Each forecast is stored with its actual count, and the metrics for a micro-batch's dates are
    recomputed from those pairs. Both steps are idempotent.
    """

    def _by_run_and_day(self, name: str, value_columns_ddl: str) -> StoredTable:
        schema = (
            f"run string, air_store_id string, visit_date date, {value_columns_ddl}"
        )
        path = f"{self.folder}/{name}"
        return StoredTable(
            self.spark, path, schema, ["run", *STORE_DATE_KEY], partition_by=DATE
        )

    @cached_property
    def _errors(self) -> StoredTable:
        schema = "run string, visit_date date, pairs bigint, rmse double, rmsle double"
        return StoredTable(self.spark, f"{self.folder}/errors", schema, ["run", DATE])

    def start(self, visits: DataFrame, forecasts: DataFrame) -> StreamingQuery:
        """Start the streaming query over daily counts.

        ``forecasts`` are keyed by run, store and date. The first start saves them partitioned by
        month, so micro-batches do not have to parse the source files again.
        """
        forecast_table = self._by_run_and_day("forecasts", "visitors double")
        pairs_table = self._by_run_and_day("pairs", "visitors double, actual bigint")
        if not forecast_table.exists():
            forecast_table.add(forecasts)

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            dates_df = batch_df.select(DATE).distinct()
            actuals_df = observations(batch_df).withColumnRenamed(VISITORS, ACTUAL)
            pairs_table.add(
                forecast_table.read(among=dates_df).join(actuals_df, STORE_DATE_KEY),
                load_id,
            )
            grouped = pairs_table.read(among=dates_df).groupBy("run", DATE)
            self._errors.add(
                grouped.agg(
                    F.count("*").alias("pairs"), *alias_columns(forecast_errors())
                ),
                load_id,
            )

        return self._start_loading(
            filter_to_reference_dates(visits, forecast_table.read(), DATE),
            process_batch,
        )

    def read(self) -> DataFrame:
        """Return the current error metrics per run and date."""
        return self._errors.read()
