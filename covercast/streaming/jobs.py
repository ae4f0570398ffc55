"""Shared file source, trigger and checkpoint setup for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covercast.sources.schemas import SCHEMAS
from covercast.sources.tables import NUM_BUCKETS, LoadId


def read_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamingJob:
    """Base class for jobs that store their tables and checkpoint in one shared folder.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes the available data and terminates. ``buckets`` is the number of buckets in tables
    that are looked up by store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        buckets: int = NUM_BUCKETS,
    ):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        checkpoint_dir = f"{self.folder}/checkpoint"
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**self._trigger)

    def _start_loading(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, LoadId], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, with a load ID that is stable on replay."""
        return (
            self._writer(stream_df)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, LoadId("stream", batch_id)
                )
            )
            .start()
        )
