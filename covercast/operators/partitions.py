"""Choose shuffle partition counts based on data volume.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's
shuffle partition count. Daily store records expand to many times their compressed size when sorted,
so large tables need an explicit partition count. A count of 0 defers to the session.
"""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Approximate size of ROWS_PER_TASK rows in a Parquet table sorted by store.
STORED_BYTES_PER_TASK = 2 << 20

# Spark's default estimate for a DataFrame of unknown size is far above this threshold.
_UNKNOWN_BYTES = 1 << 50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def num_partitions_by_rows(df: DataFrame) -> int:
    """Compute the number of partitions from the row count. Triggers a count action."""
    return _partition_count_override(df, -(-df.count() // ROWS_PER_TASK))


def num_partitions_by_size(df: DataFrame) -> int:
    """Estimate the number of partitions from a stored table's size, without scanning it."""
    size = estimate_size_bytes(df)
    return (
        _partition_count_override(df, -(-size // STORED_BYTES_PER_TASK))
        if size < _UNKNOWN_BYTES
        else 0
    )


def repartition_by_entity(df: DataFrame, entity: str, num_partitions: int) -> DataFrame:
    """Hash-partition by ``entity``, or return ``df`` unchanged if ``num_partitions`` is 0.

    Downstream aggregations and windows within an entity reuse this partitioning. So do joins on the
    entity, if the other side is co-partitioned.
    """
    return df.repartition(num_partitions, entity) if num_partitions else df


def _partition_count_override(df: DataFrame, requested: int) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        requested
        if requested > min(configured, spark.sparkContext.defaultParallelism)
        else 0
    )
