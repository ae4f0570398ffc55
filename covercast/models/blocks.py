"""Pack training rows into matrix blocks and aggregate over them.

Training makes many passes over the data. Packing rows into matrices pays the per-row cost of
transfer to Python only once, and each pass returns only sums whose size depends on the model alone.

Blocks are compressed and stored in an RDD, so a task can read them one at a time. Arrow and Parquet
batches are sized by row count, so a single batch would hold thousands of blocks.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.numbers import feature_array

Sums = Sequence[np.ndarray]

# Maximum number of partial sums that one task, or the driver, merges during tree aggregation.
FAN_IN = 32

_SIZE_BYTES = 8


def compress(arrays: object, codec: str = "lz4_raw") -> bytes:
    """Pickle and compress an array or a tuple of arrays."""
    pickled = pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        pickled, codec, asbytes=True
    )


def decompress(block: bytes, codec: str = "lz4_raw") -> Any:
    """Decompress and unpickle a block produced by :func:`compress`."""
    size = int.from_bytes(block[:_SIZE_BYTES], "little")
    return pickle.loads(pa.decompress(memoryview(block)[_SIZE_BYTES:], size, codec))


@contextmanager
def in_batches(
    df: DataFrame, columns: Sequence[str], batches: int, seed: int
) -> Iterator[list[RDD]]:
    """Assign rows to mini-batches by hash and yield a list with one RDD of blocks per batch.

    Blocks are persisted on the executors until the context exits. Lost blocks are recomputed from
    lineage.
    """
    batch_id = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(batches))
    batched_df = df.select(batch_id.alias("batch"), feature_array(columns).alias("row"))
    blocks = batched_df.mapInArrow(_pack_blocks, "batch bigint, block binary").rdd.map(
        tuple
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield [
            blocks.mapPartitions(partial(_filter_blocks_by_batch, i))
            for i in range(batches)
        ]
    finally:
        blocks.unpersist()


def as_matrix(block: bytes) -> np.ndarray:
    """Decode a block from :func:`in_batches` into a float matrix."""
    return decompress(block, "zstd").astype(float)


def sum_over_blocks(blocks: RDD, measure: Callable[[Any], Sums]) -> Sums:
    """Sum the arrays that ``measure`` returns per block. Return ``[]`` if there are no blocks."""
    num_partitions = blocks.getNumPartitions()
    partial_sums = blocks.mapPartitions(partial(_sum_partition, measure))
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        shuffled_sums = (
            partial_sums.mapPartitionsWithIndex(_key_by_task)
            .partitionBy(num_partitions, int)
            .values()
        )
        partial_sums = shuffled_sums.mapPartitions(partial(_sum_partition, list))
    return [sum(parts) for parts in zip(*partial_sums.collect())]


def _pack_blocks(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record_batch in arrivals:
        matrix = record_batch["row"].flatten().to_numpy().reshape(len(record_batch), -1)
        batch_ids = record_batch["batch"].to_numpy()
        unique_ids = np.unique(batch_ids)
        blocks = [
            compress(matrix[batch_ids == batch_id], "zstd") for batch_id in unique_ids
        ]
        yield pa.record_batch({"batch": unique_ids, "block": blocks})


def _filter_blocks_by_batch(
    number: int, blocks: Iterable[tuple[int, bytes]]
) -> Iterator[bytes]:
    return (block for batch_id, block in blocks if batch_id == number)


def _key_by_task(task: int, totals: Iterable[Sums]) -> Iterator[tuple[int, Sums]]:
    return ((task, sums) for sums in totals)


def _sum_partition(measure: Callable[[Any], Sums], blocks: Iterable) -> Iterator[Sums]:
    totals = None
    for sums in map(measure, blocks):
        totals = sums if totals is None else list(map(np.add, totals, sums))
    if totals is not None:
        yield totals
