"""Helpers for running Python text processing in Spark tasks and materializing the results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from covercast.sources.scratch import materialize

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Processing a text takes many times its size in memory, so Arrow batches are split to these limits.
SLICE_BYTES = 256 << 10
SLICE_ROWS = 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Applied during materialization. Arrow batches are capped because several copies are held off-heap.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _ARROW_BATCH_BYTES_KEY: "4m",
}


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split batches to fit the row and byte limits. A single oversized row is never split."""
    for batch in batches:
        if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
            midpoint = len(batch) // 2
            yield from slice_batches([batch[:midpoint], batch[midpoint:]])
        elif len(batch):
            yield batch


def apply_in_slices(
    func: Callable[..., Sequence], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list per column and returns a result per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.array(
                func(*(field.to_pylist() for field in batch.flatten())), arrow_type
            )

    return apply(F.struct(*(column.alias(f"_{n}") for n, column in enumerate(columns))))


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless a size is already configured.

    :func:`store` applies this limit itself. Use this for results that are written by other means.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, _MATERIALIZE_CONF[_ARROW_BATCH_BYTES_KEY]
        )


class _PickleByValue:
    """Unpickles as the wrapped object, even where that object's class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches one copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and read it back.

    A multi-step job then needs local disk only for its largest step, and losing an executor
    recomputes at most the current step. A materialized aggregate also enters a join through a
    plain shuffle, which lets adaptive query execution split skewed keys on the other side.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key, None) for key in _MATERIALIZE_CONF}
    changed_keys = [
        key for key, value in _MATERIALIZE_CONF.items() if original_conf[key] != value
    ]
    for key in changed_keys:
        conf.set(key, _MATERIALIZE_CONF[key])
    try:
        return materialize(df, purpose)
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                conf.unset(key)
            else:
                conf.set(key, original_conf[key])
