"""Utilities for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash joins over sort-merge joins when partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress to a few bytes per row, so default splits would hold too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs share many codegen stages, and one feature table alone exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``.

    The library also works with any other session. It does not modify the session config, except
    that the corpus pipeline sets the Arrow batch size if it is unset.
    """
    builder = SparkSession.builder.appName("covercast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Executors left idle by one action can work on the others. Each action inherits the caller's
    job group, so cancelling that group cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
