"""Chronological and random orderings of the history, and its train/test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from covercast.conventions import (
    DATE,
    SEED,
    STORE_ID,
    STORE_DATE_KEY,
    TIME_SORT_KEYS,
    VISITORS,
)
from covercast.operators import ordering, splits
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import materialize


def time_ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with a zero-based row index ordered by date, then store."""
    indexed = ordering.add_row_index(
        Catalog(spark, data_dir).observations(), TIME_SORT_KEYS
    )
    return indexed.rows.select(ordering.POSITION, *STORE_DATE_KEY, VISITORS)


def history_preview(
    spark: SparkSession, data_dir: str, size: int = 5, offsets: Sequence[int] = (0, 17)
) -> DataFrame:
    """Preview the time-ordered history, returning ``size`` rows at each offset."""
    return ordering.preview(
        Catalog(spark, data_dir).observations(), TIME_SORT_KEYS, size, offsets
    )


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the observations with their position in a reproducible random order."""
    return ordering.seeded_shuffle(
        Catalog(spark, data_dir).observations(), STORE_DATE_KEY, seed
    )


def random_holdout(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Label a seeded random fraction of observations ``validation`` and the rest ``train``."""
    history = materialize(Catalog(spark, data_dir).observations(), "history")
    holdout = splits.random_holdout(history, STORE_DATE_KEY, fraction, seed)
    return history.withColumn("role", holdout.role("validation"))


def ordered_split(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = (0.7, 0.8)
) -> DataFrame:
    """Label each observation ``train`` or ``test`` for a chronological split at each fraction."""
    history = Catalog(spark, data_dir).observations()
    time_splits = splits.ordered_splits(
        splits.RowOrder.by_time(history, DATE, STORE_ID), fractions
    )
    return history.withColumns(
        {
            f"role_{round(100 * fraction)}": split.role()
            for fraction, split in zip(fractions, time_splits)
        }
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, n_splits: int = 5
) -> DataFrame:
    """Assign observations to expanding-window folds, none of which trains on future rows."""
    history = Catalog(spark, data_dir).observations()
    folds = splits.time_series_folds(
        splits.RowOrder.by_time(history, DATE, STORE_ID), n_splits
    )
    return splits.with_folds(history, folds)
