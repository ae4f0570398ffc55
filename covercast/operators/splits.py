"""Exact-size train/test splits without a global sort.

A split only needs the sort key of its boundary row. Row counts per date or hash range identify the
block containing that row, and only that block is ranked. Rows are then assigned by comparing their
keys to a constant, which needs no shuffle and is deterministic across retries.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.conventions import SEED
from covercast.operators.ordering import (
    ONE_TASK_ROWS,
    POSITION,
    add_row_index,
    shuffle_key,
)
from covercast.sources.scratch import materialize

_HASH_BLOCK_BITS = 12
_DAYS_PER_MASK = 64


class RowOrder:
    """A total ordering of rows by unique, non-null keys that can be split at any position."""

    def __init__(
        self, df: DataFrame, keys: Sequence[Column], block: Column, counts: DataFrame
    ):
        """``block`` buckets ``keys`` in sort order; ``counts`` holds each block's row count."""
        block_sizes = sorted(counts.collect())
        self._df = df
        self._keys = list(keys)
        self._block = block
        self._blocks = [value for value, _ in block_sizes]
        self._starts = list(accumulate((count for _, count in block_sizes), initial=0))
        self.size: int = self._starts[-1]

    @classmethod
    def by_time(cls, df: DataFrame, date: str, entity: str) -> "RowOrder":
        """Order the distinct (date, entity) pairs of ``df`` by date, then entity."""
        counts = (
            _explode_day_masks(_encode_day_masks(df, date, entity))
            .groupBy("date")
            .count()
        )
        return cls(df, [F.col(date), F.col(entity)], F.col(date), counts)

    @classmethod
    def after_first_days(cls, df: DataFrame, date: str, entity: str) -> "RowOrder":
        """Order like :meth:`by_time`, excluding each entity's first date. Scans ``df`` once."""
        first_date = F.min("earliest").over(Window.partitionBy("entity"))
        masks = materialize(
            _encode_day_masks(df, date, entity).withColumn("opened", first_date), "days"
        )
        days = (
            _explode_day_masks(masks)
            .where("date > opened")
            .select("date", "entity")
            .toDF(date, entity)
        )
        return cls(
            days, [F.col(date), F.col(entity)], F.col(date), days.groupBy(date).count()
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, keys: Sequence[str], seed: int = SEED
    ) -> "RowOrder":
        """Order rows as ``seeded_shuffle`` does. ``df`` must have one row per key."""
        sort_key = shuffle_key(keys, seed)
        block = F.shiftright(sort_key, 64 - _HASH_BLOCK_BITS)
        return cls(df, [sort_key, *map(F.col, keys)], block, df.groupBy(block).count())

    def before(self, *positions: int) -> list[Column]:
        """Return one predicate per zero-based position, matching the rows that precede it."""
        cutoffs = self._keys_at(
            {position for position in positions if 0 < position < self.size}
        )
        return [
            (
                _precedes(self._keys, cutoffs[position])
                if position in cutoffs
                else F.lit(position > 0)
            )
            for position in positions
        ]

    def _keys_at(self, positions: set[int]) -> dict[int, list]:
        """Look up the sort keys at the given positions, ranking only the blocks containing them."""
        if not positions:
            return {}
        targets, max_block_size = {}, 0
        for position in positions:
            index = bisect_right(self._starts, position) - 1
            start, end = self._starts[index : index + 2]
            targets[self._blocks[index], position - start] = position
            max_block_size = max(max_block_size, end - start)
        blocks, ranks = zip(*targets)

        key_cols = [f"key_{i}" for i in range(len(self._keys))]
        candidates = self._df.where(self._block.isin(*blocks)).select(
            self._block, *self._keys
        )
        keys_df = candidates.toDF("block", *key_cols).distinct()
        if max_block_size <= ONE_TASK_ROWS:
            block_window = Window.partitionBy("block").orderBy(*key_cols)
            ranked = keys_df.withColumn(POSITION, F.row_number().over(block_window) - 1)
        else:
            ranked = add_row_index(keys_df, key_cols, within="block").rows
        rows = ranked.where(F.col(POSITION).isin(*ranks)).collect()
        return {
            targets[block, rank]: key
            for block, *key, rank in rows
            if (block, rank) in targets
        }


def _encode_day_masks(df: DataFrame, date: str, entity: str) -> DataFrame:
    """Encode each entity's dates as bitmasks, 64 days per row, to reduce shuffle size."""
    epoch_day = F.unix_date("date")
    bit_index = F.pmod(epoch_day, F.lit(_DAYS_PER_MASK))
    return (
        df.select(F.col(entity).alias("entity"), F.col(date).alias("date"))
        .withColumns({"first": epoch_day - bit_index, "bit": bit_index})
        .groupBy("entity", "first")
        .agg(F.expr("bit_or(1L << bit)").alias("mask"), F.min("date").alias("earliest"))
    )


def _explode_day_masks(masks: DataFrame) -> DataFrame:
    """Explode each bitmask into one row per encoded ``date``."""
    exploded = masks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1)))
    )
    date = F.date_from_unix_date(F.col("first") + F.col("bit"))
    return exploded.where(F.getbit("mask", "bit") == 1).withColumn("date", date)


def _precedes(keys: Sequence[Column], values: Sequence[object]) -> Column:
    """Build a lexicographic ``keys < values``, expanded per column to allow predicate pushdown."""
    is_less = keys[0] < F.lit(values[0])
    if len(keys) == 1:
        return is_less
    return is_less | ((keys[0] == F.lit(values[0])) & _precedes(keys[1:], values[1:]))


@dataclass(frozen=True)
class Split:
    """Predicates and row counts for the training and test sets."""

    is_train: Column
    is_test: Column
    train_rows: int
    test_rows: int

    def role(self, test_label: str = "test") -> Column:
        """Label each row ``train`` or ``test_label``, or null if it is in neither set."""
        return F.when(self.is_train, "train").when(self.is_test, test_label)


def ordered_splits(order: RowOrder, fractions: Sequence[float]) -> list[Split]:
    """Return one split per fraction: ``floor(size * fraction)`` training rows, then test rows."""
    return _split_after(
        order, [int(order.size * _share(fraction)) for fraction in fractions]
    )


def ordered_split(df: DataFrame, date: str, entity: str, fraction: float) -> Split:
    """Use the earliest ``fraction`` of rows, rounded down, for training. May split a date."""
    return ordered_splits(RowOrder.by_time(df, date, entity), [fraction])[0]


def random_holdout(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.05, seed: int = SEED
) -> Split:
    """Hold out a reproducible random ``fraction`` of rows, rounded up, as the test set."""
    order = RowOrder.shuffled(df, keys, seed)
    test_size = math.ceil(order.size * Fraction(str(_share(fraction))))
    return _split_after(order, [order.size - test_size])[0]


def time_series_folds(
    order: RowOrder, n_splits: int = 5, num_rows: int | None = None
) -> list[Split]:
    """Build expanding-window cross-validation folds with consecutive, equal-sized test sets.

    Only the first ``num_rows`` rows are used (all by default). Each fold tests on
    ``num_rows // (n_splits + 1)`` rows and trains on all preceding rows; the last test set ends at
    ``num_rows``. Returns no folds if there are too few rows for a test set.
    """
    if n_splits < 1:
        raise ValueError(f"n_splits must be at least 1, not {n_splits}")
    num_rows = order.size if num_rows is None else num_rows
    test_size = num_rows // (n_splits + 1)
    if test_size == 0:
        return []
    boundaries = range(num_rows - n_splits * test_size, num_rows + 1, test_size)
    predicates = order.before(*boundaries)
    return [
        Split(before_start, before_end & ~before_start, start, test_size)
        for start, before_start, before_end in zip(
            boundaries, predicates, predicates[1:]
        )
    ]


def holdout_fold_number(folds: Sequence[Split]) -> Column:
    """Return each row's one-based test fold number, or 0 for rows used only for training."""
    fold_number = F.when(folds[0].is_train if folds else F.lit(False), 0)
    for index, fold in enumerate(folds, start=1):
        fold_number = fold_number.when(fold.is_test, index)
    return fold_number


def with_folds(df: DataFrame, folds: Sequence[Split]) -> DataFrame:
    """Replicate each row for every ``fold`` that uses it, with its train/test ``role``."""
    test_fold = F.col("_tested_in")
    assigned = df.withColumn("_tested_in", holdout_fold_number(folds)).where(
        test_fold.isNotNull()
    )
    fold = F.explode(F.sequence(F.greatest(test_fold, F.lit(1)), F.lit(len(folds))))
    role = F.when(F.col("fold") == test_fold, "test").otherwise("train")
    return assigned.withColumn("fold", fold).select(
        "fold", *df.columns, role.alias("role")
    )


def _split_after(order: RowOrder, train_sizes: Sequence[int]) -> list[Split]:
    return [
        Split(is_train, ~is_train, size, order.size - size)
        for size, is_train in zip(train_sizes, order.before(*train_sizes))
    ]


def _share(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
    return fraction
