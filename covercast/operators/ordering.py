"""Global row indexing without moving all rows to a single partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import SEED
from covercast.functions import ColumnOrName
from covercast.sources.scratch import materialize

POSITION = "position"

# Maximum rows an operator may process in one task. Larger inputs use a range-partitioned sort.
ONE_TASK_ROWS = 50_000

# ``monotonically_increasing_id`` stores the row number in these low bits, the partition ID above.
_ROW_BITS = 33


class IndexedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    size: int


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: str | None = None
) -> IndexedRows:
    """Add a zero-based row index. The ordering must have no ties.

    Rows are range-partitioned on the full sort key, so a high-volume date spans multiple tasks. The
    result is materialized because recomputing it would sample different range boundaries. Each
    index is the row's number within its partition plus the sizes of all preceding partitions.

    ``within`` names a low-cardinality column; the index restarts for each of its values.
    """
    keys = [within, *order_by] if within else list(order_by)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    with_ids = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "ordered"
    )
    position, num_rows = _position_from_ids(
        with_ids, F.col(within) if within else F.lit("all")
    )
    return IndexedRows(with_ids.select(*df.columns, position.alias(POSITION)), num_rows)


def _position_from_ids(df: DataFrame, group: Column) -> tuple[Column, int]:
    """Return a consecutive per-group index derived from ``_id``, and the total row count."""
    partition = F.shiftright("_id", _ROW_BITS).cast("int")
    stats = (
        df.groupBy(group, partition)
        .agg(F.min("_id").alias("first"), F.count("*"))
        .collect()
    )

    num_rows = 0
    partition_offsets = [0]
    group_offsets = {}
    for group_value, partition_id, _, count in sorted(stats, key=lambda row: row.first):
        partition_offsets += [num_rows] * (partition_id + 1 - len(partition_offsets))
        group_offsets.setdefault(group_value, num_rows)
        num_rows += count

    partition_offset = F.expr(f"array({', '.join(map(str, partition_offsets))})")[
        partition
    ]
    position = partition_offset + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    for group_value, offset in group_offsets.items():
        position -= F.when(group.eqNullSafe(group_value), offset).otherwise(0)
    return position, num_rows


def shuffle_key(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudorandom sort key that depends only on the seed and the row's keys."""
    return F.xxhash64(F.lit(seed), *keys)


def seeded_shuffle(df: DataFrame, keys: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add each row's ``position`` in a seeded random order, independent of input partitioning."""
    return add_row_index(df, [shuffle_key(keys, seed), *keys]).rows


def preview(
    df: DataFrame,
    order_by: Sequence[str],
    page_size: int = 5,
    offsets: Sequence[int] = (0,),
) -> DataFrame:
    """Return ``page_size`` rows starting at each offset, with ``page_offset`` and ``position``.

    The first n rows fall within the first n values of the leading sort key, which must not be null.
    Pages near the start filter on those values to avoid a full sort.
    """
    limit = max(offsets) + page_size
    if limit <= ONE_TASK_ROWS:
        leading_key = order_by[0]
        first_values = (
            df.select(leading_key).distinct().orderBy(leading_key).limit(limit)
        )
        candidates = df.where(
            F.col(leading_key) <= first_values.agg(F.max(leading_key)).scalar()
        )
        indexed_df = _add_row_index_small(
            candidates.orderBy(*order_by).limit(limit), order_by
        )
    else:
        indexed_df = add_row_index(df, order_by).rows
    page_offset = F.explode(F.lit(list(offsets)).cast("array<bigint>")).alias(
        "page_offset"
    )
    paged_df = indexed_df.select(page_offset, POSITION, *df.columns)
    return paged_df.where(
        (F.col(POSITION) - F.col("page_offset")).between(0, page_size - 1)
    )


def _add_row_index_small(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position`` to a DataFrame small enough to sort as a single array."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    sorted_df = df.agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
    indexed_df = sorted_df.select(F.posexplode("rows").alias(POSITION, "row"))
    return indexed_df.select("row.*", F.col(POSITION).cast("bigint"))
