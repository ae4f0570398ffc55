"""Exact incremental statistics using mergeable histograms that support retractions.

A histogram is an array of (``value``, ``rows``) structs holding the row count of each distinct
value, in ascending order. It suits low-cardinality groups, such as a store's visitor counts on one
weekday.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.operators.profiles import statistic_names

HISTOGRAM = "histogram"


def histogram_delta(old: Column, new: Column) -> Column:
    """Build a delta histogram that retracts ``old`` and adds ``new``. Either may be null."""
    entries = [(old, -1), (new, 1)]
    return F.array(
        [F.struct(v.alias("value"), F.lit(n).alias("rows")) for v, n in entries]
    )


def merge_histograms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the ``histogram`` column per key, dropping values whose counts sum to zero.

    The merge is commutative and associative. Each key has few entries, spread across about as many
    partitions, so the data is repartitioned by key before aggregating.
    """
    entries = (
        df.repartition(*keys)
        .select(*keys, F.inline(HISTOGRAM))
        .where("value IS NOT NULL")
    )
    counts = entries.groupBy(*keys, "value").agg(F.sum("rows").alias("rows"))
    nonzero_entry = F.when(F.col("rows") != 0, F.struct("value", "rows"))
    return counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(nonzero_entry)).alias(HISTOGRAM)
    )


def histogram_statistics(name: str) -> dict[str, Column]:
    """Return min, mean, interpolated median, max and count expressions over ``histogram``."""
    values = F.col(HISTOGRAM)["value"]
    zero = F.lit(0).cast("bigint")
    count = F.aggregate(HISTOGRAM, zero, lambda acc, entry: acc + entry.rows)
    sums = F.transform(HISTOGRAM, lambda entry: entry.value.cast("double") * entry.rows)
    mean = F.try_divide(F.aggregate(sums, F.lit(0.0), lambda acc, x: acc + x), count)
    low, high = (_value_at_rank(F.floor(n / 2)) for n in (count - 1, count))
    statistics = [
        F.array_min(values),
        mean,
        low / 2 + high / 2,
        F.array_max(values),
        count,
    ]
    return dict(zip(statistic_names(name), statistics))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a zero-based rank among the observations counted in ``histogram``."""

    def make_state(remaining: Column, value: Column) -> Column:
        return F.struct(remaining.alias("to_go"), value.cast("double").alias("value"))

    def update_state(acc: Column, entry: Column) -> Column:
        next_state = make_state(acc.to_go - entry.rows, entry.value)
        return F.when(acc.to_go < 0, acc).otherwise(next_state)

    return F.aggregate(HISTOGRAM, make_state(rank, F.lit(None)), update_state).value
