"""Summary statistics of a measure per entity and weekday.

The input has one row per entity and day, so a group holds at most one value per calendar week.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.functions import alias_columns
from covercast.operators.quantiles import approx_quartiles

DOW = "dow"
COUNT = "count_observations"


def statistic_names(value: str) -> list[str]:
    """Return the column names for the min, mean, median, max and count of ``value``."""
    return [f"min_{value}", f"mean_{value}", f"median_{value}", f"max_{value}", COUNT]


def _statistic_aggregates(
    name: str, value: Column, rank_error: float | None = None
) -> dict[str, Column]:
    median = (
        F.median(value)
        if rank_error is None
        else approx_quartiles(value, rank_error)[1]
    )
    aggregates = [F.min(value), F.avg(value), median, F.max(value), F.count(value)]
    return dict(zip(statistic_names(name), aggregates))


def weekday_profile(
    df: DataFrame, entity: str, date: str, value: str, rank_error: float | None = None
) -> DataFrame:
    """Aggregate statistics per entity and weekday. Set ``rank_error`` for an approximate median.

    Each group has few values, spread across about as many partitions, so partial aggregates for an
    exact median would be larger than the input rows. The exact path therefore repartitions first.
    """
    values_df = df.select(entity, F.weekday(date).alias(DOW), value)
    input_df = values_df.repartition(entity, DOW) if rank_error is None else values_df
    return input_df.groupBy(entity, DOW).agg(
        *alias_columns(_statistic_aggregates(value, F.col(value), rank_error))
    )


def entity_weekday_grid(df: DataFrame, entity: str) -> DataFrame:
    """Return seven rows for each distinct entity, one per weekday."""
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6)))
    return df.select(entity).distinct().withColumn(DOW, weekdays)


def join_profile(df: DataFrame, profile: DataFrame, entity: str) -> DataFrame:
    """Left-join profile statistics on entity and ``dow``. Unmatched rows get nulls."""
    return df.join(profile, [entity, DOW], "left")


def with_weekday_profile(
    df: DataFrame,
    entity: str,
    date: str | None,
    value: str,
    fit_on: Column | None = None,
) -> DataFrame:
    """Add entity and weekday statistics to every row, using one shuffle and no join.

    Only rows matching ``fit_on`` contribute, which prevents test data from leaking into features.
    If no rows in a group match, all five statistics are null. If ``date`` is None, the existing
    ``dow`` column is used, and input already sorted by entity and ``dow`` is not sorted again.
    """
    return with_weekday_profiles(df, entity, date, value, {"": fit_on})


def with_weekday_profiles(
    df: DataFrame,
    entity: str,
    date: str | None,
    value: str,
    filters: Mapping[str, Column | None],
) -> DataFrame:
    """Compute :func:`with_weekday_profile` for multiple conditions in a single pass.

    ``filters`` maps each output column prefix to its ``fit_on`` condition.
    """
    weekday_window = Window.partitionBy(entity, DOW)
    masked_values = {}
    statistics = {}
    for prefix, fit_on in filters.items():
        masked_col = f"_{prefix}fitted"
        masked_values[masked_col] = (
            F.col(value) if fit_on is None else F.when(fit_on, F.col(value))
        )
        for name, aggregate in _statistic_aggregates(value, F.col(masked_col)).items():
            statistics[prefix + name] = aggregate.over(weekday_window)
    return (
        (df.withColumn(DOW, F.weekday(date)) if date else df)
        .withColumns(masked_values)
        .withColumns(statistics)
        .withColumns(
            {prefix + COUNT: F.nullif(prefix + COUNT, F.lit(0)) for prefix in filters}
        )
        .drop(*masked_values)
    )
