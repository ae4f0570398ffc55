"""Cross-sectional views across all entities on each date, computed in long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, alias_columns
from covercast.functions.text import concat_distinct
from covercast.operators.ordering import POSITION, add_row_index


def summary_stats(value: ColumnOrName) -> dict[str, Column]:
    """Return aggregates for ``mean``, ``max``, ``min``, sample ``stddev`` and ``range``."""
    return {
        "mean": F.avg(value),
        "max": F.max(value),
        "min": F.min(value),
        "stddev": F.stddev_samp(value),
        "range": F.max(value) - F.min(value),
    }


def top_entity(entity_col: str, value: Column) -> Column:
    """Aggregate to the entity with the highest non-null value, breaking ties by smallest id."""
    return bottom_entity(entity_col, -value)


def bottom_entity(entity_col: str, value: Column) -> Column:
    """Aggregate to the entity with the lowest non-null value, breaking ties by smallest id."""
    return F.min(
        F.when(value.isNotNull(), F.struct(value.alias("_value"), entity_col))
    )[entity_col]


def cross_section_stats(
    df: DataFrame, group_cols: Sequence[str], entity_col: str, value_col: str
) -> DataFrame:
    """Compute the ``entities`` count, :func:`summary_stats`, ``top`` and ``bottom`` per group."""
    return df.groupBy(*group_cols).agg(
        F.count(value_col).alias("entities"),
        *alias_columns(
            {
                f"{name}_{value_col}": statistic
                for name, statistic in summary_stats(value_col).items()
            }
        ),
        top_entity(entity_col, F.col(value_col)).alias("top"),
        bottom_entity(entity_col, F.col(value_col)).alias("bottom"),
    )


def get_daily_leaders(
    df: DataFrame, group_col: str, date_col: str, entity_col: str, value_col: str
) -> DataFrame:
    """Return the entities that rank first in their group on at least one date.

    Each row has the entity's ``days_led`` and ``first_date``, plus the group's ``all_leaders``
    list, whose length is bounded by the number of dates.
    """
    leaders_df = df.groupBy(group_col, date_col).agg(
        top_entity(entity_col, F.col(value_col)).alias(entity_col)
    )
    return (
        leaders_df.repartition(group_col)
        .groupBy(group_col, entity_col)
        .agg(F.count("*").alias("days_led"), F.min(date_col).alias("first_date"))
        .withColumn(
            "all_leaders",
            concat_distinct(entity_col, over=Window.partitionBy(group_col)),
        )
    )


def get_top_entities_by_peak(
    df: DataFrame, entity_col: str, value_col: str, top_n: int
) -> list[str]:
    """Return the ``top_n`` entities by descending maximum value, breaking ties by smallest id."""
    peaks_df = df.groupBy(entity_col).agg(F.max(value_col).alias("_peak"))
    return [
        row[entity_col]
        for row in peaks_df.orderBy(F.desc("_peak"), entity_col).take(top_n)
    ]


def pivot_by_entity(
    df: DataFrame,
    index_cols: Sequence[str],
    entity_col: str,
    value_col: str,
    columns: Mapping[str, str | None],
    order_by: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``index_cols`` key, with one value column per selected entity.

    ``columns`` maps output column names to entities. A cell with several non-null values takes the
    first by ``order_by``, or the minimum if no ordering is given.
    """

    def aggregate_entity(entity_id: str | None) -> Column:
        value = F.when(F.col(entity_col) == F.lit(entity_id), F.col(value_col))
        return (
            F.min_by(value, F.when(value.isNotNull(), F.col(order_by)))
            if order_by
            else F.min(value)
        )

    return df.groupBy(*index_cols).agg(
        *[
            aggregate_entity(entity_id).alias(name)
            for name, entity_id in columns.items()
        ]
    )


def dense_matrix(
    df: DataFrame, group_col: str, date_col: str, entity_col: str, value_col: str
) -> DataFrame:
    """Return all date-by-entity matrix cells per group, with ``row_index`` and ``column_index``.

    Cells without a value are null. There are few groups and the calendar bounds the number of dates
    in each, so the date arrays are broadcast and then exploded for every entity.
    """
    dates_df = df.groupBy(group_col).agg(
        F.sort_array(F.collect_set(date_col)).alias("_dates")
    )
    entities_df = add_row_index(
        df.select(group_col, entity_col).distinct(), [entity_col], within=group_col
    ).rows
    cells_df = entities_df.join(F.broadcast(dates_df), group_col).select(
        group_col, entity_col, POSITION, F.posexplode("_dates").alias("_row", date_col)
    )
    join_keys = [group_col, date_col, entity_col]
    return cells_df.join(df.select(*join_keys, value_col), join_keys, "left").select(
        *join_keys,
        F.col("_row").cast("bigint").alias("row_index"),
        F.col(POSITION).alias("column_index"),
        value_col,
    )
