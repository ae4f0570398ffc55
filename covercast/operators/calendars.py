"""Holiday calendar joins and date range filters."""

import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.functions.dates import date_spine, day_kind

DateLike = datetime.date | str | Column


def join_calendar(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join the calendar's columns to ``df`` on ``date_col``.

    The calendar has one row per day regardless of data volume, so it is always broadcast.
    """
    calendar_df = F.broadcast(calendar.withColumnRenamed("calendar_date", date_col))
    calendar_cols = [name for name in calendar_df.columns if name != date_col]
    return df.join(calendar_df, date_col, how).select(*df.columns, *calendar_cols)


def attach_holidays(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add ``holiday_flg``, which is null for dates missing from the calendar."""
    return join_calendar(
        df, calendar.select("calendar_date", "holiday_flg"), date_col, "left"
    )


def with_day_kind(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add ``day_kind``: ``holiday``, ``weekend`` or ``workday``."""
    day_kind_expr = day_kind(date_col, "holiday_flg").alias("day_kind")
    return attach_holidays(df, calendar, date_col).select(*df.columns, day_kind_expr)


def get_non_workdays(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Return every holiday and weekend day from the first to the last date in ``df``."""
    spine_df = df.agg(
        date_spine(F.min(date_col), F.date_add(F.max(date_col), 1)).alias("days")
    )
    days_df = with_day_kind(
        spine_df.select(F.explode("days").alias(date_col)), calendar, date_col
    )
    return days_df.where(F.col("day_kind") != "workday")


def filter_date_range(
    df: DataFrame, date_col: str, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Filter to dates between ``start`` and ``end``, inclusive. A null bound matches no rows."""
    return df.where(
        F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def filter_to_reference_dates(
    df: DataFrame, reference_df: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``df`` to the date range spanned by ``reference_df``, inclusive.

    The bounds are computed eagerly so that the scan of ``df`` can skip files outside the range.
    """
    start, end = reference_df.agg(
        F.min(date_col).cast("string"), F.max(date_col).cast("string")
    ).first()
    return filter_date_range(df, date_col, start, end)
