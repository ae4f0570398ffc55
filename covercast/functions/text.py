"""Column expressions for forecast IDs and other strings. Whitespace and case are preserved."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, as_column
from covercast.functions.dates import DATE_PATTERN


def extract_forecast_date(forecast_id: ColumnOrName) -> Column:
    """Extract the date from an ID such as ``air_00ab_2025-04-23``, or null if it is malformed.

    A well-formed ID has three ``_``-separated tokens and ends with a valid date.
    """
    matches_format = as_column(forecast_id).rlike(rf"\A[^_]*+_[^_]*+_{DATE_PATTERN}\z")
    return F.when(
        matches_format, F.substring_index(forecast_id, "_", -1).try_cast("date")
    )


def extract_store_id(forecast_id: ColumnOrName) -> Column:
    """Extract the store ID (the first two tokens) from a well-formed forecast ID."""
    return F.substring_index(forecast_id, "_", 2)


def make_forecast_id(store_id: ColumnOrName, date: ColumnOrName) -> Column:
    """Build a forecast ID from a store ID and a date."""
    return F.concat(store_id, F.lit("_"), as_column(date).cast("string"))


def first_token(text: ColumnOrName) -> Column:
    """Return the text before the first ASCII space, or the whole string if there is none.

    For an area name, this is the prefecture.
    """
    return F.substring_index(text, " ", 1)


def concat_distinct(
    text: ColumnOrName, separator: str = ",", over: WindowSpec | None = None
) -> Column:
    """Aggregate the distinct values of a small group or window into a sorted, delimited string."""
    values = F.collect_set(text) if over is None else F.collect_set(text).over(over)
    return F.array_join(F.sort_array(values), separator)
