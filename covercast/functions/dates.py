"""Calendar features, lead times and day types, all independent of the session time zone."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, as_column

# Saturday and Sunday. Days of the week are numbered from Monday = 0 throughout the library.
WEEKEND_DAYS = (5, 6)

# Date and timestamp formats used in files and IDs, and the regexes that validate them.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``.

    Invalid strings return null, or fail the job if ``strict`` is set.
    """
    text = as_column(text)
    parsed = F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
    if not strict:
        return parsed
    error = F.raise_error(
        F.concat(F.lit(f"not a time in the form {TIMESTAMP_FORMAT}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, error))


def truncate_to_date(ts: ColumnOrName) -> Column:
    """Return the date part of a timezone-naive timestamp."""
    return as_column(ts).cast("date")


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Extract ``dow``, ``year`` and ``month`` from a date."""
    return {"dow": F.weekday(date), "year": F.year(date), "month": F.month(date)}


def timestamp_parts(
    ts: ColumnOrName, prefix: str, iso_week: bool = False
) -> dict[str, Column]:
    """Extract year, month, day of year, day of week, hour and optionally ISO week.

    The results are keyed as ``<prefix>_<part>``.
    """
    extractors = {
        "year": F.year,
        "month": F.month,
        "doy": F.dayofyear,
        "dow": F.weekday,
        "hour": F.hour,
    }
    if iso_week:
        extractors["week"] = F.weekofyear
    return {f"{prefix}_{name}": extract(ts) for name, extract in extractors.items()}


def month_key(date: ColumnOrName) -> Column:
    """Return a key for the month within its decade, such as 504 for April 2025.

    This caps partition key cardinality at 120, even with outlier dates.
    """
    return F.pmod(F.year(date), 10) * 100 + F.month(date)


def day_name(dow: ColumnOrName) -> Column:
    """Return the full English name for a day-of-week index."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return F.lit(names)[as_column(dow)]


def lead_days(visit_at: ColumnOrName, reserved_at: ColumnOrName) -> Column:
    """Return the calendar days from reservation to visit, which may be negative.

    For example, 23:00 to 01:00 the next day counts as one day.
    """
    return F.datediff(truncate_to_date(visit_at), truncate_to_date(reserved_at))


def lead_time_hours(visit_at: ColumnOrName, reserved_at: ColumnOrName) -> Column:
    """Return the fractional wall-clock hours from reservation to visit, which may be negative."""
    seconds = (as_column(visit_at) - as_column(reserved_at)).cast("decimal(18, 6)")
    return seconds.cast("double") / 3600


def date_spine(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the dates in ``[start, end)``, or null if the range is empty."""
    start, end = as_column(start), as_column(end)
    return F.when(start < end, F.sequence(start, F.date_sub(end, 1)))


def weekend_flag(
    dow: ColumnOrName, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> Column:
    """Return 1 if the day of week is in ``weekend_days``, otherwise 0."""
    return as_column(dow).isin(*weekend_days).cast("int")


def non_workday_flag(
    holiday: ColumnOrName, weekend: ColumnOrName, how: Literal["or", "xor"] = "or"
) -> Column:
    """Return 1 if either flag is 1, otherwise 0. With ``"xor"``, a weekend holiday returns 0."""
    if how not in ("or", "xor"):
        raise ValueError(f"how must be 'or' or 'xor', not {how!r}")
    holiday = as_column(holiday) == 1
    weekend = as_column(weekend) == 1
    return (holiday | weekend if how == "or" else holiday != weekend).cast("int")


def day_kind(date: ColumnOrName, holiday: ColumnOrName) -> Column:
    """Classify a date as ``holiday``, ``weekend`` or ``workday``, in that order of precedence.

    A null holiday flag is treated as a non-holiday.
    """
    return (
        F.when(as_column(holiday) == 1, "holiday")
        .when(F.weekday(date).isin(*WEEKEND_DAYS), "weekend")
        .otherwise("workday")
    )
