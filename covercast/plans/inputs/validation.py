"""Input profiling and data quality checks for issues that would break or bias a forecast."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import HPG_STORE_ID, RESERVED_AT, STORE_ID, VISIT_AT
from covercast.functions import alias_columns
from covercast.functions.dates import truncate_to_date
from covercast.operators.calendars import attach_holidays
from covercast.operators.unions import union_with_label
from covercast.sources.catalog import Catalog, load_catalog
from covercast.sources.forecasts import decode_ids
from covercast.sources.schemas import FORECAST_INPUTS, InputError

# Join keys that must be unique. Duplicates would fan out visit or booking rows.
_UNIQUE_KEYS = [
    ("air_store_info", STORE_ID),
    ("hpg_store_info", HPG_STORE_ID),
    ("store_id_relation", STORE_ID),
    ("store_id_relation", HPG_STORE_ID),
    ("date_info", "calendar_date"),
]

_TOTAL_ROWS = "total_rows"


def describe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight inputs as views; return type, row, null and distinct counts per column."""
    catalog = load_catalog(spark, data_dir)
    catalog.create_views()
    return union_with_label(
        {name: _describe(catalog[name]) for name in FORECAST_INPUTS}, "table_name"
    )


def source_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check, per table.

    A schema mismatch or duplicate key makes every result unreliable, so those fail the job instead.
    Rows are aggregated per store before joining the store dimensions, so busy stores cause no skew.
    """
    catalog = load_catalog(spark, data_dir)
    require_unique_keys(catalog)
    visits, air_bookings, hpg_bookings = (
        _violations_by_store(catalog[name], catalog["date_info"])
        for name in ("air_visit_data", "air_reserve", "hpg_reserve")
    )
    hpg_bookings = _count_unmatched(
        hpg_bookings, catalog["store_id_relation"], "unlinked_store"
    )
    by_store = {
        "air_visit_data": _count_unmatched(
            visits, catalog["air_store_info"], "unknown_store"
        ),
        "air_reserve": _count_unmatched(
            air_bookings, catalog["air_store_info"], "unknown_store"
        ),
        "hpg_reserve": _count_unmatched(
            hpg_bookings, catalog["hpg_store_info"], "unknown_store"
        ),
        "sample_submission": _request_violations_by_store(catalog),
    }
    return union_with_label(
        {name: _sum_violations(counts) for name, counts in by_store.items()},
        "table_name",
    )


def require_unique_keys(catalog: Catalog) -> None:
    """Raise :class:`InputError` if a store, link or calendar table has a duplicate key."""
    keys = {
        f"{table}.{column}": catalog[table].select(
            F.col(column).cast("string").alias("value")
        )
        for table, column in _UNIQUE_KEYS
    }
    if (
        duplicate := union_with_label(keys, "key")
        .groupBy("key", "value")
        .count()
        .where("count > 1")
        .first()
    ):
        key, value, count = duplicate
        raise InputError(f"{key} must be unique, but has {value!r} {count} times")


def _describe(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def _violations_by_store(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count total rows and violations of each check per store in a visit or booking table."""
    store_col, visit_time_col, *_, visitors_col = df.columns
    checks = {
        "null_value": reduce(or_, map(F.isnull, df.columns)),
        "negative_count": F.col(visitors_col) < 0,
        "off_calendar": F.isnotnull("day") & F.isnull("holiday_flg"),
    }
    if RESERVED_AT in df.columns:
        checks["booked_after_visit"] = F.col(RESERVED_AT) > F.col(VISIT_AT)
    counts = {
        name: F.sum(F.when(condition, F.col("copies")))
        for name, condition in checks.items()
    }
    counts["repeated_row"] = F.sum(F.col("copies") - 1)

    deduplicated = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    with_date = deduplicated.withColumn("day", truncate_to_date(visit_time_col))
    by_store = attach_holidays(with_date, calendar, "day").groupBy(store_col)
    return by_store.agg(F.sum("copies").alias(_TOTAL_ROWS), *alias_columns(counts))


def _request_violations_by_store(catalog: Catalog) -> DataFrame:
    by_store = (
        decode_ids(catalog["sample_submission"])
        .groupBy(STORE_ID)
        .agg(F.count("*").alias(_TOTAL_ROWS))
        .withColumn("malformed_id", F.when(F.isnull(STORE_ID), F.col(_TOTAL_ROWS)))
    )
    return _count_unmatched(
        by_store, catalog.valid_visits().select(STORE_ID).distinct(), "no_history"
    )


def _count_unmatched(
    by_store: DataFrame, lookup: DataFrame, check_name: str
) -> DataFrame:
    """Count all of a store's rows as violations if its id (first column) is not in ``lookup``."""
    store_col = by_store.columns[0]
    joined = by_store.join(
        lookup.select(store_col, F.lit(True).alias("listed")), store_col, "left"
    )
    is_unmatched = F.isnotnull(store_col) & F.isnull("listed")
    return joined.withColumn(check_name, F.when(is_unmatched, F.col(_TOTAL_ROWS))).drop(
        "listed"
    )


def _sum_violations(by_store: DataFrame) -> DataFrame:
    count_cols = by_store.columns[1:]
    totals = by_store.agg(
        *[F.zeroifnull(F.sum(column)).alias(column) for column in count_cols]
    )
    violations = totals.unpivot(_TOTAL_ROWS, None, "check_name", "bad_rows")
    return violations.select("check_name", "bad_rows", _TOTAL_ROWS)
