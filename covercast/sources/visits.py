"""Validate and deduplicate reported visitor counts to produce observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_ID, STORE_DATE_KEY, VISITORS


def has_valid_count() -> Column:
    """Return a predicate that checks the visitor count is non-null and non-negative."""
    return F.col(VISITORS).isNotNull() & (F.col(VISITORS) >= 0)


def observations(visits: DataFrame) -> DataFrame:
    """Deduplicate visits, keeping the maximum valid count per store and date.

    Partial aggregation collapses any number of duplicates before the shuffle, and the result is
    partitioned for joins on store and date. Each store then has at most one row per calendar day,
    which bounds the size of every downstream per-store group and window.
    """
    # Joins would infer these null filters on only some branches, preventing exchange reuse.
    valid_df = visits.where(
        has_valid_count() & F.isnotnull(STORE_ID) & F.isnotnull(DATE)
    )
    return valid_df.groupBy(STORE_DATE_KEY).agg(F.max(VISITORS).alias(VISITORS))
