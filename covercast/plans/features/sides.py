"""Union of the history and the forecast horizon, so that both share the same feature code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import STORE_DATE_KEY, VISITORS


def history_rows(observations: DataFrame) -> DataFrame:
    """Label observed store-days as ``history``, keeping their visitor counts."""
    return observations.select(
        F.lit("history").alias("side"), *STORE_DATE_KEY, VISITORS
    )


def horizon_rows(requests: DataFrame) -> DataFrame:
    """Label requested store-days as ``horizon``, with null visitor counts."""
    null_visitors = F.lit(None).cast("bigint").alias(VISITORS)
    return requests.select(
        F.lit("horizon").alias("side"), *STORE_DATE_KEY, null_visitors
    )


def union_history_and_horizon(
    observations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Union observed and requested store-days, labeled by ``side``.

    The small requests table is repartitioned to match the observations, so that the union can be
    joined on store and date without another shuffle.
    """
    return history_rows(observations).union(
        horizon_rows(requests).repartition(*STORE_DATE_KEY)
    )


def is_history() -> Column:
    """Return a predicate that matches the observations in a feature table."""
    return F.col("side") == "history"
