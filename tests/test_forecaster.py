"""Tests for the catalog caching and materialized history used by forecasting jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from covercast import Catalog
from covercast.session import run_concurrently
from covercast.sources.forecasts import read_forecast
from covercast.sources.scratch import materialize


def test_concurrent_jobs_share_cached_catalog_result(spark, messy):
    catalog, build_calls = Catalog(spark, messy), []

    def build(source):
        build_calls.append(source)
        return materialize(source.requests(), "requests")

    results = run_concurrently(spark, [lambda: catalog.once(build)] * 4)
    assert build_calls == [catalog] and all(df is results[0] for df in results)


def test_materialized_history_avoids_shuffle_and_is_invalidated_by_table_replacement(
    spark, messy
):
    catalog = Catalog(spark, messy)
    materialized = catalog.with_stored_history()
    assert materialized.with_stored_history() is materialized
    assert sorted(materialized.observations().collect()) == sorted(
        catalog.observations().collect()
    )
    assert (
        "Exchange"
        not in materialized.observations()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    emptied = materialized.replacing(
        air_visit_data=catalog["air_visit_data"].where(F.lit(False))
    )
    assert emptied.observations().isEmpty()
