"""Tests that cross-validation folds share one feature table with separate per-fold statistics."""

from collections import Counter

from pyspark.sql import functions as F

from covercast import Catalog
from covercast.plans.features import store_days
from covercast.plans.features.sides import history_rows
from tests.sample_data import day


def test_jointly_fitted_profiles_match_separately_fitted_profiles(spark, messy):
    catalog = Catalog(spark, messy)
    history_df = history_rows(catalog.observations())
    categories = store_days.fit_categories(catalog)
    features_df = store_days.build_base_features(history_df, catalog, categories)
    train_filters = {f"before_{n}_": F.col("visit_date") < day(n) for n in (3, 20)}
    profiled_df = store_days.with_fitted_profiles(features_df, train_filters)
    for prefix, train_filter in train_filters.items():
        expected = store_days.with_fitted_profile(features_df, train_filter).collect()
        assert Counter(
            store_days.with_selected_profile(profiled_df, prefix).collect()
        ) == Counter(expected)
