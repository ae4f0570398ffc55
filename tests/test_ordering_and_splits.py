"""Tests that row indexes, shuffles and splits match a reference sort under any partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from covercast.operators import ordering, splits
from covercast.plans.history import splits as jobs
from tests.comparison import query_rows
from tests.sample_data import day


def make_store_days(spark, num_rows):
    """Create a DataFrame of ``num_rows`` rows in time order, with three stores per day."""
    rows = [(day(i // 3), "abc"[i % 3], i) for i in range(num_rows)]
    return spark.createDataFrame(rows, "day date, store string, place int")


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-25_000, 200), st.sampled_from("aB🍜＊")), max_size=40
    )
)
def test_every_cutoff_matches_sorted_order(spark, keys):
    rows = [(day(offset), store) for offset, store in keys]
    sorted_keys = sorted(set(rows))
    df = spark.createDataFrame(rows, "day date, store string")
    order = splits.RowOrder.by_time(df, "day", "store")
    cutoffs = range(len(sorted_keys) + 1)

    assert order.size == len(sorted_keys)
    for *key, before in df.withColumn(
        "before", F.array(order.before(*cutoffs))
    ).collect():
        assert before == [sorted_keys.index(tuple(key)) < cutoff for cutoff in cutoffs]


def test_first_day_per_store_is_excluded_in_a_single_scan(spark):
    days = {
        "a": [-25_000, 0, 0, 1, 200],
        "b": list(range(0, 130, 9)),
        "c": [7],
        "d": [70, 70, 71],
    }
    rows = [
        (day(offset), store) for store, offsets in days.items() for offset in offsets
    ]
    later_keys = sorted({key for key in rows if key[0] > day(min(days[key[1]]))})
    df = spark.createDataFrame(rows, "day date, store string")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    order = splits.RowOrder.after_first_days(
        df.mapInArrow(count_rows, df.schema), "day", "store"
    )
    cutoffs = range(len(later_keys) + 1)
    flagged_rows = df.withColumn("before", F.array(order.before(*cutoffs))).collect()

    assert (order.size, rows_read.value) == (len(later_keys), len(rows))
    before = {row[:2]: row.before for row in flagged_rows}
    assert all(
        before[key] == [i < cutoff for cutoff in cutoffs]
        for i, key in enumerate(later_keys)
    )


def test_row_index_distributes_skewed_date_across_tasks(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).withColumn("day", F.greatest(F.col("id") - 3000, F.lit(0)))
    indexed = ordering.add_row_index(df.repartition(5), ["day", "id"])

    assert indexed.size == 4000
    assert indexed.rows.where("id <> position").isEmpty()
    rows_per_file = indexed.rows.groupBy(F.input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 1000


def test_row_index_restarts_per_group_when_groups_span_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).withColumn("kind", F.lit(["🍜", "＊", None])[F.col("id") % 3])
    assert (
        ordering.add_row_index(df, ["id"], "kind")
        .rows.where("position <> id div 3")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows, fraction, train", [(90, 0.7, 62), (10, 0, 0), (10, 1, 10)]
)
def test_ordered_split_rounds_down_in_double_precision(spark, rows, fraction, train):
    df = make_store_days(spark, rows)
    split = splits.ordered_split(df, "day", "store", fraction)
    assert (split.train_rows, split.test_rows) == (train, rows - train)
    assert [row.place for row in df.where(split.is_train).collect()] == list(
        range(train)
    )


def test_ordered_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.ordered_split(make_store_days(spark, 3), "day", "store", 70)


def test_folds_use_expanding_window_followed_by_test_block(spark):
    df = make_store_days(spark, 20)
    folds = splits.time_series_folds(splits.RowOrder.by_time(df, "day", "store"))
    assert sorted(
        splits.with_folds(df, folds).select("fold", "place", "role").collect()
    ) == [
        (fold, position, "train" if position < test_start else "test")
        for fold, test_start in enumerate([5, 8, 11, 14, 17], start=1)
        for position in range(test_start + 3)
    ]


def test_too_few_rows_yield_no_folds(spark):
    df = make_store_days(spark, 5)
    folds = splits.time_series_folds(splits.RowOrder.by_time(df, "day", "store"))
    assert splits.with_folds(df, folds).isEmpty()


@pytest.mark.parametrize("rows, held_out", [(0, 0), (1, 1), (20, 1), (21, 2), (60, 3)])
def test_holdout_is_tail_of_shuffled_order(spark, rows, held_out):
    df = make_store_days(spark, rows)
    keys = ["store", "day"]
    test_df = ordering.seeded_shuffle(df, keys).where(
        splits.random_holdout(df, keys).is_test
    )
    assert sorted(row.position for row in test_df.collect()) == list(
        range(rows - held_out, rows)
    )


def test_shuffle_depends_on_seed_and_not_on_partitioning(spark):
    df = make_store_days(spark, 200)
    keys = ["store", "day"]
    baseline = sorted(ordering.seeded_shuffle(df, keys).collect())
    assert (
        sorted(ordering.seeded_shuffle(df.repartition(7), keys).collect()) == baseline
    )
    assert sorted(ordering.seeded_shuffle(df, keys, seed=1).collect()) != baseline


def test_shuffled_history_is_uncorrelated_with_date_and_store(spark, supplied):
    pdf = jobs.seeded_shuffle(spark, supplied).toPandas()
    [(num_rows,)] = query_rows(supplied, "SELECT count(*) FROM observations")
    assert sorted(pdf.position) == list(range(num_rows))
    for keys in (["visit_date", "air_store_id"], ["air_store_id", "visit_date"]):
        correlation = np.corrcoef(pdf.sort_values(keys).position, np.arange(num_rows))[
            0, 1
        ]
        assert abs(correlation) <= 5 / math.sqrt(num_rows)


def test_history_holdout_is_unbiased_across_dates_and_stores(spark, supplied):
    pdf = jobs.random_holdout(spark, supplied).toPandas()
    [(num_rows,)] = query_rows(supplied, "SELECT count(*) FROM observations")
    holdout_size = math.ceil(num_rows / 20)
    assert Counter(pdf.role) == {
        "train": num_rows - holdout_size,
        "validation": holdout_size,
    }
    for key in ("visit_date", "air_store_id"):
        first_half = Counter(pdf.sort_values(key).role[: num_rows // 2])
        assert 0.35 <= first_half["validation"] / holdout_size <= 0.65
