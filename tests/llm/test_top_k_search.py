"""Tests that histogram-based top-k selection matches a full sort of all scores."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covercast.llm.top_k_search import HistogramSearch, quantize
from covercast.sources.scratch import create_small_df
from tests.llm.samples import row_multiset, with_conflicting_columns


def table(spark, rows, partitions=4):
    vectors_df = create_small_df(spark, rows, "vec_id long, vector array<long>")
    conflicting_columns = dict.fromkeys(
        ["query", "length", "bin", "query_id"], F.lit("x")
    )
    return with_conflicting_columns(vectors_df, partitions).withColumns(
        conflicting_columns
    )


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (n, tuple(v))
            for n, v in rows
            if n is not None and v is not None and None not in v
        ]

    for query_id, query in set(drop_nulls(queries)):
        others = [(n, vector) for n, vector in drop_nulls(candidates) if n != query_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), n) for n, vector in others
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def vectors(max_value):
    """Return random vectors, a third of them identical, plus edge cases."""
    rng = random.Random(max_value)

    def random_vector():
        return [rng.randint(-max_value, max_value) for _ in range(6)]

    rows = [
        (n, [max_value] * 6 if n % 3 == 0 else random_vector()) for n in range(-50, 250)
    ]
    rows += [
        (300, None),
        (305, [1, None]),
        (310, []),
        (315, [0] * 6),
        (None, [max_value] * 6),
    ]
    return rows + [
        (320, [max_value]),
        (325, [1] * 500),
        *[(330, random_vector())] * 3,
        (330, random_vector()),
    ]


@pytest.mark.parametrize(
    "search, size",
    [
        (HistogramSearch(), 256),
        (HistogramSearch(k=7, bin_bits=2), 2),
        (HistogramSearch(k=1, block_bytes=100_000), 256),
        (HistogramSearch(k=3, bin_bits=16), 1_200_000_000),
        (HistogramSearch(k=150, bin_bits=1), 1_200_000_000),
    ],
    ids=[
        "usual",
        "few bins and many ties",
        "several blocks",
        "beyond floating point",
        "halving",
    ],
)
def test_top_k_matches_brute_force(spark, set_conf, search, size):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    rows = vectors(size)
    queries = [row for row in rows if (row[0] or 0) % 5 == 0]
    result_df = search.search(table(spark, queries), table(spark, rows))
    assert row_multiset(result_df) == Counter(
        brute_force_top_k(queries, rows, search.k)
    )


def test_resolved_queries_are_not_rescored(spark, monkeypatch):
    original_chosen_bins = HistogramSearch._chosen_bins
    open_query_counts = []

    def spy_chosen_bins(search, rows, queries, ranges):
        open_query_counts.append(len(ranges.open()))
        return original_chosen_bins(search, rows, queries, ranges)

    monkeypatch.setattr(HistogramSearch, "_chosen_bins", spy_chosen_bins)
    separated = (100, [1, 0, 0])
    tied = (101, [0, 1, 0])
    nearly_tied = (102, [0, 0, 1])
    rows = [(n, [n << 36, 1 << 40, (1 << 40) + n]) for n in range(12)]
    result_df = HistogramSearch().search(
        table(spark, [separated, tied, nearly_tied]), table(spark, rows)
    )
    assert row_multiset(result_df) == Counter(
        brute_force_top_k([separated, tied, nearly_tied], rows, 5)
    )
    assert open_query_counts == [3, 1]


def test_scores_beyond_float_precision_are_ranked_exactly(spark):
    rows = [(0, [2**31, 1]), *((n, [2**30, n % 4]) for n in range(1, 9))]
    result_df = HistogramSearch(k=2).search(table(spark, rows[:1]), table(spark, rows))
    assert sorted(result_df.collect()) == [(0, 1, 3, 2**61 + 3), (0, 2, 7, 2**61 + 3)]


def test_raises_on_int64_score_overflow(spark):
    df = table(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        HistogramSearch().search(df, df)


@pytest.mark.parametrize(
    "queries, candidates",
    [
        ([(0, [1])], [(0, [1]), (1, [-5]), (2, [3])]),
        ([(0, [1])], [(0, [1])]),
        ([(0, [])], [(1, [])]),
        ([(0, [1])], []),
        ([], [(0, [1])]),
    ],
)
def test_returns_all_candidates_when_fewer_than_k(spark, queries, candidates):
    result_df = HistogramSearch().search(
        table(spark, queries), table(spark, candidates)
    )
    assert row_multiset(result_df) == Counter(brute_force_top_k(queries, candidates, 5))


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    cases = [([0.5, -0.001, 0.0039], [128, -1, 0]), ([], []), (None, None)]
    cases += [
        ([1.0, invalid_value], None)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    df = create_small_df(
        spark, [(vector,) for vector, _ in cases], "embedding array<float>"
    )
    assert df.select(quantize("embedding")).collect() == [
        (expected,) for _, expected in cases
    ]
