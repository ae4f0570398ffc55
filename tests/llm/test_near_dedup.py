"""Tests that MinHash estimates similarity and clustering matches an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from covercast.llm.components import connected_components
from covercast.llm.dart_minhash import Shingles
from covercast.llm.near_dedup import NearDeduplicator
from covercast.sources.scratch import create_small_df
from tests.comparison import run_cases_concurrently
from tests.llm.samples import (
    row_multiset,
    documents,
    edited,
    edge_case_documents,
    prose,
    reference_words,
)


def weights(text):
    words = reference_words((text or "").lower())
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def weighted_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in min(left, right, key=len)
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows):
    """Return each row's cluster as a set of row indices."""
    shingle_weights = [weights(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            b not in clusters[a]
            and weighted_jaccard(shingle_weights[a], shingle_weights[b]) >= 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    return clusters


def make_near_duplicate_rows():
    rng = random.Random(1)
    template = prose("template", 150)
    chain = prose("chain", 200)
    texts = [
        # Many variants of one template, with most pairs just below the similarity threshold.
        *(
            edited(template, *rng.sample(range(150), 1 + n % 4), mark=n)
            for n in range(120)
        ),
        # A chain of near duplicates whose endpoints have low similarity.
        *(edited(chain, *range(10, 10 + 15 * step, 5)) for step in range(12)),
        # Pairs exactly at the threshold, just below it, and differing only in case.
        *(
            " ".join(reference_words(prose("edge", 104))[:length])
            for length in (104, 84)
        ),
        *(
            " ".join(reference_words(prose("below", 104))[:length])
            for length in (104, 83)
        ),
        prose("case", 50),
        prose("case", 50).upper(),
        # Distinct documents that share boilerplate.
        *(f"{prose(n, 40)} {prose('licence', 80)}" for n in range(40)),
        *[prose("copied", 70)] * 30,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


ROWS = make_near_duplicate_rows()
SETTINGS = {
    "default": NearDeduplicator(),
    "tiny tiles": NearDeduplicator(crowd=3, block_bytes=6000),
}


@pytest.fixture(scope="module")
def results(spark):
    docs = documents(spark, ROWS)
    empty_df = documents(spark, [])
    actions = {
        **{
            name: lambda d=deduplicator: d.classes(docs)
            for name, deduplicator in SETTINGS.items()
        },
        "dropped": lambda: NearDeduplicator().drop(docs),
        "no classes": lambda: NearDeduplicator().classes(empty_df),
        "nothing kept": lambda: NearDeduplicator().drop(empty_df),
    }
    return run_cases_concurrently(lambda name: actions[name]().collect(), actions)


@pytest.fixture(scope="module")
def expected():
    """Return (document ID, smallest ID in its cluster, cluster size) for each row."""
    ids = [doc_id for doc_id, _ in ROWS]
    return [
        (
            doc_id,
            min((ids[n] for n in members if ids[n] is not None), default=None),
            len(members),
        )
        for doc_id, members in zip(ids, brute_force_clusters(ROWS))
    ]


@pytest.mark.parametrize("name", SETTINGS)
def test_clusters_match_brute_force(results, expected, name):
    actual = results[name].result()
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_drop_keeps_one_complete_row_per_cluster(results, expected):
    deduplicated = results["dropped"].result()
    cluster_counts = Counter()
    for _, cluster_id, size in expected:
        cluster_counts[cluster_id] += 1 / size
    assert Counter(row.doc_id for row in deduplicated) == {
        doc_id: round(n) for doc_id, n in cluster_counts.items()
    }
    assert all(
        row[:2] in ROWS and (row.digest, row.id) == ("digest", "id")
        for row in deduplicated
    )


def test_star_cluster_and_shared_boilerplate_skip_tiling(spark):
    tile_counts = []

    class SpyDeduplicator(NearDeduplicator):
        def _tiles(self, members):
            tile_counts.append(super()._tiles(members).count())
            return super()._tiles(members)

    # Each copy is a near duplicate of the original, but not of most other copies.
    rng = random.Random(5)
    original = prose("original", 150)
    copies = [edited(original, *rng.sample(range(150), 2), mark=n) for n in range(600)]
    boilerplate_texts = [f"{prose(n, 30)} {prose('licence', 90)}" for n in range(600)]
    clusters_df = SpyDeduplicator(crowd=3).classes(
        documents(spark, enumerate([*copies, original, *boilerplate_texts]))
    )

    assert row_multiset(clusters_df, "class_size") == {(601,): 601, (1,): 600}
    assert tile_counts == [0]


def test_empty_input_returns_no_rows(results):
    assert results["no classes"].result() == results["nothing kept"].result() == []


PAIRS = [
    (prose(1, 300), edited(prose(1, 300), 20, 90, 170, 250)),
    (prose(2, 12), edited(prose(2, 12), 0)),
    (f"{prose(3, 20)} " * 9, f"{prose(3, 20)} " * 2),
    (prose(4, 5000), prose(4, 5000) + " " + prose(5, 5000)),
    (prose(6, 50), prose(7, 50)),
    ("", ""),
]


def make_shingles(texts):
    return Shingles([text.encode() for text in texts], 5)


def test_signature_match_rate_approximates_weighted_jaccard():
    left_signatures, right_signatures = (
        make_shingles(texts).signatures(4000) for texts in zip(*PAIRS)
    )
    similarities = [weighted_jaccard(*map(weights, pair)) for pair in PAIRS]
    np.testing.assert_allclose(
        (left_signatures == right_signatures).mean(axis=1), similarities, atol=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = [text for text, _ in PAIRS]
    unbatched = [make_shingles([text]).signatures(125)[0] for text in texts]
    np.testing.assert_array_equal(make_shingles(texts).signatures(125), unbatched)


def test_matrix_and_paired_similarities_match_weighted_jaccard():
    left_texts, right_texts = zip(*PAIRS)
    shingle_weights = [weights(text) for text in left_texts + right_texts]
    expected_matrix = np.array(
        [[weighted_jaccard(a, b) for b in shingle_weights] for a in shingle_weights]
    )
    np.testing.assert_allclose(
        make_shingles(left_texts + right_texts).similarity_matrix(), expected_matrix
    )
    paired_similarities = make_shingles(left_texts).similarity_to(
        make_shingles(right_texts)
    )
    np.testing.assert_allclose(
        paired_similarities, expected_matrix.diagonal(len(PAIRS))
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 199))]
    edges += [(301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    roots_df = connected_components(create_small_df(spark, edges, "a long, b long"))
    members = {0: range(1, 60), 100: range(101, 200), 301: (302, 303)}
    assert row_multiset(roots_df) == Counter(
        (node, root) for root in members for node in members[root]
    )
