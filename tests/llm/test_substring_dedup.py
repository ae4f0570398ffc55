"""Tests that substring deduplication anchored at a quarter of positions matches brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from covercast.llm.substring_dedup import SubstringDeduplicator
from tests.llm.samples import (
    row_multiset,
    documents,
    edited,
    edge_case_documents,
    prose,
    reference_words,
)


def brute_force_dedup(rows, window_size):
    def sliding_windows(words):
        return [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        passage
        for _, text in rows
        for passage in sliding_windows(reference_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = reference_words(text)
        starts = [
            n for n, passage in enumerate(sliding_windows(words)) if counts[passage] > 1
        ]
        removed = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected[doc_id, deduplicated_text, len(words), len(removed)] += 1
    return expected


def run_dedup(deduplicator, spark, rows, partitions):
    result_df = deduplicator.remove(documents(spark, rows, partitions))
    return row_multiset(result_df, "doc_id", "text", "n_words", "n_removed")


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_duplicates_at_any_offset_unless_shorter_than_window(spark, partitions):
    texts = [
        "".join(f"{side}{a}_{b}_{length}_{n} " for n in range(offset))
        + prose((a, b, length), length)
        + f" end{side}" * (a % 3)
        for a in range(21)
        for b in range(21)
        for length in (34, 35)
        for side, offset in (("x", a), ("y", b))
    ]
    texts += [
        "echo " * 35,
        "ring " * 36,
        f"{prose('twice', 40)} between {prose('twice', 40)}",
        prose("spacing", 50),
        "\t\n".join(reference_words(prose("spacing", 50))),
        *(
            edited(prose("edited", 400), position)
            for position in (0, 30, 34, 35, 200, 399)
        ),
        *(f"{prose(n, n)} {prose('hot', 60)} {prose(-n, 30)}" for n in range(60)),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert run_dedup(
        SubstringDeduplicator(), spark, rows, partitions
    ) == brute_force_dedup(rows, 35)


def test_dense_repeats_in_two_word_vocabulary_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    deduplicator = SubstringDeduplicator(window=14, period=7, cover=(0, 1, 3))
    assert run_dedup(deduplicator, spark, rows, 8) == brute_force_dedup(rows, 14)


def test_reports_removed_ranges(spark):
    passage = prose("passage", 40)
    rows = [(1, f"{passage} a b {passage} c"), (2, "short")]
    result = (
        SubstringDeduplicator()
        .remove(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in result] == [[(0, 40), (42, 82)], []]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDeduplicator().remove(documents(spark, [])).collect() == []


def test_rejects_settings_that_could_miss_matches():
    with pytest.raises(ValueError, match="no difference cover"):
        SubstringDeduplicator(cover=(0, 1, 4, 14))
    with pytest.raises(ValueError, match="at least as long"):
        SubstringDeduplicator(window=20)


def test_documents_with_null_ids_stay_distinct_on_hash_collision(spark):
    words = F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda n: F.concat_ws("x", "id", n)
    )
    texts_df = spark.range(400_000).select(F.array_join(words, " ").alias("text"))
    texts_by_hash = texts_df.groupBy(F.hash(F.col("text").cast("binary"))).agg(
        F.collect_list("text")
    )
    _, (duplicated, unique) = (
        texts_by_hash.toDF("hash", "texts").where("size(texts) = 2").first()
    )

    result_df = SubstringDeduplicator().remove(
        documents(spark, [(None, duplicated)] * 2 + [(None, unique)])
    )
    assert row_multiset(result_df, "text", "n_removed") == {("", 40): 2, (unique, 0): 1}
