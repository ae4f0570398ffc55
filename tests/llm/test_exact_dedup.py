"""Tests that exact deduplication is correct regardless of Bloom filter false positives."""

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from covercast.llm.bloom import BloomFilter
from covercast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.samples import row_multiset, documents, edge_case_documents

ROWS = [
    *edge_case_documents(),
    *[(n, "a hot text" if n % 3 == 0 else f"text {n % 70}") for n in range(150)],
    (200, "A hot text"),
    (201, "a hot text "),
]


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda n: (n is not None, n))
        for text, ids in groups.items()
    }


def test_marks_every_row_with_its_duplicate_group(spark):
    groups, expected = group_ids_by_text(), Counter()
    for doc_id, text in ROWS:
        ids = groups[text or ""]
        digest = sha256((text or "").encode()).hexdigest()
        expected[doc_id, ids[-1], len(ids), doc_id == ids[-1], digest] += 1
    assert row_multiset(mark_exact_duplicates(documents(spark, ROWS))) == expected


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = Counter(
        (row.doc_id, row.text or "", row.key, row.row) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (ids[-1], text, "key", "row") for text, ids in group_ids_by_text().items()
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000, numPartitions=5).selectExpr("id % 50000 AS value")
    key = F.xxhash64("value")
    candidates_df, unique_df = BloomFilter.of(df, key, repeated=True).split(df, key)

    assert candidates_df.where("value < 10000").count() == 20_000
    assert 39_600 < unique_df.count() <= 40_000
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_undersized_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(400_000).selectExpr(
        "id AS doc_id", "string(id % 399000) AS text"
    )
    deduped_df = drop_exact_duplicates(docs_df, filter_bytes=1)
    assert deduped_df.agg(F.count("*"), F.min("doc_id")).first() == (399_000, 1000)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        mark_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
