"""Tests that the transducer is minimal and exact, and source divergence matches brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from covercast.llm.source_divergence import SourceDivergence
from covercast.llm.transducer import Transducer
from covercast.llm.vocabulary import Vocabulary
from covercast.sources.scratch import create_small_df
from tests.llm.samples import (
    row_multiset,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)

TERMS = st.lists(st.sampled_from(b"\0\x1f ab\x80\xff"), min_size=1, max_size=5).map(
    bytes
)


def lookup_ordinals(transducer, terms):
    end_offsets = np.cumsum([len(term) for term in terms], dtype=int)
    term_bytes = np.frombuffer(b"".join(terms), np.uint8)
    return transducer.ordinals(
        term_bytes, np.append(0, end_offsets)[:-1], end_offsets
    ).tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(st.sets(TERMS, max_size=40).map(sorted), st.lists(TERMS, max_size=40))
def test_transducer_returns_ordinals_and_rejects_unknown_terms(terms, extra_terms):
    queries = [
        *terms,
        *extra_terms,
        *(term + b"a" for term in terms),
        *(term[:1] for term in terms),
    ]
    expected = [terms.index(term) if term in terms else -1 for term in queries]
    assert lookup_ordinals(Transducer.of(terms), queries) == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.sets(TERMS, min_size=1, max_size=40).map(sorted))
def test_transducer_has_one_state_per_distinct_suffix_set(terms):
    suffixes = defaultdict(set)
    for term in terms:
        for prefix_length in range(len(term) + 1):
            suffixes[term[:prefix_length]].add(term[prefix_length:])
    assert len(Transducer.of(terms).finals) == len(
        set(map(frozenset, suffixes.values()))
    )


@pytest.mark.parametrize("terms", [[b"b", b"a"], [b"a", b"a"], [b""]])
def test_transducer_rejects_unsorted_duplicate_or_empty_terms(terms):
    with pytest.raises(ValueError, match="comes too late"):
        Transducer.of(terms)


def make_corpus():
    """Return (text, language, source) rows with edge cases and about half from one source."""
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["a", "A", "é", "＊", "🍜", "", None, "b"]
    edge_case_text = " Zebra ÉCOLE école ＊ 🍜 x1y_z"
    rows = [
        (prose(n, 40) + edge_case_text * (n % 3), language, rng.choice(sources))
        for n, language in enumerate(
            rng.choices(["en", "fr", "", None], [6, 2, 1, 1], k=300)
        )
    ]
    rows += [(text, "en", "odd") for _, text in edge_case_documents()]
    rows += [
        ("123 ... 456", "en", "no terms"),
        ("few words", "rare", "p"),
        (None, "rare", "q"),
    ]
    rows += [("q" * 3000 + " tie tied ties", "en", "copies")] * 10 + [
        ("nine", "en", "copies")
    ] * 9
    return rows + [("all alone", "one", "only")] * 12


def table(spark, rows):
    docs = create_small_df(spark, rows, "text string, lang string, source string")
    conflicting_columns = dict.fromkeys(
        ["term", "ordinal", "count", "total", "item", "value"], F.lit("x")
    )
    return with_conflicting_columns(docs, 3).withColumns(conflicting_columns)


def brute_force_divergence(rows, min_documents=10, top_terms=10):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for text, language, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[language or ""][source or ""].update(terms)
        doc_frequencies[language or ""].update(set(terms))

    def smoothed_distribution(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for language, by_source in term_counts.items():
        vocab = [
            term
            for term, frequency in doc_frequencies[language].items()
            if frequency >= min_documents
        ]
        q = smoothed_distribution(sum(by_source.values(), Counter()), vocab)
        distributions = {
            source: smoothed_distribution(counts, vocab)
            for source, counts in by_source.items()
        }
        for source, p in distributions.items():
            others = {
                name: other for name, other in distributions.items() if name != source
            }
            overrepresented = [
                term for term in vocab if by_source[source][term] and p[term] > q[term]
            ]
            sections = {
                "pair": {
                    name: sum(term_divergence(p[t], x[t]) for t in vocab)
                    for name, x in others.items()
                },
                "term": {
                    term: term_divergence(p[term], q[term]) for term in overrepresented
                },
            }
            for section, values in sections.items():
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
                for rank, item in enumerate(
                    ranked if section == "pair" else ranked[:top_terms], start=1
                ):
                    yield language, source, section, item, values[item], rank


@pytest.mark.parametrize(
    "audit",
    [
        SourceDivergence(),
        SourceDivergence(
            2, top_terms=3, block_terms=50, tile_sources=3, shard_terms=70
        ),
    ],
    ids=["usual", "in many parts"],
)
def test_audit_matches_brute_force(spark, audit):
    expected = Counter(
        brute_force_divergence(make_corpus(), audit.min_documents, audit.top_terms)
    )
    assert row_multiset(audit.audit(table(spark, make_corpus()))) == expected
    assert ("rare", "p", "pair", "q", 0, 1) in expected


@pytest.mark.usefixtures("nothing_is_small")
def test_audit_matches_brute_force_without_vocabulary_broadcast(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    audit = SourceDivergence(min_documents=2, shard_terms=70, max_broadcast_bytes=0)
    assert row_multiset(audit.audit(table(spark, make_corpus()))) == Counter(
        brute_force_divergence(make_corpus(), 2)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_shard_lookups_are_partitioned(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    words = " ".join(a + b for a in "abcde" for b in "abcd")
    rows = [(words, "en", f"source {n % 50}") for n in range(150)] + [
        ("rare", "fr", "x")
    ]
    docs = table(spark, rows).withColumn("text", F.col("text").cast("binary"))
    vocabulary = Vocabulary.of(docs, min_documents=2)

    partitioned_df = vocabulary._dealt(vocabulary._lookups(docs), part_lookups=100)
    partition_counts = (
        partitioned_df.groupBy("part").agg(F.count("term"), F.count("arcs")).collect()
    )
    assert sum(n_terms for _, n_terms, _ in partition_counts) == 50 * 20
    assert all(
        n_terms < 150 and n_shards == 1 for _, n_terms, n_shards in partition_counts
    )
    counts_df = vocabulary.recount(docs, max_broadcast_bytes=0, part_lookups=100)
    assert row_multiset(counts_df) == {
        ("en", f"source {n}", o, 3): 1 for n in range(50) for o in range(20)
    }


def test_shards_respect_term_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr("covercast.llm.vocabulary._SHARD_BYTES", 1000)
    words = [a + b for a in "abcdef" for b in "abcde"] + [
        "z" * 600 + suffix for suffix in "abcd"
    ]
    docs = table(spark, [(" ".join(words), "en", "one source")])
    docs = docs.withColumn("text", F.col("text").cast("binary"))
    vocabulary = Vocabulary.of(docs, min_documents=1, shard_terms=10)

    assert sorted(row_multiset(vocabulary.shards, "first_ordinal"))[:4] == [
        (0,),
        (10,),
        (20,),
        (30,),
    ]
    assert vocabulary.shards.count() > 4
    assert row_multiset(vocabulary.recount(docs), "ordinal", "count") == {
        (n, 1): 1 for n in range(34)
    }


def test_smoothed_frequency_is_exact_when_product_exceeds_64_bits(spark):
    counts_df = spark.range(1).selectExpr(
        "7000000000001 n", "30000000000007 total", "9 size"
    )
    (frequency,) = counts_df.select(
        SourceDivergence()._share(F.col("n"), "total")
    ).first()
    assert frequency == 1 + 10**9 * 7000000000003 // (30000000000007 + 18)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, rows):
    assert SourceDivergence().audit(table(spark, rows)).collect() == []
