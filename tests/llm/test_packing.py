"""Tests that sequence packing preserves all tokens, respects capacity and adds little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from covercast.llm.packing import SequencePacker, DocumentChunk, pack_best_fit
from covercast.llm.reports import VOCABULARY_FILENAME
from covercast.llm.tokenization import BpeTokenizer, resolve_vocabulary_path
from tests.llm.samples import documents, edge_case_documents, prose

PACKER = SequencePacker(capacity=500, open_windows=8, merged_partitions=2)
ROWS = [
    *((n, prose(n, random.Random(n).randrange(90))) for n in range(600)),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(spark, resolve_vocabulary_path(VOCABULARY_FILENAME))


@pytest.fixture(scope="module")
def pieces(spark, tokenizer):
    return PACKER.pack(documents(spark, ROWS, partitions=4), tokenizer)


def group_by_sequence(chunks_df):
    sequences = defaultdict(list)
    for chunk in chunks_df.orderBy("offset").collect():
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    chunks = [
        DocumentChunk(None, 0, length, length, b"") for length in (6, 7, 2, 5, 4, 10, 1)
    ]
    windows = pack_best_fit(chunks, capacity=10, open_windows=2)
    assert [
        ([chunk.length for chunk in window], is_open) for window, is_open in windows
    ] == [
        ([7, 2], False),
        ([6, 4], False),
        ([10], False),
        ([5, 1], True),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 10), max_size=40), st.integers(1, 4))
def test_best_fit_matches_brute_force(lengths, open_windows):
    def count_tokens(window):
        return sum(chunk.length for chunk in window)

    chunks = [
        DocumentChunk(doc_id, 0, length, length, b"")
        for doc_id, length in enumerate(lengths)
    ]
    pending, emitted = [], []
    for chunk in chunks:
        candidates = [
            window for window in pending if count_tokens(window) + chunk.length <= 10
        ]
        best_window = max(candidates, key=count_tokens, default=[])
        pending = [window for window in pending if window is not best_window]
        if count_tokens([*best_window, chunk]) == 10:
            emitted.append([*best_window, chunk])
            continue
        if len(pending) == open_windows:
            emitted.append(max(pending, key=count_tokens))
            pending.remove(emitted[-1])
        pending.append([*best_window, chunk])

    expected = [(window, False) for window in emitted]
    expected += [
        (window, True) for window in sorted(pending, key=count_tokens, reverse=True)
    ]
    assert list(pack_best_fit(chunks, 10, open_windows)) == expected


def test_every_token_appears_in_exactly_one_chunk(pieces):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(VOCABULARY_FILENAME))
    )
    expected = Counter()
    for doc_id, text in ROWS:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(ids), PACKER.capacity):
            chunk = ids[start : start + PACKER.capacity]
            expected[doc_id, start, len(chunk), len(ids), chunk.tobytes()] += 1
    assert Counter(row[:5] for row in pieces.collect()) == expected


def test_sequences_have_no_gaps_and_little_padding(pieces):
    sequences = group_by_sequence(pieces)
    total_tokens = 0
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= PACKER.capacity
        total_tokens += end
    assert total_tokens > 0.98 * PACKER.capacity * len(sequences)


def test_partial_sequences_are_merged_across_partitions(spark, tokenizer):
    docs = documents(spark, [(n, "a a a") for n in range(16)], partitions=8)
    packer = SequencePacker(capacity=100)
    (sequence,) = packer.sequences(packer.pack(docs, tokenizer)).collect()
    assert sequence.offsets == list(range(0, 64, 4))
    # Sequences whose length is a power of two are not padded.
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [320, 320, 320, 2] * 16


def test_assembled_sequences_contain_chunks_followed_by_padding(pieces):
    sequences = group_by_sequence(pieces)
    for row in PACKER.sequences(pieces, pad_id=7).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else PACKER.capacity - row.n_tokens
        content = b"".join(chunk.ids for chunk in sequences.pop(row.sequence_id))
        assert row.ids == content + b"\x07\0\0\0" * padding
    assert not sequences


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert PACKER.pack(documents(spark, []), tokenizer).collect() == []
