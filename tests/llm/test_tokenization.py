"""Tests that automaton-based encoding and decoding match reference BPE implementations."""

import json
import random
import sys
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from covercast.llm.token_automaton import TokenAutomaton, TransitionTable
from covercast.llm.tokenization import (
    BpeTokenizer,
    Codec,
    token_count,
    resolve_vocabulary_path,
)
from tests.llm.samples import documents, edge_case_documents

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "don't",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "é",
        "́",
        "ﬁ",
        "Å",
        "한국어",
        "🍜",
        "½",
        "2024",
        "aaaaaaa",
        "!!!!!",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "　", "\x00", "unbelievably"),
]


@cache
def both(name):
    return Codec(resolve_vocabulary_path(name)), Tokenizer.from_file(
        str(resolve_vocabulary_path(name))
    )


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_matches_reference_tokenizer(name, texts):
    codec, reference_tokenizer = both(name)
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoded = codec.encode([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == expected
    assert codec.decode(encoded) == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_bpe_merges(symbols, merges):
    """Apply each merge in turn, from left to right."""
    tokens = list(symbols)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens) - 1:
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_and_produces_only_canonical_bpe_encodings(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(new_id), rng.randrange(min(new_id, 6)), new_id)
        for new_id in range(2, 14)
    ]
    automaton = TokenAutomaton([0, 1], merges)
    table = TransitionTable(automaton, max_rows=10 if seed % 2 else 10_000)

    for length in range(1, 11):
        words = list(product((0, 1), repeat=length))
        positions = np.tile(np.arange(length), len(words))
        actual, _ = table.encode(
            np.ravel(words), positions == 0, positions == length - 1
        )
        assert actual.tolist() == [
            token for word in words for token in apply_bpe_merges(word, merges)
        ]
    for tokens in product(automaton.spelling, repeat=3):
        word = [ord(symbol) for token in tokens for symbol in automaton.spelling[token]]
        assert automaton.accepts(tokens) == (
            apply_bpe_merges(word, merges) == list(tokens)
        )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=8), max_size=12).map("".join)
)
def test_arbitrary_text_matches_reference_tokenizer(name, text):
    assert_matches_reference_tokenizer(name, [text])


def test_latin_and_sampled_unicode_characters_match_reference_tokenizer():
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_matches_reference_tokenizer(
        VOCABULARIES[0], [f"a{chr(n)}b {chr(n) * 2}1'{chr(n)}" for n in code_points]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_concatenated_tokens_match_reference_tokenizer(name):
    _, reference_tokenizer = both(name)
    rng = random.Random(4)
    tokens = [
        reference_tokenizer.decode([n]).removesuffix("</w>")
        for n in range(0, 49_000, 3)
    ]
    assert_matches_reference_tokenizer(
        name, ["".join(rng.choices(tokens, k=3)) for _ in range(3000)]
    )


def test_dataframe_round_trip_matches_reference_tokenizer(spark):
    _, reference_tokenizer = both(VOCABULARIES[0])
    tokenizer = BpeTokenizer(spark, resolve_vocabulary_path(VOCABULARIES[0]))
    rows = (
        documents(spark, edge_case_documents())
        .withColumn("ids", tokenizer.encode("text"))
        .withColumn("round_trip", tokenizer.round_trip("text"))
        .select(
            "text", "ids", token_count("ids"), tokenizer.decode("ids"), "round_trip"
        )
        .collect()
    )
    assert len(rows) == len(edge_case_documents())
    for text, ids, count, decoded, round_trip in rows:
        expected = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (unpacked(ids), count) == (expected, len(expected))
        assert decoded == reference_tokenizer.decode(
            expected, skip_special_tokens=False
        )
        assert round_trip == (ids, decoded)
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_decode_skips_unknown_ids():
    codec, reference_tokenizer = both(VOCABULARIES[0])
    rows = [[320, 4_000_000, 321], [60_000], [], [322]]
    decoded = codec.decode([np.array(ids, "<u4").tobytes() for ids in rows])
    assert decoded == reference_tokenizer.decode_batch(rows, skip_special_tokens=False)


def test_rejects_out_of_order_merges(tmp_path):
    spec = json.loads(
        resolve_vocabulary_path(VOCABULARIES[0]).read_text(encoding="utf-8")
    )
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="out of order"):
        Codec(tmp_path / "reversed.json")
