"""Tests for word tokenization and hashing against a pure-Python reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from covercast.llm.words import Words
from tests.llm.samples import reference_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aab\x00é \t\n\x1c ", max_size=40), min_size=1), st.integers(1, 3)
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    words = Words([text.encode() for text in texts])
    tokenized = [reference_words(text) for text in texts]
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in tokenized
        for i in range(len(tokens) - n + 1)
    ]
    starts = words.windows(n)
    hashes = words.hash_runs(starts, starts + n).tolist()

    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    hashes = Words([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbb\x00"]).hashes
    assert len(np.unique(hashes)) == 3
