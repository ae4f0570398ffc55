"""Encode and decode text with a byte-level BPE vocabulary compiled to an automaton.

Token ids are packed into one binary value per text, four little-endian bytes each. This is the
layout that training code memory-maps, and Spark can hash and slice it without unpacking.
"""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from covercast.llm.tasks import apply_in_slices, share, to_utf8
from covercast.llm.token_automaton import TokenAutomaton, TransitionTable
from covercast.llm.word_splitter import WORD_SEPARATOR, CHAR_TO_BYTE, WordSplitter

ID_BYTES = 4


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_id(token_id: int) -> bytes:
    """Serialize a token id as little-endian bytes."""
    return token_id.to_bytes(ID_BYTES, "little")


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return F.floor(F.length(ids) / ID_BYTES)


class BpeTokenizer:
    """Column expressions that give the same results as the ``tokenizers`` library.

    The vocabulary is compiled once and broadcast, so executors don't need the file. No special
    tokens are added or skipped, and nothing is truncated or padded. Nulls are treated as empty. Each
    row is processed independently and in full, so duplicate rows and other columns have no effect.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        self.codec = share(spark, Codec(path))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as packed token ids."""
        codec = self.codec
        return apply_in_slices(
            lambda texts: codec.value.encode(texts), "binary", to_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to text, skipping out-of-vocabulary ids."""
        codec = self.codec
        non_null_ids = F.coalesce(ids, F.lit(b""))
        return apply_in_slices(
            lambda rows: codec.value.decode(rows), "string", non_null_ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and ``decoded`` text, using a single Python UDF."""
        codec = self.codec

        def encode_decode(texts: list[bytes]) -> list[tuple[bytes, str]]:
            ids = codec.value.encode(texts)
            return list(zip(ids, codec.value.decode(ids)))

        return apply_in_slices(
            encode_decode, "struct<ids: binary, decoded: string>", to_utf8(text)
        )


class Codec:
    """Executor-side encoder and decoder, built from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix")
        # With an end-of-word suffix, the last byte of a word maps to a separate symbol.
        self._word_end = 256 if suffix else 0
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        base_tokens = (
            alphabet + [char + suffix for char in alphabet] if suffix else alphabet
        )
        merges = _parse_merges(spec["model"], base_tokens)
        automaton = TokenAutomaton([vocabulary[token] for token in base_tokens], merges)
        self._table = TransitionTable(automaton)
        self._splitter = WordSplitter(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            i: token.encode() for token, i in (vocabulary | self._added).items()
        }
        if spec["decoder"]:
            id_to_bytes |= {
                i: bytes(map(CHAR_TO_BYTE.get, token))
                for token, i in vocabulary.items()
            }
        self._labels = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)]
        )
        self._separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        split_texts = [
            self._added_pattern.split(text.decode(errors="replace")) for text in texts
        ]
        plain_ids = iter(
            self._encode_plain([part for parts in split_texts for part in parts[::2]])
        )

        def encode_part(part: str) -> bytes:
            return (
                pack_token_id(self._added[part])
                if part in self._added
                else next(plain_ids)
            )

        return [b"".join(map(encode_part, parts)) for parts in split_texts]

    def decode(self, rows: Sequence[bytes]) -> list[str]:
        """Decode each row of packed ids by looking up and joining the bytes of its tokens."""
        ids = np.minimum(np.frombuffer(b"".join(rows), "<u4"), len(self._labels) - 1)
        tokens = self._labels.take(ids)
        offsets = np.cumsum([0, *map(len, rows)]) // ID_BYTES
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        tokens_by_row = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(tokens_by_row, self._separator)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_plain(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of texts that contain no added tokens."""
        pretokenized = self._splitter.split(texts)
        data = np.frombuffer(WORD_SEPARATOR.join([b"", *pretokenized, b""]), np.uint8)
        in_word = data != WORD_SEPARATOR[0]
        is_word_start, is_word_end = (
            in_word & ~np.roll(in_word, shift) for shift in (1, -1)
        )
        ids, ends = self._table.encode(
            data + is_word_end * self._word_end, is_word_start, is_word_end
        )
        offsets = np.searchsorted(
            ends, np.cumsum([len(text) + 1 for text in pretokenized[:-1]])
        )
        return [
            token_ids.astype("<u4").tobytes() for token_ids in np.split(ids, offsets)
        ]


def _parse_merges(model: dict, base_tokens: list[str]) -> list[tuple[int, int, int]]:
    """Parse merges into id triples. Each must create a new token from two existing tokens."""
    known_tokens, merges = set(base_tokens), []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if not known_tokens >= {left, right} or left + right in known_tokens:
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order or ambiguous"
            )
        known_tokens.add(left + right)
        merges.append(
            tuple(model["vocab"][token] for token in (left, right, left + right))
        )
    return merges


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("only byte-level BPE vocabularies are supported")
    unsupported = [
        k
        for k in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(k)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            k for k in ("single_word", "lstrip", "rstrip", "normalized") if token[k]
        ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer settings: {', '.join(sorted(set(unsupported)))}"
        )
