"""Text normalisation and pre-tokenization, as configured by a tokenizer file."""

import json
import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import tokenizers

# Safe as a delimiter because this byte never occurs in valid UTF-8.
WORD_SEPARATOR = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
CHAR_TO_BYTE |= {chr(0x100 + n): byte for n, byte in enumerate(_UNPRINTABLE)}

# Standard pattern for vocabularies with end-of-word markers. It matches contractions, letters,
# single digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that transform each Latin character independently.
_SIMPLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Code points below this are in the Latin blocks, which have no combining characters.
_END_OF_LATIN = 0x250
_WHITE_SPACE = " \t\n\v\f\r"
_SPACE, _LETTER, _DIGIT, _MARK, _UNUSUAL = range(5)


class WordSplitter:
    """Splits text into the same words as the ``tokenizers`` library, using its Unicode tables.

    With the standard pattern, word boundaries depend only on character class, so each Latin
    character is classified once through the library and stored in a lookup table. Only
    whitespace-delimited spans containing an apostrophe or another script fall back to the library.
    With any other pattern, the library splits all text.
    """

    def __init__(self, spec: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(spec | empty_model))
        self._by_kind = _splits_by_char_class(spec)
        char_table = [
            *(self._describe(chr(code)) for code in range(_END_OF_LATIN)),
            (_UNUSUAL, 0),
        ]
        char_classes, normalized = zip(*char_table)
        self._kinds = np.array(char_classes, np.uint8)
        self._forms = np.array(normalized, "<u2")

    def split(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's UTF-8 words, delimited by one or more :data:`WORD_SEPARATOR` bytes."""
        if not self._by_kind:
            return [WORD_SEPARATOR.join(self._by_library(text)) for text in texts]
        joined = f" {' '.join(texts)} "
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        char_classes, normalized = (
            table.take(code_points, mode="clip") for table in (self._kinds, self._forms)
        )
        # All whitespace is now spaces, so a newline can terminate each text and a tab can act as
        # the placeholder for a fallback span.
        normalized[np.cumsum([len(text) + 1 for text in texts])] = ord("\n")
        fallback_spans = []
        for start, stop in _find_fallback_spans(char_classes):
            fallback_spans.append(joined[start:stop])
            char_classes[start:stop], normalized[start:stop], normalized[start] = (
                _SPACE,
                ord(" "),
                ord("\t"),
            )

        before = char_classes[:-1]
        after = char_classes[1:]
        needs_separator = (
            ((before != after) | (after == _DIGIT))
            & (before != _SPACE)
            & (after != _SPACE)
        )
        delimited = np.insert(normalized, np.flatnonzero(needs_separator) + 1, ord(" "))
        *lines, _ = (
            delimited.tobytes()
            .decode("utf-16-le")
            .encode()
            .replace(b" ", WORD_SEPARATOR)
            .split(b"\n")
        )
        replacements = map(
            WORD_SEPARATOR.join, map(cache(self._by_library), fallback_spans)
        )
        return [re.sub(b"\t", lambda _: next(replacements), line) for line in lines]

    def _by_library(self, text: str) -> list[bytes]:
        normalizer = self._rules.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        words = self._rules.pre_tokenizer.pre_tokenize_str(normalized)
        return [bytes(map(CHAR_TO_BYTE.get, word)) for word, _ in words]

    def _describe(self, character: str) -> tuple[int, int]:
        """Return a character's class and normalised code point."""
        if character in _WHITE_SPACE:
            return _SPACE, ord(" ")
        normalized = b"".join(self._by_library(character)).decode()
        if len(normalized) != 1 or normalized == "'":
            return _UNUSUAL, 0
        for char_class, probe in ((_LETTER, "a"), (_MARK, "!")):
            if len(self._by_library(probe + character)) == 1:
                return char_class, ord(normalized)
        return _DIGIT, ord(normalized)


def _find_fallback_spans(char_classes: np.ndarray) -> list[list[int]]:
    """Return ``[start, stop]`` of each whitespace-delimited span with an ``_UNUSUAL`` character."""
    spaces = np.flatnonzero(char_classes == _SPACE)
    end_indices = np.unique(
        np.searchsorted(spaces, np.flatnonzero(char_classes == _UNUSUAL))
    )
    return np.column_stack([spaces[end_indices - 1] + 1, spaces[end_indices]]).tolist()


def _splits_by_char_class(spec: dict) -> bool:
    normalizer = spec["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    match spec["pre_tokenizer"].get("pretokenizers"):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                step in _SIMPLE_NORMALIZERS for step in steps
            )
    return False
