"""Score how likely an assigned value is to be a secret, using summaries that can be concatenated.

Repeated variable concatenation can grow a value exponentially, so derived values are never
materialized.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from string import ascii_letters, digits

_MIN_SECRET_LENGTH = 6
# Prefixes that identify placeholders, URLs, file paths and PEM-encoded keys.
_PLACEHOLDER_PATTERN = re.compile(
    r"change_?me|example|dummy|placeholder|redacted|your[_ -]", re.IGNORECASE
)
_URL_PATTERN = re.compile(r"\w+://")
_PATH_PATTERN = re.compile(r"[.~]*/")
_PEM_PREFIX = "-----BEGIN "
# Long enough to match any of the prefixes above.
_PREFIX_LENGTH = 32

_LETTERS = {*ascii_letters.encode(), *range(0x80, 0x100)}
_PATH_BYTES = _LETTERS | {*digits.encode(), *b"_./-"}
# Characters that occur in passwords but not in words or variable names.
_SYMBOLS = b"!#$%*?@^~"
# Above this many bytes, the counts are scaled down proportionally.
_MAX_BYTES = 1e12


@dataclass(frozen=True)
class Value:
    """Summary of a value: its byte frequencies, plus its prefix and last character once trimmed."""

    opening: str = ""
    last: str = ""
    counts: Counter = field(default_factory=Counter)
    quoted: bool = False

    @classmethod
    def of(cls, literal: str, quoted: bool) -> "Value":
        """Build the summary of a single literal."""
        trimmed = literal.strip()
        return cls(
            trimmed[:_PREFIX_LENGTH], trimmed[-1:], Counter(literal.encode()), quoted
        )

    def __add__(self, other: "Value") -> "Value":
        counts = self.counts + other.counts
        if counts.total() > _MAX_BYTES:
            counts = Counter(
                {byte: max(count // 2, 1) for byte, count in counts.items()}
            )
        prefix = (self.opening + other.opening)[:_PREFIX_LENGTH]
        return Value(
            prefix, other.last or self.last, counts, self.quoted or other.quoted
        )

    def plausibility(self, may_be_words: bool) -> float:
        """Score from 0 to 1 how likely this value is to be a secret.

        A single unquoted word is probably prose. Three or more words are also treated as prose,
        unless ``may_be_words`` is set and they do not look like a sentence.
        """
        char_count = sum(
            count for byte, count in self.counts.items() if not 0x80 <= byte < 0xC0
        )
        if char_count < _MIN_SECRET_LENGTH or self._stands_in():
            return 0.0
        if self.counts[0x20] >= 2 and not self.opening.startswith(_PEM_PREFIX):
            is_sentence = self.opening[:2].istitle() or self.last in ".?:"
            if " " in self.opening and (is_sentence or not may_be_words):
                return 0.0
        total = self.counts.total()
        entropy = -sum(
            count / total * math.log2(count / total) for count in self.counts.values()
        )
        non_letters = digits.encode() + (_SYMBOLS if self.last.isalnum() else b"")
        mixed = not (
            _LETTERS.isdisjoint(self.counts)
            or self.counts.keys().isdisjoint(non_letters)
        )
        return (0.6 if self.quoted else 0.32) + 0.25 * mixed + 0.15 * (entropy >= 3.5)

    def _stands_in(self) -> bool:
        """Return whether this is a masked value, a placeholder or a reference to a secret."""
        return bool(
            self.counts.keys() <= set((self.opening[:1] or " ").encode())
            or (self.opening.startswith(tuple("<[{%$")) and self.last in ">]})")
            or _PLACEHOLDER_PATTERN.match(self.opening)
            or (_URL_PATTERN.match(self.opening) and ord("@") not in self.counts)
            or (_PATH_PATTERN.match(self.opening) and self.counts.keys() <= _PATH_BYTES)
        )
