"""Word, line and character counts, and the derived rates used as quality model features."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from covercast.llm.tasks import apply_in_slices, to_utf8
from covercast.llm.words import Words, mix64

_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Maps each character count to the UTF-8 leading bytes of the characters it includes.
_CHARACTER_CLASSES = {
    "word_chars": set(range(256)) - set(_WHITE_SPACE) - set(_CONTINUATION_BYTES),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_IS_COUNTED = np.array(
    [
        [byte in char_class for char_class in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)

COUNT_FIELDS = (
    "n_words",
    "n_short_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
COUNTS_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>"

# Maps each rate to its (numerator, denominator) count fields.
RATE_DEFINITIONS = {
    "word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of :data:`COUNT_FIELDS` for the full text, all 0 if it is null or empty.

    Short words have at most three bytes, and echo words equal the preceding word. Repeat words
    belong to a word trigram that occurs more than once in the text. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. ``word_chars`` counts code points.
    """
    return apply_in_slices(count_texts, COUNTS_SCHEMA, to_utf8(text))


def text_rates(counts: Column, smoothing: float = 0) -> dict[str, Column]:
    """Return a column for each rate in :data:`RATE_DEFINITIONS`. A zero denominator gives 0.

    ``smoothing`` is added to each denominator to avoid extreme rates for short texts.
    """
    return {
        name: counts[numerator] / F.greatest(counts[denominator] + smoothing, F.lit(1))
        for name, (numerator, denominator) in RATE_DEFINITIONS.items()
    }


def count_texts(texts: list[bytes]) -> pa.StructArray:
    """Compute the counts for a batch of texts. :func:`text_counts` runs this in each task."""
    words = Words(texts)
    bigrams = words.windows(2)
    trigrams = words.windows(3)
    keys = mix64(words.hash_runs(trigrams, trigrams + 3), words.owner[trigrams])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = trigrams[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    lines_by_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    counts = {
        "n_words": words.counts,
        "n_short_words": words.per_text(words.sizes <= 3),
        "n_echo_words": words.per_text(
            bigrams[words.hashes[bigrams] == words.hashes[bigrams + 1]]
        ),
        "n_repeat_words": words.per_text(
            words.covered(repeat_starts, repeat_starts + 3)
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        **dict(zip(_CHARACTER_CLASSES, (np.array(byte_counts) @ _IS_COUNTED).T)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_FIELDS], COUNT_FIELDS
    )
