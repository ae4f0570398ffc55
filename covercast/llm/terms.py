"""Vectorized tokenization of texts into terms, normalized with a byte translation table."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SPACE, _LINE_END = b" \n"


def make_normalization_table(separators: bytes, line_ends: bytes = b"") -> bytes:
    """Build a table that lowercases ASCII, maps separators to spaces and line ends to newlines."""
    replacements = b" " * len(separators) + b"\n" * len(line_ends)
    return bytes.maketrans(separators + line_ends, replacements).lower()


class Terms:
    """Texts split on spaces and newlines after applying a :func:`make_normalization_table` table.

    Term ``t`` is ``codes[starts[t]:stops[t]]`` and is on line ``lines[t]``. Lines are numbered
    from 0 across all texts, and each text starts a new line.
    """

    def __init__(self, texts: Iterable[bytes], table: bytes):
        normalized = b"\n".join([b"", *(text.translate(table) for text in texts), b""])
        self.codes = np.frombuffer(normalized, np.uint8)
        is_line_end = self.codes == _LINE_END
        self._inside = ~is_line_end & (self.codes != _SPACE)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        terms_per_line = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(is_line_end))
        )
        self.lines = np.repeat(np.arange(len(terms_per_line)), terms_per_line)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the terms, returning each term's index and the distinct terms."""
        offsets = np.append(0, np.cumsum(self.stops - self.starts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.codes[self._inside])]
        terms = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        encoded = terms.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(
            pa.binary()
        )


def group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group each batch by ``lang`` and yield ``(language, rows)`` pairs."""
    for batch in batches:
        indices_by_language = defaultdict(list)
        for index, language in enumerate(batch["lang"].to_pylist()):
            indices_by_language[language].append(index)
        for language, indices in indices_by_language.items():
            yield language, batch.take(indices)
