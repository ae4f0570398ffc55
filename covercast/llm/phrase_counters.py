"""Phrase counters, bucketed by phrase hash and packed into blocks for the shuffle.

Most phrases occur once, so there are about as many counters as words. One row per counter would
cost far more than the counting itself. A block holds one batch's counters for one hash bucket.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from covercast.llm.words import is_run_start

BLOCK_SCHEMA = "bucket long, lang string, phrases binary, since binary, counts binary"

# Merge a bucket's buffered blocks whenever they exceed this many bytes.
_PENDING_BYTES = 32 << 20


class Counters(NamedTuple):
    """Newline-terminated phrases, the step at which each count began (``since``), and counts."""

    phrases: pa.BinaryArray
    since: np.ndarray
    counts: np.ndarray

    @classmethod
    def sum_of(cls, blocks: list[pa.RecordBatch]) -> "Counters":
        """Merge ``blocks`` into one counter per distinct phrase."""
        lines, start_steps, counts = (
            b"".join(part for block in blocks for part in block[name].to_pylist())
            for name in cls._fields
        )
        end_offsets = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
        encoded = _cut(lines, np.append(0, end_offsets)).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy().astype(np.intp)
        size = len(encoded.dictionary)
        merged = cls(
            encoded.dictionary, np.empty(size, np.uint8), np.zeros(size, np.int64)
        )
        merged.since[phrase_ids] = np.frombuffer(start_steps, np.uint8)
        np.add.at(merged.counts, phrase_ids, np.frombuffer(counts, np.int64))
        return merged

    def where(self, mask: np.ndarray) -> "Counters":
        """Filter the counters by a boolean mask."""
        return Counters(self.phrases.filter(mask), self.since[mask], self.counts[mask])

    def blocks(self, language: str, buckets: np.ndarray | int) -> pa.RecordBatch:
        """Pack each run of counters with the same value in ``buckets`` into one row."""
        buckets = np.broadcast_to(buckets, len(self.counts))
        bounds = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        _, offsets, lines = self.phrases.buffers()
        return pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]].astype(np.int64),
                "lang": pa.repeat(language, len(bounds) - 1),
                "phrases": _cut(lines, np.frombuffer(offsets, np.int32)[bounds]),
                "since": _cut(self.since.astype(np.uint8), bounds),
                "counts": _cut(self.counts, self.counts.itemsize * bounds),
            }
        )


def sum_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, Counters]]:
    """Yield merged counters per bucket and language. The input must be sorted by those keys.

    Memory use stays close to one counter per phrase, regardless of how often a phrase occurs.
    """
    for (bucket, language), runs in groupby(
        _iter_group_slices(batches), key=lambda run: run[0]
    ):
        pending, pending_bytes = [], 0
        for _, blocks in runs:
            if pending_bytes > _PENDING_BYTES:
                pending = [Counters.sum_of(pending).blocks(language, bucket)]
                pending_bytes = 0
            pending.append(blocks)
            pending_bytes += blocks.nbytes
        yield bucket, language, Counters.sum_of(pending)


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        offset = 0
        for key, rows in groupby(
            zip(batch["bucket"].to_pylist(), batch["lang"].to_pylist())
        ):
            num_rows = len(list(rows))
            yield key, batch.slice(offset, num_rows)
            offset += num_rows


def _cut(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
