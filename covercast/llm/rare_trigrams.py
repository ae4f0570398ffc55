"""Score texts by how rare their byte trigrams are in the corpus.

Each trigram is hashed into one of a fixed number of buckets (cells), and each bucket's document
frequency is computed over the whole corpus. No labels are used.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covercast.llm.tasks import store, to_utf8

_CELL_BITS = 18
# A bucket's rarity falls linearly, reaching 0 once this fraction of other documents uses it.
_COMMON_DOC_FRACTION = 0.01
# Fibonacci hashing: an odd constant with well-mixed bits, about 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# An extra slot at this index holds the total document count.
_NUM_CELLS = 1 << _CELL_BITS


def compute_trigram_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Return each bucket's rarity, from 1 (in at most one document) down to 0 (common)."""
    partial_counts = docs.select(to_utf8(text)).mapInArrow(
        _count_documents, "cell long, documents long"
    )
    buckets, counts = (
        store(partial_counts.groupBy("cell").sum("documents"), "trigrams")
        .toArrow()
        .columns
    )
    doc_counts = np.zeros(_NUM_CELLS + 1)
    doc_counts[buckets.to_numpy()] = counts.to_numpy()
    common_threshold = _COMMON_DOC_FRACTION * max(doc_counts[_NUM_CELLS], 1)
    return np.clip(1 - (doc_counts - 1) / common_threshold, 0, 1).astype(np.float32)


def rare_share(rarity: np.ndarray, text: bytes, smoothing: float) -> float:
    """Return a text's mean trigram rarity, with ``smoothing`` added to the denominator."""
    return rarity[_hash_trigrams(text)].sum(dtype=float) / (len(text) + smoothing)


def _hash_trigrams(text: bytes) -> np.ndarray:
    uint32_windows = np.ndarray(len(text), "<u4", text + b"\0\0\0\0", strides=(1,))
    return (uint32_windows & 0xFFFFFF) * _HASH_MULTIPLIER >> (32 - _CELL_BITS)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(_NUM_CELLS + 1, np.int32)
    for batch in batches:
        doc_counts[_NUM_CELLS] += len(batch)
        for text in batch[0]:
            # NumPy increments a repeated index only once, so a document counts once per bucket.
            doc_counts[_hash_trigrams(text.as_py())] += 1
    used_buckets = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"cell": used_buckets, "documents": doc_counts[used_buckets].astype(np.int64)}
    )
