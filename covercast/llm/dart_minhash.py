"""Weighted word shingles, DartMinHash signatures and exact weighted Jaccard similarity.

Each shingle defines a plane with weight and time axes, containing pseudorandom points ("darts").
Darts are generated by hashing, so they are identical across documents. A dart hits a document if
it falls below the shingle's weight in that document. Each dart maps to one signature coordinate,
which stores the earliest hit. The probability that two documents match at a coordinate equals their
weighted Jaccard similarity. See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math
from collections.abc import Sequence

import numpy as np

from covercast.llm.words import Words, mix64, is_run_start, expand_group_indices

# Sort keys store a hash in this many low bits and an integer in the upper 16 bits.
_HASH_BITS = 48
_NO_DART = np.iinfo(np.uint64).max
# Poisson CDF of the dart count in a unit square, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)
_COLUMN_BATCH_SIZE = 1024


def shingle_weight(count: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling so that repeated lines cannot dominate a document."""
    return 1 + np.log(count)


class Shingles:
    """Distinct shingles of ``length`` words and their counts, for each document in a batch.

    A shorter or empty document produces a single shingle.
    """

    def __init__(self, texts: Sequence[bytes], length: int):
        words = Words(texts)
        doc_idx, offsets = expand_group_indices(
            np.maximum(words.counts - length + 1, 1)
        )
        starts = words.bounds[doc_idx] + offsets
        hashes = words.hash_runs(
            starts, np.minimum(starts + length, words.bounds[doc_idx + 1])
        )
        keys = np.sort(
            doc_idx.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
        unique_idx = np.flatnonzero(is_run_start(keys))
        self.keys = keys[unique_idx]
        self.counts = np.diff(unique_idx, append=len(keys))
        self.owner = doc_idx[unique_idx]
        self.hashes = self.keys & np.uint64((1 << _HASH_BITS) - 1)
        self.weights = shingle_weight(self.counts)
        self.totals = np.bincount(self.owner, self.weights)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute each document's signature, keeping the earliest dart per coordinate.

        Time advances in integer steps until every coordinate is filled. This takes about
        ``k ln k`` darts for ``k`` coordinates, so the work per shingle does not grow with ``k``.
        """
        shingle_idx, strip_offset = expand_group_indices(
            np.ceil(self.weights).astype(np.int64)
        )
        strip_seeds = mix64(self.hashes[shingle_idx], strip_offset)
        doc_idx = self.owner[shingle_idx]
        heights = self.weights[shingle_idx] - strip_offset
        min_hashes = np.full((len(self.totals), num_hashes), _NO_DART)
        elapsed = np.zeros(len(self.totals), np.int64)
        target_darts = num_hashes * (1 + math.log(num_hashes))
        while len(strip_seeds):
            num_steps = np.ceil(target_darts / self.totals).astype(np.int64)
            strip_idx, step = expand_group_indices(num_steps[doc_idx])
            time = elapsed[doc_idx][strip_idx] + step
            cell_seeds = mix64(strip_seeds[strip_idx], time)
            cell_idx, dart_idx = expand_group_indices(
                np.searchsorted(_POISSON_CDF, cell_seeds)
            )
            darts = mix64(cell_seeds[cell_idx], dart_idx + 1)
            strip_idx = strip_idx[cell_idx]
            random_bits = mix64(darts, 1)
            is_hit = (random_bits >> 32) < heights[strip_idx] * 2.0**32
            coord = (
                (random_bits & np.uint64(0xFFFFFFFF)) * np.uint64(num_hashes) >> 32
            ).astype(int)
            ranks = time[cell_idx].astype(np.uint64) << _HASH_BITS | darts >> (
                64 - _HASH_BITS
            )
            flat_idx = doc_idx[strip_idx] * num_hashes + coord
            np.minimum.at(min_hashes.reshape(-1), flat_idx[is_hit], ranks[is_hit])
            elapsed += num_steps
            active = (min_hashes == _NO_DART).any(axis=1)[doc_idx]
            strip_seeds = strip_seeds[active]
            heights = heights[active]
            doc_idx = doc_idx[active]
            target_darts = 2 * num_hashes
        return min_hashes

    def similarity_to(self, other: "Shingles") -> np.ndarray:
        """Compute weighted Jaccard similarity to the document at the same index in ``other``."""
        match = np.minimum(np.searchsorted(other.keys, self.keys), len(other.keys) - 1)
        min_weights = np.minimum(self.weights, other.weights[match]) * (
            other.keys[match] == self.keys
        )
        intersection = np.bincount(self.owner, min_weights)
        return intersection / (self.totals + other.totals - intersection)

    def similarity_matrix(self) -> np.ndarray:
        """Compute pairwise weighted Jaccard similarities for a small batch of documents.

        The n-th occurrence of a shingle becomes a column representing its incremental weight.
        Intersections are then a matrix product, which only needs the columns shared by at least
        two documents.
        """
        shingle_idx, repeat_idx = expand_group_indices(self.counts)
        doc_idx = self.owner[shingle_idx]
        increments = shingle_weight(repeat_idx + 1) - shingle_weight(
            np.maximum(repeat_idx, 1)
        ) * (repeat_idx > 0)
        occurrence_hashes = mix64(self.hashes[shingle_idx], repeat_idx)
        order = np.argsort(occurrence_hashes)
        is_first = is_run_start(occurrence_hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        entries = order[is_shared]
        col_idx = np.cumsum(is_first[is_shared]) - 1
        intersection = np.zeros((len(self.totals),) * 2)
        bounds = np.flatnonzero(is_run_start(col_idx // _COLUMN_BATCH_SIZE))[1:]
        col_idx %= _COLUMN_BATCH_SIZE
        for batch_entries, batch_cols in zip(
            np.split(entries, bounds), np.split(col_idx, bounds)
        ):
            block = np.zeros((len(self.totals), batch_cols.max(initial=0) + 1))
            block[doc_idx[batch_entries], batch_cols] = np.sqrt(
                increments[batch_entries]
            )
            intersection += block @ block.T
        np.fill_diagonal(intersection, self.totals)
        return intersection / (self.totals[:, None] + self.totals - intersection)
