"""Vectorised word splitting and n-gram hashing for batches of texts, using NumPy."""

from collections.abc import Sequence

import numpy as np

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return a salted 64-bit hash of each 64-bit value, using the SplitMix64 finaliser."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its offset within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Words:
    """The words in a batch of UTF-8 texts, indexed from 0 across the whole batch.

    A word is a run of characters other than space and U+0009 to U+000D. Text ``t`` has
    ``counts[t]`` words starting at index ``bounds[t]``. Word ``w`` belongs to text ``owner[w]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = b" " + b" ".join(texts) + b" " * 8
        byte_values = np.frombuffer(data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2]
        self.sizes = boundaries[1::2] - starts
        self.bounds = np.searchsorted(
            starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = _hash_bytes(data, starts, self.sizes)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return np.flatnonzero(
            np.arange(len(self.owner)) + length <= self.bounds[1:][self.owner]
        )

    def hash_runs(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a rolling hash of each word span ``[start, stop)``, independent of its offset."""
        num_boundaries = len(self.owner) + 1
        prefix_sums = np.zeros(num_boundaries, np.uint64)
        np.cumsum(
            mix64(self.hashes, seed)
            * np.cumprod(np.full(num_boundaries - 1, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(num_boundaries, _GOLDEN_GAMMA_INVERSE))[
            starts
        ]
        return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers)

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the given spans."""
        num_boundaries = len(self.owner) + 1
        deltas = np.bincount(starts, minlength=num_boundaries) - np.bincount(
            stops, minlength=num_boundaries
        )
        return np.cumsum(deltas[:-1]) > 0

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is an index array or boolean mask."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))


def _hash_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    span_ids, chunk_indices = expand_group_indices((sizes + 7) // 8)
    remaining_bytes = sizes[span_ids] - 8 * chunk_indices
    chunks = (
        uint64_view[starts[span_ids] + 8 * chunk_indices]
        & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(chunks, remaining_bytes), np.flatnonzero(chunk_indices == 0)
    )
