"""A minimal acyclic finite-state transducer (FST) mapping terms to their ordinals in byte order.

Terms share prefixes as in a trie, and also suffixes, because equivalent states are merged. An arc's
output is the number of terms skipped by taking it, so the outputs along a term's path sum to its
ordinal. The incremental construction from sorted terms follows Daciuk, Mihov, Watson and Watson
(2000).
"""

from array import array
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

_ARC_DTYPE = np.dtype(
    [("state", "<i4"), ("label", "u1"), ("target", "<i4"), ("output", "<i4")]
)
# Each state's arc labels are stored in bitsets of 2 ** _BITSET_SHIFT labels each.
_BITSET_SHIFT = 5


class Transducer:
    """An FST stored as ``arcs``, sorted by state and label, and final-state flags.

    The last state is the start state.
    """

    def __init__(self, arcs: bytes, finals: bytes):
        self.arcs = np.frombuffer(arcs, _ARC_DTYPE)
        self.finals = np.frombuffer(finals, bool)
        self._index = None

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build a transducer in a single pass over terms in strictly ascending order.

        Only the previous term's path is mutable. States beyond its common prefix with the next term
        can no longer change, so they are frozen and merged with any equivalent state.
        """
        state_ids = {}
        term_counts = []
        finals = bytearray()
        arcs = array("i")

        def register(state: list[int]) -> int:
            """Return the id of a state ``[is_final, label, target, ...]``, adding it if new."""
            state_id = state_ids.setdefault(tuple(state), len(state_ids))
            if state_id == len(term_counts):
                num_terms = state[0]
                for label, target in zip(state[1::2], state[2::2]):
                    arcs.extend((state_id, label, target, num_terms))
                    num_terms += term_counts[target]
                term_counts.append(num_terms)
                finals.append(state[0])
            return state_id

        def freeze_suffix(depth: int) -> None:
            for label in reversed(previous[depth:]):
                target = register(path.pop())
                path[-1] += label, target

        path, previous = [[0]], b""
        for term in terms:
            if term <= previous:
                raise ValueError(
                    f"terms must be non-empty and rise, but {term!r} comes too late"
                )
            prefix_len = len(commonprefix((previous, term)))
            freeze_suffix(prefix_len)
            path += [[0] for _ in term[prefix_len:]]
            path[-1][0], previous = 1, term
        freeze_suffix(0)
        register(path.pop())
        columns = np.frombuffer(arcs, np.intc).reshape(-1, 4).T
        return cls(np.rec.fromarrays(columns, _ARC_DTYPE).tobytes(), bytes(finals))

    def ordinals(
        self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the ordinal of each non-empty slice of ``codes``, or -1 for an unknown term.

        Lookups are vectorized: all slices advance together until they end or have no matching arc.
        """
        label_sets, arc_offsets, targets, outputs = self._indexed()
        result = np.full(len(starts), -1)
        active, positions = np.arange(len(starts)), starts
        state = np.full(len(starts), len(self.finals) - 1, np.int32)
        total = np.zeros(len(starts), np.int32)
        while len(active) and len(targets):
            slot, bit = _locate_label_bits(state, codes[positions])
            labels = label_sets[slot]
            arc = arc_offsets[slot] + np.bitwise_count(labels & (bit - 1))
            state, total = targets.take(arc, mode="clip"), total + outputs.take(
                arc, mode="clip"
            )
            positions = positions + 1
            has_arc = (labels & bit) != 0
            at_end = positions == stops[active]
            accepted = np.flatnonzero(has_arc & at_end & self.finals[state])
            result[active[accepted]] = total[accepted]
            pending = np.flatnonzero(has_arc & ~at_end)
            active, positions, state, total = (
                x[pending] for x in (active, positions, state, total)
            )
        return result

    def _indexed(self) -> tuple[np.ndarray, ...]:
        """Build and cache the tables for constant-time arc lookup.

        An arc's index is its bitset's offset plus the popcount of the bits below its label.
        """
        if self._index is None:
            slots, bits = _locate_label_bits(self.arcs["state"], self.arcs["label"])
            label_sets = np.zeros(len(self.finals) << (8 - _BITSET_SHIFT), np.uint32)
            np.add.at(label_sets, slots, bits)
            counts = np.bitwise_count(label_sets)
            arc_offsets = np.cumsum(counts, dtype=np.int32) - counts
            transitions = self.arcs["target"].copy(), self.arcs["output"].copy()
            self._index = label_sets, arc_offsets, *transitions
        return self._index


def _locate_label_bits(
    states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and bit mask for each (state, label) pair."""
    slots = (states << (8 - _BITSET_SHIFT)) | (labels >> _BITSET_SHIFT)
    return slots, np.uint32(1) << (labels & ((1 << _BITSET_SHIFT) - 1))
