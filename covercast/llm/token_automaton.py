"""Byte-pair encoding (BPE) compiled to a finite automaton, so no merges run at encoding time.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024), and
Cognetta and Okazaki, "Tokenization as Finite-State Transduction" (2024).
"""

from array import array
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

_MAX_CODE_POINT = "\U0010ffff"


class TokenAutomaton:
    """A DFA that accepts exactly the token sequences the BPE merges can produce.

    Construction starts from a single state with a self-loop for each of the ``base_tokens``, the
    token ids of symbols 0, 1 and so on. Each ``(left, right, merged)`` is then applied in order.

    All arcs for a token share a target state, so a state is identified by the preceding token, or
    ``None`` for the start state. States allow almost every token, so only the forbidden ones are
    stored: one bitset per first symbol, over the ``tokens`` starting with it in lexicographic order.
    """

    def __init__(
        self, base_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        self.spelling = {token: chr(symbol) for symbol, token in enumerate(base_tokens)}
        for left, right, merged in merges:
            self.spelling[merged] = self.spelling[left] + self.spelling[right]
        self.tokens = sorted(self.spelling, key=self.spelling.get)
        self._spellings = sorted(self.spelling.values())
        self._places = {token: index for index, token in enumerate(self.tokens)}
        self._in_use = dict.fromkeys(map(chr, range(len(base_tokens))), 1)
        # Most bitsets are shared between states, which reference them by index into this list.
        self._bit_sets = [0]
        self._lacks: dict[int | None, dict[str, int]] = dict.fromkeys(
            [None, *base_tokens], {}
        )
        for merge, descendant_mask in zip(merges, self._heirs_of_right_parts(merges)):
            self._apply_gadget(*merge, descendant_mask)

    def place(self, prefix: str) -> int:
        """Return the index in ``tokens`` where the range of tokens with this prefix starts."""
        return bisect_left(self._spellings, prefix)

    def arcs(self, state: int | None, first_symbol: str) -> int:
        """Return the bitset of allowed next tokens that start with ``first_symbol``."""
        return (
            self._in_use[first_symbol]
            & ~self._bit_sets[self._lacks[state].get(first_symbol, 0)]
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the word it decodes to."""
        steps = zip((None, *tokens), tokens)
        return all(
            self.arcs(src, self.spelling[dst][0]) & self._bit(dst) for src, dst in steps
        )

    def _bit(self, token: int) -> int:
        return 1 << (self._places[token] - self.place(self.spelling[token][0]))

    def _apply_gadget(
        self, left: int, right: int, merged: int, descendant_mask: int
    ) -> None:
        """Apply a merge, replacing each ``left``, ``right`` path with a single ``merged`` arc.

        The new arc runs from the source of ``left`` to the target of ``right``. ``left`` is
        redirected to a copy of its old target without ``right``. No-op if there is no such path.
        """
        if self.accepts((left, right)):
            self._in_use[self.spelling[merged][0]] |= self._bit(merged)
            self._lacks[merged] = self._lacks[right]
            forbidden = self._lacks[left]
            symbol = self.spelling[right][0]
            self._lacks[left] = forbidden | {symbol: len(self._bit_sets)}
            self._bit_sets.append(
                self._bit_sets[forbidden.get(symbol, 0)] | descendant_mask
            )

    def _heirs_of_right_parts(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> list[int]:
        """Return, for each merge, a bitset of its right token and that token's descendants.

        Descendants are the tokens that later merges build by appending to it, so their arcs share
        its source states. Forbidding them up front saves later merges from visiting every state.
        """
        descendants = {token: self._bit(token) for token in self.tokens}
        masks = []
        for left, right, merged in reversed(merges):
            descendants[left] |= descendants.pop(merged)
            masks.append(descendants[right])
        return masks[::-1]


class TransitionTable:
    """The token automaton determinized over symbols, so encoding takes one lookup per byte.

    Each row is a state holding the only token that can end there and the partially matched arcs.
    The full table would be too large, so rows are built lazily and the table is reset once it
    exceeds ``max_rows``.
    """

    def __init__(self, automaton: TokenAutomaton, max_rows: int = 100_000):
        self._automaton = automaton
        self._max_rows = max_rows
        self._start_afresh()

    def encode(
        self, symbols: np.ndarray, is_word_start: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``symbols``, returning the token ids and their end positions.

        A vectorized forward pass advances all words together, then backtracking recovers the tokens.
        """
        if len(self._rows) > self._max_rows:
            self._start_afresh()
        columns = self._columns_of(symbols)
        path = np.zeros(len(symbols), np.int32)
        positions = np.flatnonzero(is_word_start)
        rows = np.zeros(len(positions), np.int32)
        while len(positions):
            path[positions] = rows = self._step(rows, columns[positions])
            active = np.flatnonzero(~is_word_end[positions])
            positions = positions[active] + 1
            rows = rows[active]

        token_lengths = np.array(self._widths)
        is_token_end = np.zeros(len(symbols), bool)
        positions = np.flatnonzero(is_word_end)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - token_lengths[path[positions]]
            positions = positions[~is_word_start[positions + 1]]
        token_ends = np.flatnonzero(is_token_end)
        return np.array(self._tokens)[path[token_ends]], token_ends

    def _start_afresh(self) -> None:
        """Reset to the start state, row 0. No transition targets it, so 0 marks a missing entry."""
        self._rows: list[tuple] = [(None, ())]
        self._row_numbers: dict[tuple, int] = {}
        self._tokens, self._widths = array("I", [0]), array("i", [0])
        self._symbols = np.zeros(0, int)
        self._next = np.zeros((1, 0), np.int32)

    def _columns_of(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols to column indices, adding a column for each unseen symbol."""
        new_symbols = np.setdiff1d(np.flatnonzero(np.bincount(symbols)), self._symbols)
        if len(new_symbols):
            self._symbols = np.append(self._symbols, new_symbols)
            self._next = np.pad(self._next, [(0, 0), (0, len(new_symbols))])
        symbol_to_column = np.zeros(self._symbols.max(initial=0) + 1, np.int32)
        symbol_to_column[self._symbols] = np.arange(len(self._symbols))
        return symbol_to_column.take(symbols)

    def _step(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cells = rows.astype(np.intp) * len(self._symbols) + columns
        next_rows = self._next.take(cells)
        if next_rows.all():
            return next_rows
        for cell in np.unique(cells[next_rows == 0]).tolist():
            row, column = divmod(cell, len(self._symbols))
            target = self._follow(*self._rows[row], chr(self._symbols[column]))
            self._next[row, column] = self._row_numbers.get(target) or self._add_row(
                target
            )
        return self._next.take(cells)

    def _follow(self, state: int | None, partial_matches: tuple, symbol: str) -> tuple:
        """Consume ``symbol`` and return the completed token and the remaining partial matches."""
        automaton = self._automaton
        completed_token = None
        next_matches = []
        for prefix, arcs in (*partial_matches, ("", automaton.arcs(state, symbol))):
            extended = prefix + symbol
            start = automaton.place(extended)
            stop = automaton.place(extended + _MAX_CODE_POINT)
            arcs = (arcs >> (start - automaton.place(prefix or symbol))) % (
                1 << (stop - start)
            )
            if arcs:
                lowest_bit = arcs & -arcs
                token = automaton.tokens[start + lowest_bit.bit_length() - 1]
                if automaton.spelling[token] == extended:
                    completed_token, arcs = token, arcs - lowest_bit
            if arcs:
                next_matches.append((extended, arcs))
        return completed_token, tuple(next_matches)

    def _add_row(self, row: tuple) -> int:
        row_idx = self._row_numbers[row] = len(self._rows)
        self._rows.append(row)
        self._tokens.append(row[0])
        self._widths.append(len(self._automaton.spelling[row[0]]))
        if row_idx == len(self._next):
            self._next = np.pad(self._next, [(0, 1 + row_idx // 2), (0, 0)])
        return row_idx
