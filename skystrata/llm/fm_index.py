"""An FM-index over a sequence of integers (Ferragina and Manzini, "Indexing compressed text", 2005)."""

import numpy as np

from skystrata.llm.batches import sizes_to_offsets
from skystrata.llm.wavelet import BitPlane, WaveletMatrix


class FmIndex:
    """Stores the Burrows-Wheeler transform as a wavelet matrix, plus every ``sample_rate``-th suffix position.

    Symbols must be positive; 0 is the end-of-text sentinel. A *row* is an index into the sorted suffixes. Neither the
    text nor the full suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._preceding = WaveletMatrix.of(text[suffixes - 1])
        self._first_row = sizes_to_offsets(np.bincount(text))
        self._is_sampled = BitPlane.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of suffixes that start with each phrase ``symbols[start:start + length]``.

        Backward search is vectorized across all phrases, one symbol per step. Negative symbols never match.
        """
        rows = np.tile([[0], [len(self._preceding)]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - step]
            in_alphabet = (query_symbols > 0) & (
                query_symbols < len(self._first_row) - 1
            )
            rows[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            query_symbols = query_symbols[in_alphabet]
            rows[:, active] = self._first_row[query_symbols] + self._preceding.rank(
                query_symbols, rows[:, active]
            )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.access(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(1, rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied, so duplicated passages take a logarithmic number of passes
    and all other text takes two or three.
    """
    last_index = len(text) - 1
    suffixes = np.arange(len(text))
    tied_rows = np.arange(len(text))
    ranks, prefix_length = text.astype(np.int64), 1
    while len(tied_rows):
        tied_suffixes = suffixes[tied_rows]
        keys = (
            ranks[tied_suffixes] << 32
            | ranks[np.minimum(tied_suffixes + prefix_length, last_index)]
        )
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffixes[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        tied_rows = tied_rows.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length = 2 * prefix_length
    return suffixes
