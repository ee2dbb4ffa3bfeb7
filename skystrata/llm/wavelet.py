"""A wavelet matrix that stores an integer sequence as bit planes and supports access, rank and select queries.

This is the level-wise form of a wavelet tree, suited to large alphabets. All operations are vectorized, so a
batch of queries takes a single traversal of the planes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
# Row i has the lowest i bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view(np.uint64)


class BitPlane:
    """A packed bit vector with a cumulative popcount per block for constant-time rank queries."""

    def __init__(self, packed: bytes, size: int):
        self.packed = packed
        self.size = size

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        # Pad so that the position one past the end also falls within a block.
        padded_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_bytes, b"\0"),
            len(bits),
        )

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before_block[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bit value before the corresponding position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self._blocks[block] & _PREFIX_MASKS[bit_offset]
        ).sum(axis=-1, dtype=np.int64)
        ones = self._ones_before_block[block] + ones_in_block
        return np.where(bits, ones, positions - ones)

    def select(self, bits: np.ndarray | int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each bit value's occurrence with the given zero-based rank."""
        positions = np.zeros_like(ranks)
        for step in reversed(range(self.size.bit_length())):
            candidates = np.minimum(positions + (1 << step), self.size)
            positions = np.where(
                self.rank(bits, candidates) <= ranks, candidates, positions
            )
        return positions

    @cached_property
    def _blocks(self) -> np.ndarray:
        return np.frombuffer(self.packed, np.uint64).reshape(-1, _BLOCK_BITS // 64)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return np.append(
            0, np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """One plane per bit, most significant first. After each plane, symbols are stably sorted by that plane's bit."""

    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from non-negative integers."""
        max_symbol = int(symbols.max(initial=1))
        symbols = symbols.astype(np.min_scalar_type(max_symbol))
        planes = []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts. Much faster than calling ``access`` on every position."""
        symbols = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            unsorted = np.empty_like(symbols)
            unsorted[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = unsorted
        return symbols

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols at the given positions and their ranks (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        bounds = np.stack([symbols, positions])
        for plane in self.planes:
            bits = plane.access(bounds[1])
            symbols = symbols << 1 | bits
            bounds = plane.rank(bits, bounds) + bits * plane.zeros
        return symbols, bounds[1] - bounds[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._descend(
            symbols, np.zeros_like(symbols)
        )

    def select(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each symbol's occurrence with the given zero-based rank. The occurrence must exist."""
        positions = self._descend(symbols, np.zeros_like(symbols)) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bits = symbols >> shift & 1
            positions = plane.select(bits, positions - bits * plane.zeros)
        return positions

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions through all planes to the final ordering, in which equal symbols are contiguous."""
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = symbols >> shift & 1
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return positions
