"""Wavelet matrix supporting access, rank and select on an integer sequence without unpacking it.

Bit plane 0 stores the most significant bit of every value. Each subsequent plane stores the next
bit, after the values are stably partitioned by their bit in the previous plane, zeros first. See
Claude, Navarro and Ordonez, "The Wavelet Matrix" (2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from wedgework.llm.batches import sizes_to_offsets


class BitPlane:
    """A bit vector packed into little-endian 64-bit words, with a lazily built rank directory."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padding = 8 * (len(bits) // 64 + 1) - len(packed)
        return cls(np.pad(packed, (0, padding)).view("<u8"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_index = positions >> 6
        return self._ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_index] if bit else ~self.words[word_index]
        rank_in_word = ranks - prefix_counts[word_index]
        bit_offset = np.zeros(len(ranks), np.uint64)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            mask = (np.uint64(1) << bit_offset + step) - 1
            bit_offset += step * (np.bitwise_count(words & mask) <= rank_in_word)
        return 64 * word_index + bit_offset.astype(np.int64)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to positions in the next plane, following the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode the full sequence by reversing each stable partition, starting at the last plane."""
        values = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned = values
            values = np.empty_like(values)
            values[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            values[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            values = values << 1 | bits
            positions = plane.descend(positions, bits)
        return values

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` before each position."""
        bounds = self._descend(value, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def occurrences(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        positions = np.arange(*self._descend(value, np.array([0, len(self)])))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        if value >> len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(positions, value >> shift & 1)
        return positions
