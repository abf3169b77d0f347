"""A bit vector with rank and select."""

from functools import cached_property

import numpy as np

from tickloom.llm.arrays import sizes_to_bounds

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A vector of ``size`` bits stored in little-endian 64-bit ``words``. The last word is never full."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Build a bit vector from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, (len(bits) // 64 + 1) * 8 - len(packed))).view("<u8"),
            len(bits),
        )

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """Two-level rank directory: set bits before each 1,024-word superblock, and 16-bit relative ranks per word."""
        word_ranks = sizes_to_bounds(np.bitwise_count(self.words))[:-1]
        coarse = word_ranks[::1024].copy()
        return coarse, (word_ranks - np.repeat(coarse, 1024)[: len(word_ranks)]).astype(
            np.uint16
        )

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 > 0

    def rank(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position, in constant time."""
        coarse, fine = self._directory
        word = positions >> 6
        ones = (
            coarse[word >> 10]
            + fine[word]
            + np.bitwise_count(self.words[word] & _LOW_BIT_MASKS[positions & 63])
        )
        return ones if bit else positions - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank, in logarithmic time."""
        positions = np.zeros(len(ranks), np.int64)
        for level in reversed(range(self.size.bit_length())):
            candidates = np.minimum(positions + (1 << level), self.size)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions
