"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.bits import BitVector


def _map_to_next_level(
    plane: BitVector, bits: np.ndarray | int, indices: np.ndarray
) -> np.ndarray:
    """Map indices with the given bits to the next plane, where 0-bit entries precede 1-bit entries."""
    return np.where(
        bits, plane.rank(0, plane.size) + plane.rank(1, indices), plane.rank(0, indices)
    )


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty id sequence, stored as bit planes of the ids' indices in ``alphabet``, most significant bit first.

    Each plane is stably sorted by the one above it. The alphabet lists the most frequent ids first, so the upper planes
    are nearly all zeros and compress well.
    """

    alphabet: np.ndarray
    planes: list[BitVector]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of non-negative ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & 1 << level > 0
            planes.append(BitVector.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def unpack(self) -> np.ndarray:
        """Decode the full sequence as little-endian uint32."""
        codes = np.zeros(self.planes[0].size, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            lower_codes = codes
            codes = np.empty_like(codes)
            n_zeros = plane.size - np.count_nonzero(bits)
            codes[np.flatnonzero(~bits)] = lower_codes[:n_zeros]
            codes[np.flatnonzero(bits)] = lower_codes[n_zeros:] | 1 << level
        return self.alphabet.astype("<u4")[codes]

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the ids at the given indices."""
        codes = np.zeros_like(indices)
        for plane in self.planes:
            bits = plane.at(indices)
            codes = codes << 1 | bits
            indices = _map_to_next_level(plane, bits, indices)
        return self.alphabet[codes]

    def _path(self, token: int) -> tuple[list[int], range]:
        """Return the bits of a token's code, and the index range of its occurrences below the last plane."""
        matches = np.flatnonzero(self.alphabet == token)
        if not len(matches):
            return [], range(0)
        bits = [
            int(matches[0]) >> level & 1 for level in reversed(range(len(self.planes)))
        ]
        bounds = np.array([0, self.planes[0].size])
        for plane, bit in zip(self.planes, bits):
            bounds = _map_to_next_level(plane, bit, bounds)
        return bits, range(*bounds)

    def count(self, token: int) -> int:
        """Count the occurrences of a token."""
        return len(self._path(token)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the indices at which a token occurs, in ascending order."""
        bits, leaf_range = self._path(token)
        indices = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in zip(reversed(self.planes), reversed(bits)):
            indices = plane.select(bit, indices - bit * plane.rank(0, plane.size))
        return indices
