"""A run-length Burrows-Wheeler index with sampled run ends (Gagie, Navarro and Prezza, 2020), built per task."""

import numpy as np

from tickloom.llm.arrays import sizes_to_bounds, run_start_mask, stable_argsort
from tickloom.llm.bits import BitVector

# Bytes between traversal entry points. Having many lets NumPy advance thousands of traversals at once.
_STRIDE = 128


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array (empty suffix first) and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size, prefix_len = len(text) + 1, 4
    symbols = np.pad(text.astype(np.int64) + 1, (0, prefix_len))
    keys = sum(
        symbols[offset : offset + size] << 9 * (prefix_len - 1 - offset)
        for offset in range(prefix_len)
    )
    rows = np.arange(size)
    positions = np.arange(size)
    ranks = np.empty(size, np.int32)
    while len(rows):
        order = stable_argsort(keys)
        positions = positions[order]
        is_group_start = run_start_mask(keys[order])
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        ranks[positions] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << size.bit_length() | ranks[positions + prefix_len]
        prefix_len *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array, ranks


def _common_prefix_length(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length, capped at ``max_length``, for each pair of distinct text positions."""
    symbols = np.append(text, np.int16(-1))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for length in range(1, max_length + 1):
        matched = np.flatnonzero(symbols[left] == symbols[right])
        active_pairs = active_pairs[matched]
        left = left[matched] + 1
        right = right[matched] + 1
        lengths[active_pairs] = length
    return lengths


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at run ends.

    Each run stores the row offset of its LF mapping, which steps one byte left in the text. The mapping keeps adjacent
    rows of a run adjacent, so a suffix's lexicographic predecessor also moves one byte left. Only the first row of a
    run gets a new predecessor, which comes from the sampled end of another run.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, ranks = _build_suffix_array(text)
        bwt = np.append(text, np.int16(-1))[suffix_array - 1]
        is_head = run_start_mask(bwt)
        heads = np.flatnonzero(is_head)
        symbol_order = np.argsort(bwt[heads], kind="stable")
        starts = heads[symbol_order]
        ends = np.append(heads[1:], len(suffix_array))[symbol_order]

        self._text = text
        self._is_head = BitVector.of(is_head)
        self._heads = heads
        self._shifts = np.empty_like(heads)
        self._neighbours = np.empty_like(heads)
        self._shifts[symbol_order] = sizes_to_bounds(ends - starts)[:-1] - starts
        self._neighbours[symbol_order] = (np.roll(suffix_array[ends - 1], 1) - 1) % len(
            suffix_array
        )
        self._entry_rows = ranks[::-_STRIDE].astype(np.int64)
        self._entry_neighbours = suffix_array[self._entry_rows - 1]

    @property
    def runs(self) -> int:
        """The number of BWT runs, which barely grows when text is repeated."""
        return len(self._heads)

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length (up to ``max_length``) of each suffix's longest match among those sorting before it."""
        text = self._text
        rows = self._entry_rows
        predecessors = self._entry_neighbours
        predecessors_by_step = np.empty((_STRIDE, len(rows)), np.int64)
        for step in range(_STRIDE):
            run_idx = self._is_head.rank(1, rows + 1) - 1
            predecessors_by_step[step] = predecessors = np.where(
                rows == self._heads[run_idx],
                self._neighbours[run_idx],
                predecessors - 1,
            )
            rows = rows + self._shifts[run_idx]
        match_starts = predecessors_by_step.T.ravel()[: len(text)][::-1]

        # A match that extends the next position's match is one byte longer. Only the others need a byte comparison.
        extends_next = (match_starts[:-1] + 1 == match_starts[1:]) & (
            text[:-1] == text.take(match_starts[:-1], mode="clip")
        )
        breaks = np.append(np.flatnonzero(~extends_next), len(text) - 1)
        ends = breaks + _common_prefix_length(
            text, breaks, match_starts[breaks], max_length
        )
        return match_starts, np.minimum(
            np.repeat(ends, np.diff(breaks, prepend=-1)) - np.arange(len(text)),
            max_length,
        )

    def repeats(self, width: int, valid_mask: np.ndarray) -> np.ndarray:
        """Flag the positions in ``valid_mask`` that start the same ``width`` bytes as an earlier valid position."""
        match_starts, lengths = self.matching_statistics(width)
        # Matches of ``width`` bytes chain all occurrences of a string. Find each chain's root by pointer jumping.
        active = np.flatnonzero(lengths >= width)
        roots = np.arange(len(match_starts))
        roots[active] = parents = match_starts[active]
        while len(active):
            roots[active] = grandparents = roots[parents]
            active = active.compress(grandparents != parents)
            parents = grandparents.compress(grandparents != parents)
        positions = np.flatnonzero(valid_mask)
        first_occurrence = np.full(len(match_starts), len(match_starts))
        np.minimum.at(first_occurrence, roots[positions], positions)
        return valid_mask & (first_occurrence[roots] < np.arange(len(match_starts)))
