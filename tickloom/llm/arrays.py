"""NumPy and Arrow utilities shared by the tasks of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative 64-bit keys.

    NumPy sorts values several times faster than it sorts indices, so each index is packed into its key's low bits. If
    that truncates the keys, a second sort on the full keys corrects the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> truncated_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and each input key's index into them."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start), codes


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_bytes``, never splitting a key's rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(len(batch) * target_bytes // (4 * batch.nbytes + 1), 1)
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            last_key = chunk[key][-1]
            split_index = chunk[key].index(last_key).as_py()
            if (
                sum(rows.nbytes for rows in buffered) >= target_bytes
                and buffered[-1][key][-1] != last_key
            ):
                yield pa.Table.from_batches([*buffered, chunk.slice(0, split_index)])
                buffered, chunk = [], chunk.slice(split_index)
            buffered.append(chunk)
    if buffered:
        yield pa.Table.from_batches(buffered)
