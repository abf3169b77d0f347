"""Vectorized tokenization and hashing of text batches, without creating a Python object per token."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    positions_within_segments,
    run_bounds,
)

CHUNK_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default lets a batch of documents grow to 64 MB, and the JVM and Python each hold several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into tables, ending each with the first row that brings its ``text`` to ``chunk_bytes``."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        bounds = sizes_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while (end := np.searchsorted(bounds, bounds[start] + remaining_bytes)) <= len(
            batch
        ):
            yield pa.Table.from_batches([*pending, batch.slice(start, end - start)])
            pending = []
            remaining_bytes = chunk_bytes
            start = end
        if start < len(batch):
            pending.append(batch.slice(start))
            remaining_bytes -= bounds[-1] - bounds[start]
    if pending:
        yield pa.Table.from_batches(pending)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null texts to UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def concat_texts(texts: Iterable[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a newline after each, and return the buffer and each text's bounds."""
    parts = list(texts)
    return b"\n".join([*parts, b""]), sizes_to_bounds(
        np.array([len(part) + 1 for part in parts], np.int64)
    )


class TokenRanges(NamedTuple):
    """The byte ranges of the tokens in concatenated texts, with ``bounds`` delimiting each text's tokens."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_tokens(
    buffer: bytes, text_bounds: np.ndarray, class_table: bytes
) -> TokenRanges:
    """Find maximal runs of same-class bytes. ``class_table`` maps each byte to a class, with 0 for separators."""
    byte_classes = np.frombuffer(buffer.translate(class_table), np.uint8)
    run_offsets = run_bounds(byte_classes)
    is_token = byte_classes[run_offsets[:-1]] > 0
    starts = run_offsets[:-1].compress(is_token)
    return TokenRanges(
        starts, run_offsets[1:].compress(is_token), np.searchsorted(starts, text_bounds)
    )


def hash_ranges(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, eight bytes at a time. Ranges must be non-empty."""
    uint64_view = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + (
        positions_within_segments(block_counts) << 3
    )
    bytes_left = np.repeat(ends, block_counts) - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    prefix_sums = np.cumulative_sum(
        mix64(blocks + GOLDEN_RATIO_64 * bytes_left.view(np.uint64)),
        include_initial=True,
    )
    return np.diff(prefix_sums[sizes_to_bounds(block_counts)])


def lag_within_text(values: np.ndarray, bounds: np.ndarray, default: int) -> np.ndarray:
    """Return the previous token's value within each text, or ``default`` for a text's first token."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[bounds] = default
    return shifted[:-1]


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum token values per text, adding them in order so that batching cannot affect floating-point rounding."""
    sizes = np.diff(bounds)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))
