"""Exact substring deduplication of a corpus using run-length indexes.

An index of the full corpus would not fit in memory, so the text is partitioned to co-locate all copies of a string:

1. Every *window*, a substring of the minimum length, has an *anchor*: its minimizer, the substring with the smallest
   hash. Equal windows have equal anchors, and adjacent windows usually share one.
2. Anchors are counted globally. If an anchor is unique, so are its windows. Any other is assigned a *bucket* (the
   ``home`` column), one of the pages it occurs on, so a long duplicate is shuffled to one bucket as a single *passage*.
3. A *hot* (very frequent) anchor would skew its bucket. Its passages go through the same steps again, with each full
   window as its own anchor. A bucket then receives only text found on its page, regardless of corpus size.
4. Only the first of a set of identical passages is sent to its bucket, since the others are complete duplicates.
5. Each task builds a :class:`RunLengthIndex` over a few buckets at a time, streams its matching statistics, and flags
   every window that matches an earlier one.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    factorize_keys,
    mix64,
    positions_within_segments,
    true_ranges,
    rebatch_by_key,
)
from tickloom.llm.blocks import BLOCK_BYTES, Blocks, read_totals
from tickloom.llm.run_length_index import RunLengthIndex
from tickloom.llm.tables import select_id_and_text
from tickloom.llm.texts import as_bytes, concat_texts
from tickloom.plans.scratch import materialize, materialize_with_cleanup

INDEX_BYTES = 1 << 18
_PAGE_BITS = 12
_BUCKET_BITS = 42
_SCAN_BYTES = 1 << 15

# Corpus sort order. ``start`` is a passage's byte offset in the concatenated texts of ``block``.
_SORT_COLUMNS = ["no_id", "doc_id", "text_hash", "block", "start"]
_PASSAGES_SCHEMA = "no_id boolean, doc_id long, text_hash long, block long, start long, text binary, home long"
_REPEAT_RANGES_SCHEMA = "block long, start long, end long"


def _valid_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the byte offsets in concatenated texts where a window starts and ends in the same text."""
    n_windows = np.maximum(np.diff(bounds) - width, 0)
    return np.repeat(
        np.tile([True, False], len(n_windows)),
        np.column_stack([n_windows, np.diff(bounds) - n_windows]).ravel(),
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``length`` by repeatedly combining it with a shifted copy."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns ``width``-byte windows to buckets using ``anchor``-byte anchors that occur at most ``crowd`` times."""

    width: int
    anchor: int
    crowd: float

    def _segments(
        self, buffer: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor hash of each run of windows that share one anchor occurrence.

        Hash ties resolve to the rightmost anchor. Equal windows have it at the same offset, so they never share a run.
        """
        data = np.frombuffer(buffer, np.uint8)
        valid_mask = _valid_window_mask(bounds, self.width)
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(data) - self.width, _SCAN_BYTES):
            hashes = (
                data[offset : offset + _SCAN_BYTES + self.width - 1] * GOLDEN_RATIO_64
            )
            for level, step in enumerate(_doubling_steps(self.anchor)):
                hashes = (
                    hashes[:-step] * pow(int(GOLDEN_RATIO_64), 1 << level, 1 << 64)
                    + hashes[step:]
                )
            minimizers = hashes
            for step in _doubling_steps(self.width - self.anchor + 1):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            is_valid = valid_mask[offset : offset + len(minimizers)]
            run_starts = np.flatnonzero(
                is_valid
                & (
                    run_start_mask(is_valid)
                    | run_start_mask(minimizers)
                    | (hashes[-len(minimizers) :] == minimizers)
                )
            )
            starts.append(offset + run_starts)
            anchors.append(mix64(minimizers[run_starts]))
        return np.concatenate(starts), np.concatenate(anchors)

    def tally(self, block: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct anchors, each with its count and the minimum hashed id of its pages."""
        starts, anchors = self._segments(*concat_texts(as_bytes(rows["text"])))
        distinct_anchors, anchor_idx = factorize_keys(anchors)
        page_ids = (starts >> _PAGE_BITS) + int(
            mix64(np.array([block + 1], np.uint64))[0] >> 64 - _BUCKET_BITS
        )
        buckets = np.full(len(distinct_anchors), np.iinfo(np.int64).max)
        np.minimum.at(buckets, anchor_idx, page_ids)
        return distinct_anchors, np.column_stack([np.bincount(anchor_idx), buckets])

    def passages(self, block: int, rows: pa.Table, anchor_totals: pa.Table) -> pa.Table:
        """Extract a block's passages whose anchors are repeated. ``home`` is null for passages with a hot anchor."""
        buffer, bounds = concat_texts(as_bytes(rows["text"]))
        starts, anchors = self._segments(buffer, bounds)
        counts, buckets = read_totals(anchor_totals, 2)[factorize_keys(anchors)[1]].T
        row_idx = np.searchsorted(bounds, starts, side="right") - 1
        is_hot = counts > self.crowd

        group_keys = np.where(is_hot, anchors.view(np.int64), buckets)
        first_idx = np.flatnonzero(
            run_start_mask(row_idx)
            | run_start_mask(counts > 1)
            | run_start_mask(is_hot)
            | run_start_mask(group_keys)
        )
        ends = np.minimum(
            np.append(starts[first_idx], len(buffer))[1:],
            bounds[row_idx[first_idx] + 1] - self.width,
        )
        first_idx, ends = first_idx[counts[first_idx] > 1], ends[counts[first_idx] > 1]
        # Periodic text keeps the same anchor at any length. Splitting it into short chunks leaves few distinct ones.
        max_windows = np.where(is_hot[first_idx], self.width, len(buffer))
        n_chunks = -((starts[first_idx] - ends) // max_windows)
        first_idx, ends, max_windows = (
            np.repeat(values, n_chunks) for values in (first_idx, ends, max_windows)
        )
        starts = starts[first_idx] + positions_within_segments(n_chunks) * max_windows
        ends = np.minimum(ends, starts + max_windows) + self.width - 1

        if "block" not in rows.column_names:
            rows = rows.append_column(
                "block", [np.full(len(rows), block)]
            ).append_column("start", [bounds[:-1]])
        source_columns = {
            name: rows[name].take(row_idx[first_idx]) for name in _SORT_COLUMNS
        }
        source_columns["start"] = (
            source_columns["start"].to_numpy() + starts - bounds[row_idx[first_idx]]
        )
        texts = pa.array(
            [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        return pa.table(
            source_columns
            | {
                "text": texts,
                "home": pa.array(buckets[first_idx], mask=is_hot[first_idx]),
            }
        )


def _partition_passages(
    blocks: Blocks, partitioner: _WindowPartitioner
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct passage, and the byte ranges of all its duplicates."""
    bytes_per_anchor = (partitioner.width - partitioner.anchor) / 2 + 2
    anchor_totals = materialize(
        blocks.census(partitioner.tally, (np.add, np.minimum), bytes_per_anchor)
    )
    passages = materialize(
        blocks.visit(anchor_totals, partitioner.passages, _PASSAGES_SCHEMA)
    )
    first_passages = passages.groupBy("text", "home").agg(
        F.min(struct(*_SORT_COLUMNS)).alias("first")
    )
    first_passages = materialize(first_passages.select("first.*", "text", "home"))
    ranges = passages.select(
        "block", "start", (col("start") + F.length("text")).alias("end")
    )
    return first_passages, ranges.exceptAll(
        first_passages.select("block", "start", col("start") + F.length("text"))
    )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_key(batches, "home", INDEX_BYTES):
        passages = chunk.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        buffer, bounds = concat_texts(as_bytes(passages["text"]))
        index = RunLengthIndex(np.frombuffer(buffer, np.uint8))
        starts, ends = true_ranges(
            index.repeats(width, _valid_window_mask(bounds, width))
        )
        passage_idx = np.searchsorted(bounds, starts, side="right") - 1
        offsets = passages["start"].to_numpy()[passage_idx] - bounds[passage_idx]
        block_ids = passages["block"].to_numpy()[passage_idx]
        yield pa.record_batch(
            {
                "block": block_ids,
                "start": starts + offsets,
                "end": ends + offsets + width - 1,
            }
        )


def _find_repeat_ranges(
    spark: SparkSession, blocks: Blocks, width: int, crowd: int, block_bytes: int
) -> DataFrame:
    """Return byte ranges that together cover exactly the windows with an earlier occurrence."""
    passages, duplicate_ranges = _partition_passages(
        blocks, _WindowPartitioner(width, max(2 * width // 5, 1), crowd)
    )
    hot_blocks = Blocks.of(
        passages.filter(isnull("home")).drop("home"),
        block_bytes=max(block_bytes // 2, 1),
    )
    refined_passages, hot_duplicate_ranges = _partition_passages(
        hot_blocks, _WindowPartitioner(width, width, np.inf)
    )
    n_partitions = max(blocks.count // 2, spark.sparkContext.defaultParallelism)
    by_bucket = (
        passages.filter(isnotnull("home"))
        .unionByName(refined_passages)
        .repartition(n_partitions, "home")
    )
    matches = by_bucket.sortWithinPartitions("home").mapInArrow(
        partial(_find_bucket_repeats, width=width), _REPEAT_RANGES_SCHEMA
    )
    return reduce(
        DataFrame.unionByName, [matches, duplicate_ranges, hot_duplicate_ranges]
    )


def _remove_ranges(block: int, rows: pa.Table, marks: pa.Table) -> pa.Table:
    buffer, bounds = concat_texts(as_bytes(rows["text"]))
    starts, ends = np.sort(marks["start"].to_numpy()), np.sort(marks["end"].to_numpy())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )
    span_bounds = np.searchsorted(starts, bounds)
    deduplicated_texts = [
        b"".join(
            buffer[left:right]
            for left, right in zip(
                [doc_start, *ends[low:high]], [*starts[low:high], doc_end - 1]
            )
        )
        for (doc_start, doc_end), (low, high) in zip(
            pairwise(bounds), pairwise(span_bounds)
        )
    ]
    offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(bounds) - 1,
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    crowd: int = 32,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matches are computed on
    the original input, may overlap, and never span documents. Null text is treated as empty, long texts are searched in
    full, and null ids sort last. Documents with the same id are ordered by text hash, and one of a set of duplicate
    rows counts as the first. Empty input gives empty output, and other columns are ignored.

    Args:
        crowd: Frequency above which an anchor is hot and is repartitioned by full window. Does not affect the result.
        block_bytes: Bytes of text a task holds at once, unless a single text is longer. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes`` (in UTF-8), ``spans`` (maximal removed byte ranges, end exclusive),
        ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD where a removal split a character).
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    texts = select_id_and_text(docs).select(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary"),
    )
    spark = docs.sparkSession
    blocks = Blocks.of(texts, block_bytes=block_bytes)
    repeat_ranges = materialize_with_cleanup(
        spark, lambda: _find_repeat_ranges(spark, blocks, min_bytes, crowd, block_bytes)
    )
    deduplicated = blocks.visit(
        repeat_ranges,
        _remove_ranges,
        "doc_id long, n_bytes long, spans array<struct<start:long, end:long>>, kept binary",
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))
