"""Near-duplicate detection using SimHash (Charikar, 2002) with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is split into a ring of ``m = d + 1`` segments. If two fingerprints differ in at most ``d`` bits, some
segment starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``. That threshold
is 0 for the first segment, which therefore serves as a bucket key. Within a bucket, the longer chains prune candidate
pairs before the full Hamming distance is computed.

All members of a bucket share its segment, so the same property holds for a ring of their remaining bits. Oversized
buckets are split recursively on that ring. No edge is lost, and the buckets that a task compares are bounded in size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.llm.arrays import rebatch_by_key
from tickloom.llm.components import to_star_edges, connected_components
from tickloom.llm.tables import (
    broadcast_or_salted_join,
    doc_key,
    select_id_and_text,
    keep_group_representatives,
)
from tickloom.llm.texts import as_bytes, use_small_batches
from tickloom.plans.scratch import materialize, materialize_with_cleanup

HASH_SEED = 42
MAX_BUCKET_SIZE = 1024

_COMPARED_BYTES = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            )
        )
        hashes = np.array(
            [
                xxh64_intdigest(shingle, HASH_SEED)
                for shingle in map(b" ".join, shingles)
            ],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles. A text shorter than ``shingle_words`` forms one shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(text_bytes, shingle_words)
                    for text_bytes in as_bytes(texts)
                ),
                "<i8",
            )
        )

    return simhash(text)


@dataclass(frozen=True)
class _SegmentRing:
    """Splits the low ``free_bits`` of an integer into ``distance + 1`` equal segments, excluding any remainder bits."""

    free_bits: int
    distance: int

    @property
    def segment_bits(self) -> int:
        return self.free_bits // (self.distance + 1)

    def chain_budgets(self) -> Iterator[tuple[int, int]]:
        """Yield the bit mask (excluding the first segment) and Hamming distance threshold of each longer chain."""
        for length in range(2, self.distance + 1):
            yield (
                1 << (length - 1) * self.segment_bits
            ) - 1, length * self.distance // (self.distance + 1)


def _extract_bits(value: str, offset: int, n_bits: int) -> Column:
    return shiftrightunsigned(value, offset).bitwiseAND(
        -1 if n_bits == 64 else (1 << n_bits) - 1
    )


def _split_buckets(entries: DataFrame, ring: _SegmentRing) -> DataFrame:
    """Emit one row per segment, hashing it into ``bucket`` and rotating ``rest`` to start at the next segment."""
    width = ring.segment_bits
    ring_bits = ring.segment_bits * (ring.distance + 1)

    def build_entry(offset: int) -> Column:
        upper_bits = ring_bits - offset - width
        rest = _extract_bits("rest", offset + width, upper_bits).bitwiseOR(
            shiftleft(_extract_bits("rest", 0, offset), upper_bits)
        )
        rest = rest.bitwiseOR(
            shiftleft(
                _extract_bits("rest", ring_bits, ring.free_bits - ring_bits),
                ring_bits - width,
            )
        )
        return struct(
            xxhash64("bucket", lit(offset), _extract_bits("rest", offset, width)).alias(
                "bucket"
            ),
            rest.alias("rest"),
        )

    return entries.select(
        "fingerprint", inline(array(*map(build_entry, range(0, ring_bits, width))))
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], ring: _SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Find near-duplicate fingerprints in each bucket, emitting only the edges needed to connect them."""
    for entries in rebatch_by_key(batches, "bucket", _COMPARED_BYTES):
        buckets = entries["bucket"].to_numpy()
        fingerprints = entries["fingerprint"].to_numpy()
        rest = entries["rest"].to_numpy().view(np.uint64)
        sources = [fingerprints[:0]]
        targets = [fingerprints[:0]]
        active = np.arange(len(buckets))
        for offset in range(1, len(buckets)):
            active = active[active + offset < len(buckets)]
            candidates = active = active[buckets[active] == buckets[active + offset]]
            if not len(active):
                break
            for mask, threshold in ring.chain_budgets():
                candidates = candidates[
                    np.bitwise_count(
                        (rest[candidates] ^ rest[candidates + offset]) & mask
                    )
                    <= threshold
                ]
            candidates = candidates[
                np.bitwise_count(
                    (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                        np.uint64
                    )
                )
                <= ring.distance
            ]
            sources.append(fingerprints[candidates])
            targets.append(fingerprints[candidates + offset])
        yield pa.record_batch(
            list(to_star_edges(np.concatenate(sources), np.concatenate(targets))),
            ["node", "other"],
        )


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, got {max_distance}")
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumns({"bucket": lit(0), "rest": col("fingerprint")})
    )
    ring, edges = _SegmentRing(64, max_distance), []
    while entries is not None:
        bucketed, entries = materialize(_split_buckets(entries, ring)), None
        next_ring = _SegmentRing(ring.free_bits - ring.segment_bits, max_distance)
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count")
        )
        if next_ring.segment_bits and not oversized_buckets.isEmpty():
            bucketed, entries = (
                broadcast_or_salted_join(
                    bucketed, oversized_buckets, "bucket", "rest", how
                )
                for how in ("left_anti", "left_semi")
            )
        by_bucket = bucketed.repartition("bucket").sortWithinPartitions("bucket")
        edges.append(
            by_bucket.mapInArrow(
                partial(_compare_within_buckets, ring=ring), "node long, other long"
            )
        )
        ring = next_ring
    return reduce(DataFrame.unionByName, edges)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the ``size`` and ``first`` member of its connected component."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    use_small_batches(docs.sparkSession)
    simhash = simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        select_id_and_text(docs).select("doc_id", doc_key(), simhash)
    )
    roots = connected_components(
        find_similarity_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = broadcast_or_salted_join(
        fingerprints, roots, "fingerprint", "doc_key", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "doc_key")
    groups = (
        with_roots.groupBy("root")
        .agg(F.min(sort_key).alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    with_groups = broadcast_or_salted_join(
        with_roots, materialize(groups), "root", "doc_key", "left"
    )
    return with_groups.withColumns(
        {"first": coalesce("first", sort_key), "size": coalesce("size", lit(1))}
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents connected by :func:`simhash_fingerprint` Hamming distances of at most ``max_distance``.

    Null text is treated as empty, and long texts are not truncated. Texts without words have fingerprint 0, which is
    matched like any other. Null ids sort last. Every row is returned, including duplicates. Empty input gives empty
    output, and other columns are ignored.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id in
        its group) and ``component_size``.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_duplicate_groups(docs, shingle_words, max_distance),
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`find_near_duplicates` group, preserving all columns."""
    is_representative = col("doc_key") == col("first.doc_key")

    def get_group_members() -> DataFrame:
        return (
            _assign_duplicate_groups(docs, shingle_words, max_distance)
            .filter("size > 1")
            .withColumn("stays", is_representative)
        )

    return keep_group_representatives(docs, get_group_members)
