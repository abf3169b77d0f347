"""Finding benchmark items in a corpus, even with other numbers, names and units.

Items and documents are both read as templates (see :mod:`tickloom.llm.canonical`), and their windows are joined by
hash. The windows that align an item with one place in a document must then fill its slots consistently: where the item
repeats a value the document must too, and different values must stay different. So a re-parameterised question is
caught, while a text that merely has the same phrasing is not. Windows are also joined word for word, which catches
copies whose case was changed.

A Bloom filter of at most 32 MB keeps nearly all windows of the corpus from ever becoming rows.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.llm.arrays import sizes_to_bounds
from tickloom.llm.canonical import CanonicalTexts, canonicalize_texts
from tickloom.llm.tables import (
    broadcast_or_salted_join,
    wrap_rows_in_struct,
    doc_key,
    select_id_and_text,
    text_or_empty,
)
from tickloom.llm.texts import iter_chunks, use_small_batches
from tickloom.plans.scratch import materialize, materialize_with_cleanup

MIN_ITEM_LENGTH = 4

_FILTER_BITS_PER_WINDOW = 64
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (36, 24, 12, 0)
_MIN_WORD_FRACTION = 3 / 8
# A window that the benchmark has more often than this is a stock phrase.
_COMMON_PHRASE_THRESHOLD = 8
_WINDOWS_SCHEMA = "key string, window long, width long, place long, first long, last long, n_tokens long, slots array<long>"


@dataclass(frozen=True)
class ContaminationCriteria:
    """What it takes for a document to hold an item.

    Attributes:
        window: How many consecutive symbols must agree.
        min_tokens: Consistent windows must cover so many of the item's tokens,
        min_share: or this share of them.
        min_consistency: The least ratio of distinct slot values to distinct pairings of them. The default forgives one
            coincidence among five.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8

    def __post_init__(self):
        if self.window < 1:
            raise ValueError(f"a window needs at least one token, got {self.window}")

    def suffices(self) -> Column:
        """Whether ``matched`` of an item's ``n_tokens`` are enough."""
        return col("matched") >= least(
            lit(self.min_tokens), self.min_share * col("n_tokens")
        )


def _window_rows(
    keys: pa.Array,
    reading: CanonicalTexts,
    width: int,
    hashes: np.ndarray,
    at: np.ndarray,
) -> pa.RecordBatch:
    """The windows at these places, without those that cross the end of a text or are little else than slots."""
    owners = np.searchsorted(reading.bounds, at, side="right") - 1
    values = reading.values[at[:, None] + np.arange(width)]
    usable = (at + width <= reading.bounds[owners + 1]) & (
        (values == 0).mean(axis=1) >= _MIN_WORD_FRACTION
    )
    at = at[usable]
    owners = owners[usable]
    values = values[usable].view(np.int64)
    origin = reading.tokens[reading.bounds[owners]]
    slot_bounds = sizes_to_bounds(np.count_nonzero(values, axis=1)).astype(np.int32)
    return pa.record_batch(
        {
            "key": keys.take(owners),
            "window": hashes[at].view(np.int64),
            "width": np.full(len(at), width),
            "place": at - reading.bounds[owners],
            "first": reading.tokens[at] - origin,
            "last": reading.tokens[at + width] - origin - 1,
            "n_tokens": reading.tokens[reading.bounds[owners + 1]] - origin,
            "slots": pa.ListArray.from_arrays(slot_bounds, values[values != 0]),
        }
    )


def _item_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """All full windows. An item too short for one is a single narrower window."""
    for items in iter_chunks(batches):
        for reading in canonicalize_texts(items["text"]):
            for width, hashes in reading.windows(
                range(min(MIN_ITEM_LENGTH, window), window + 1)
            ):
                whole_items = reading.bounds[:-1][np.diff(reading.bounds) == width]
                at = np.arange(len(hashes)) if width == window else whole_items
                yield _window_rows(
                    items["key"].combine_chunks(), reading, width, hashes, at
                )


def _document_windows(
    batches: Iterator[pa.RecordBatch], widths: Collection[int], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    def passes(hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = (hashes >> shift & 8 * len(bloom.value) - 1).view(np.int64)
        return bloom.value[bit >> 3] >> (bit & 7) & 1 > 0

    for docs in iter_chunks(batches):
        for reading in canonicalize_texts(docs["text"]):
            for width, hashes in reading.windows(widths):
                at = np.flatnonzero(passes(hashes, _PROBE_SHIFTS[0]))
                for shift in _PROBE_SHIFTS[1:]:
                    at = at[passes(hashes[at], shift)]
                yield _window_rows(
                    docs["key"].combine_chunks(), reading, width, hashes, at
                )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """The filter's bytes. Executors set the bits, and at most its own words are collected."""
    size = min(
        _FILTER_BITS_PER_WINDOW << windows.count().bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        shiftrightunsigned("window", shift).bitwiseAND(size - 1)
        for shift in _PROBE_SHIFTS
    )
    bits = windows.select(explode(array(*probes)).alias("bit"))
    used = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    words = np.zeros(size // 64, "<i8")
    words[used[0].to_numpy()] = used[1].to_numpy()
    return words.view(np.uint8)


def _slot_consistency(pairs: Column) -> Column:
    """How nearly distinct pairs of slot values map one to one: 1 if they do, and less for each value with a rival."""
    fewest = least(
        F.size(array_distinct(pairs["item_slots"])),
        F.size(array_distinct(pairs["slots"])),
    )
    return coalesce(try_divide(fewest, F.size(pairs)), lit(1.0))


def _coverage(covered: Column) -> Column:
    return F.size(array_distinct(flatten(collect_set(covered))))


def _build_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """The windows of the documents that pass the Bloom filter, and all windows of the items."""
    use_small_batches(docs.sparkSession)
    keyed_text = doc_key().alias("key"), make_valid_utf8(text_or_empty()).alias("text")
    items = (
        benchmark.select(col("item_id").alias("doc_id"), "text")
        .select(*keyed_text)
        .distinct()
    )
    known = materialize(
        items.mapInArrow(partial(_item_windows, window=window), _WINDOWS_SCHEMA)
    )
    widths = {row.width for row in known.select("width").distinct().collect()}
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(known))
    seen = docs.select(*keyed_text).mapInArrow(
        partial(_document_windows, widths=widths, bloom=bloom), _WINDOWS_SCHEMA
    )
    return (
        materialize(
            seen.select(
                col("key").alias("doc_key"), "window", "place", "slots"
            ).distinct()
        ),
        known.withColumnsRenamed(
            {"key": "item", "place": "item_place", "slots": "item_slots"}
        ),
    )


def _match_windows(
    seen: DataFrame, known: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """The pairs of equal windows that can matter.

    A stock phrase would pair each of its many documents with each of its many items. Where an item's stock phrases
    are not evidence enough, they are joined only to the documents that also have one of its other windows.
    """
    phrases = materialize(
        known.groupBy("window")
        .count()
        .filter(col("count") > _COMMON_PHRASE_THRESHOLD)
        .drop("count")
    )
    stock = broadcast_or_salted_join(known, phrases, "window", "item", "left_semi")
    reach = stock.groupBy("item", "n_tokens").agg(
        _coverage(sequence("first", "last")).alias("matched")
    )
    weak = materialize(
        stock.join(reach.filter(~evidence.suffices()), "item", "left_semi")
    )
    telling = broadcast_or_salted_join(
        seen,
        materialize(known.join(weak, ["item", "window"], "left_anti")),
        "window",
        "doc_key",
    )
    suspected = broadcast_or_salted_join(
        telling.select("doc_key", "item").distinct(), weak, "item", "doc_key"
    )
    return telling.unionByName(suspected.join(seen, ["doc_key", "window"]))


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """A row for each ``doc_key`` that holds an item."""
    hits = _match_windows(*_build_windows(docs, benchmark, evidence.window), evidence)
    alignments = hits.groupBy(
        "doc_key",
        "item",
        "n_tokens",
        col("place") - col("item_place"),
        F.size("slots") > 0,
    )
    aligned = alignments.agg(
        array_distinct(flatten(collect_set(sequence("first", "last")))).alias(
            "covered"
        ),
        array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots")))).alias(
            "pairs"
        ),
    )
    consistent = aligned.filter(
        _slot_consistency(col("pairs")) >= evidence.min_consistency
    )
    matches = consistent.groupBy("doc_key", "item", "n_tokens").agg(
        _coverage(col("covered")).alias("matched"),
        _coverage(when(F.size("pairs") == 0, col("covered"))).alias("verbatim"),
    )
    item_id = regexp_extract("item", "^(.+):", 1).try_cast("long")
    return (
        matches.filter(evidence.suffices())
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set(item_id)).alias("item_ids"),
            F.max(col("matched") / col("n_tokens")).alias("overlap"),
            bool_or(col("verbatim") < col("matched")).alias("reparameterised"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Tell for each document which items of ``benchmark`` (``item_id``, ``text``) it holds.

    Texts are searched whole. A null or empty one is clean, and so is everything if the benchmark is empty. Items of
    fewer than ``SHORTEST_ITEM`` tokens prove nothing and are ignored; one with a null id counts but is not listed.
    Document ids may be null or repeat, and every row is returned. No rows give no rows, and other columns are ignored.

    Returns:
        For each row: ``doc_id``, ``contaminated``, ``item_ids``, ``overlap`` (the largest share of an item) and
        ``reparameterised`` (whether some slot was filled differently).
    """
    findings = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_contaminated_docs(docs, benchmark, evidence)
    )
    return broadcast_or_salted_join(
        select_id_and_text(docs).select("doc_id", doc_key()),
        findings,
        "doc_key",
        "doc_key",
        "left",
    ).select(
        "doc_id",
        isnotnull("overlap").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("overlap").alias("overlap"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """The rows, with all their columns, that :func:`find_contamination` finds clean."""
    findings = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_contaminated_docs(docs, benchmark, evidence).select("doc_key"),
    )
    return broadcast_or_salted_join(
        wrap_rows_in_struct(docs), findings, "doc_key", "doc_key", "left_anti"
    ).select("row.*")
