"""Toxicity veto for the quality classifier.

An importance weight is an average, which dilutes a few abusive words. A second likelihood ratio, between hashed unigram
models of toxic and non-toxic text, is therefore computed over a document's highest-scoring window. The two models
differ only in the *flagged* words, which the labels show to be strongly associated with toxic text. A word that never
occurs in non-toxic text can veto a document on its own, while an ambiguous one needs other flagged words nearby.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from tickloom.llm.arrays import combine_hashes, run_start_mask, mix64
from tickloom.llm.quality_features import hash_to_bucket, tokenize_and_hash
from tickloom.llm.tables import broadcast_or_salted_join, text_or_empty
from tickloom.llm.texts import iter_chunks, lag_within_text, use_small_batches
from tickloom.plans.scratch import materialize, temporary_tables

# Far more buckets than the n-gram models use, since a hash collision with a flagged word causes false positives.
WORD_BUCKETS = 1 << 22
VETO_TOKENS = 256
VETO_LOG_ODDS = log(100)

# A word is flagged if its toxic to non-toxic document ratio exceeds these odds and it passes this significance level.
_FLAGGED_WORD_MIN_ODDS = 3
_FLAGGED_WORD_SIGNIFICANCE = 0.01
_SHINGLE_TOKENS = 5
_NUM_MINHASHES = 4
_DOC_COUNT_BUCKET = WORD_BUCKETS
# Multiples of this step sum exactly in floating point, so results do not depend on batching.
_QUANTIZATION_STEP = 1 / 1024


@dataclass(frozen=True)
class VetoModel:
    """The sorted hash buckets of the flagged ``words``, their ``log_ratios``, and the ``prior`` log odds."""

    words: np.ndarray
    log_ratios: np.ndarray
    prior: float

    def log_odds(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's maximum toxicity log odds over all windows of ``VETO_TOKENS`` tokens.

        A word repeated within that distance adds nothing, since the models use word presence rather than counts.
        """
        buckets = hash_to_bucket(tokens, WORD_BUCKETS)
        is_flagged = np.zeros(WORD_BUCKETS, bool)
        is_flagged[self.words] = True
        hits = np.flatnonzero(is_flagged[buckets])
        hits = hits[np.argsort(buckets[hits], kind="stable")]
        is_new_doc = run_start_mask(np.searchsorted(bounds, hits, side="right"))
        hits = np.sort(
            hits[
                run_start_mask(buckets[hits])
                | is_new_doc
                | (np.diff(hits, prepend=0) >= VETO_TOKENS)
            ]
        )

        doc_idx = np.searchsorted(bounds, hits, side="right") - 1
        prefix_sums = np.cumulative_sum(
            self.log_ratios[np.searchsorted(self.words, buckets[hits])],
            include_initial=True,
        )
        window_ends = np.searchsorted(
            hits, np.minimum(hits + VETO_TOKENS, bounds[doc_idx + 1])
        )
        max_scores = np.zeros(len(bounds) - 1)
        np.maximum.at(max_scores, doc_idx, prefix_sums[window_ends] - prefix_sums[:-1])
        return self.prior + max_scores


NO_VETO = VetoModel(np.empty(0, np.int64), np.empty(0), 0.0)


def _distinct_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word bucket) pairs in sorted order."""
    tokens, bounds = tokenize_and_hash(texts)
    pairs = np.sort(
        np.repeat(np.arange(len(texts)), np.diff(bounds)) * WORD_BUCKETS
        + hash_to_bucket(tokens, WORD_BUCKETS)
    )
    return np.divmod(pairs[run_start_mask(pairs)], WORD_BUCKETS)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the non-toxic and toxic documents containing each word. ``_DOC_COUNT_BUCKET`` holds the class totals."""
    counts = np.zeros((WORD_BUCKETS + 1, 2), np.int32)
    for chunk in iter_chunks(batches):
        labels = chunk["toxic"].to_numpy().astype(np.int64)
        doc_idx, buckets = _distinct_words(chunk["text"])
        np.add.at(counts.ravel(), 2 * buckets + labels[doc_idx], np.int32(1))
        counts[_DOC_COUNT_BUCKET] += np.bincount(labels, minlength=2)
    nonempty = np.flatnonzero(counts[:, 0] | counts[:, 1])
    yield pa.record_batch(
        {
            "word": nonempty,
            "harmless": counts[nonempty, 0],
            "toxic": counts[nonempty, 1],
        }
    )


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, bounds = tokenize_and_hash(chunk["text"])
        shingles = tokens
        nonempty = np.flatnonzero(np.diff(bounds))
        for _ in range(_SHINGLE_TOKENS - 1):
            shingles = combine_hashes(lag_within_text(shingles, bounds, 0), tokens)
        for _ in range(_NUM_MINHASHES):
            shingles = mix64(shingles)
            minhashes = np.minimum.reduceat(shingles, bounds[nonempty])
            yield pa.record_batch(
                {
                    "row": chunk["row"].to_numpy()[nonempty],
                    "least": minhashes.view(np.int64),
                }
            )


def _deduplicate_by_minhash(texts: DataFrame) -> DataFrame:
    """Keep the texts that share no MinHash value with an earlier text. Texts without tokens are dropped."""
    texts = materialize(texts.withColumn("row", monotonically_increasing_id()))
    first_rows = (
        texts.mapInArrow(_compute_minhashes, "row long, least long")
        .groupBy("least")
        .agg(F.min("row").alias("row"))
    )
    unique_rows = materialize(
        first_rows.groupBy("row")
        .count()
        .filter(col("count") == _NUM_MINHASHES)
        .drop("count")
    )
    return broadcast_or_salted_join(texts, unique_rows, "row", "row", "left_semi")


def _find_toxic_word_candidates(
    labelled_docs: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mostly toxic word buckets, then ``_DOC_COUNT_BUCKET``, with (non-toxic, toxic) document counts."""
    with temporary_tables():
        texts = labelled_docs.filter("NOT toxic").unionByName(
            _deduplicate_by_minhash(labelled_docs.filter("toxic")).drop("row")
        )
        partial_counts = texts.mapInArrow(
            _count_document_frequencies, "word long, harmless int, toxic int"
        )
        totals = partial_counts.groupBy("word").agg(
            F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
        )
        is_candidate = col("toxic") > greatest(
            _FLAGGED_WORD_MIN_ODDS * col("harmless"), lit(1)
        )
        candidates = (
            totals.filter(is_candidate | (col("word") == _DOC_COUNT_BUCKET))
            .toArrow()
            .sort_by("word")
        )
    return candidates["word"].to_numpy(), np.column_stack(
        [candidates["harmless"].to_numpy(), candidates["toxic"].to_numpy()]
    )


def fit_veto(labelled_docs: DataFrame) -> VetoModel:
    """Fit the model on the ``text`` and ``toxic`` columns. Null labels are ignored and null text is treated as empty.

    Exact and near duplicates of a toxic text count once; otherwise all of its words would be flagged. Nothing is vetoed
    unless both classes are present. At most one row per bucket is collected to the driver.
    """
    use_small_batches(labelled_docs.sparkSession)
    buckets, counts = _find_toxic_word_candidates(
        labelled_docs.select(text_or_empty().alias("text"), "toxic")
    )
    if not len(buckets) or not counts[-1].all():
        return NO_VETO
    # Chernoff bound on the probability that a random sample of texts is as imbalanced as those containing the word.
    class_shares = counts / counts.sum(axis=1, keepdims=True)
    log_p_bound = (
        counts * np.log(class_shares[-1] / np.where(counts > 0, class_shares, 1))
    ).sum(axis=1)
    is_flagged = (class_shares[:, 1] > class_shares[-1, 1]) & (
        log_p_bound <= log(_FLAGGED_WORD_SIGNIFICANCE)
    )
    log_odds = (
        np.round(
            np.log((counts[:, 1] + 0.5) / (counts[:, 0] + 0.5)) / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )
    return VetoModel(
        buckets[is_flagged], log_odds[is_flagged] - log_odds[-1], float(log_odds[-1])
    )
