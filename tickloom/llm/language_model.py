"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of a uniform distribution and the maximum-likelihood estimates of each order.
The weights depend on a *bucket*, defined by the longest context seen in training and the floor of its log2 count. To
fit them, a subset of the training texts (the *deleted* fold) is subtracted from the counts, and
expectation-maximisation (EM) finds the weights that maximise that fold's likelihood under the remaining counts.

N-grams are identified by 64-bit hashes and are never pruned. No n-gram table is broadcast or collected: see
:mod:`tickloom.llm.blocks`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    lit,
    log10,
    pmod,
    when,
    xxhash64,
)

from tickloom.llm.arrays import combine_hashes, factorize_keys
from tickloom.llm.blocks import BLOCK_BYTES, Blocks, read_totals
from tickloom.llm.tables import WHITE_SPACE, select_id_and_text
from tickloom.llm.texts import (
    as_bytes,
    concat_texts,
    find_tokens,
    hash_ranges,
    iter_chunks,
    lag_within_text,
    sum_by_text,
)
from tickloom.plans.scratch import materialize_with_cleanup, temporary_tables

_RETAINED, _DELETED, _UNSEEN = range(3)
_START, _END = 1, 2
_LOG2_BUCKETS = 64
_BYTES_PER_TOKEN = 6
_WORD_BYTE_CLASSES = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _CorpusStats(NamedTuple):
    """The number of texts, number of tokens and vocabulary size of a corpus."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoringResult:
    """Document ``scores`` and fitted ``weights``, indexed by longest seen order, log2 count and component."""

    scores: DataFrame
    weights: np.ndarray


def _tokenize(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with an end marker after each text, and the token offsets of the texts."""
    hashes, offsets = [], [np.zeros(1, np.int64)]
    for chunk in iter_chunks(rows.to_batches()):
        buffer, text_offsets = concat_texts(as_bytes(chunk["text"]))
        words = find_tokens(buffer, text_offsets, _WORD_BYTE_CLASSES)
        hashes.append(
            np.insert(
                hash_ranges(buffer.lower(), words.starts, words.ends),
                words.bounds[1:],
                _END,
            )
        )
        offsets.append(
            offsets[-1][-1] + words.bounds[1:] + np.arange(1, len(chunk) + 1)
        )
    return np.concatenate(hashes), np.concatenate(offsets)


def _hash_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    return (
        tokens
        if order == 1
        else combine_hashes(
            lag_within_text(_hash_ngrams(tokens, offsets, order - 1), offsets, _START),
            tokens,
        )
    )


def _count_block_ngrams(
    block: int, rows: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams and their counts in the training set and in the deleted fold."""
    unique_ngrams, codes = factorize_keys(_hash_ngrams(*_tokenize(rows), order))
    fold = rows["fold"][0].as_py()
    return unique_ngrams, np.outer(
        np.bincount(codes), [fold != _UNSEEN, fold == _DELETED]
    )


def _lookup_ngram_counts(
    rows: pa.Table, answers: pa.Table, order: int, without_deleted: bool
) -> tuple[list, np.ndarray]:
    """Return the corpus-wide count of the n-gram ending at each token for each order, and the token offsets."""
    tokens, offsets = _tokenize(rows)
    counts = []
    for length in range(1, order + 1):
        train_counts, deleted_counts = read_totals(
            answers.filter(pc.field("order") == length), 2
        ).T
        counts.append(
            (train_counts - deleted_counts * without_deleted)[
                factorize_keys(_hash_ngrams(tokens, offsets, length))[1]
            ]
        )
    return counts, offsets


def _estimate_probabilities(
    counts: list[np.ndarray], offsets: np.ndarray, stats: _CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and under each order.

    Every occurrence of a context is followed by a token, so the context count equals the count of the (n-1)-gram
    ending at the previous token.
    """
    bucket = np.full(offsets[-1], _LOG2_BUCKETS if stats.tokens else 0, np.int32)
    estimates = [
        np.full(offsets[-1], 1 / (stats.vocabulary + 1)),
        counts[0] / max(stats.tokens, 1),
    ]
    for length in range(2, len(counts) + 1):
        context_counts = lag_within_text(counts[length - 2], offsets, stats.texts)
        estimates.append(counts[length - 1] / np.maximum(context_counts, 1))
        bucket = np.where(
            context_counts > 0,
            length * _LOG2_BUCKETS + np.frexp(context_counts)[1] - 1,
            bucket,
        )
    return bucket, estimates


def _held_out_events(
    block: int, rows: pa.Table, answers: pa.Table, order: int, retained: _CorpusStats
) -> pa.Table:
    bucket, estimates = _estimate_probabilities(
        *_lookup_ngram_counts(rows, answers, order, without_deleted=True), retained
    )
    return pa.table(
        {"bucket": bucket}
        | {f"p{n}": values.astype(np.float32) for n, values in enumerate(estimates)}
    )


def _maximisation_step(expected_counts: np.ndarray) -> np.ndarray:
    """Normalise expected counts into weights. Empty buckets use the nearest non-empty bucket of the same order.

    One pseudocount, split evenly across the usable components, keeps their weights positive.
    """
    weights = np.zeros_like(expected_counts)
    for order, bucket_counts in enumerate(expected_counts):
        non_empty = np.flatnonzero(bucket_counts.any(axis=1))
        if len(non_empty):
            weights[order] = bucket_counts[
                [
                    non_empty[np.abs(non_empty - bucket).argmin()]
                    for bucket in range(_LOG2_BUCKETS)
                ]
            ]
        weights[order, :, : order + 1] += 1 / (order + 1)
    return weights / weights.sum(axis=2, keepdims=True)


def _fit_weights(
    events: DataFrame, order: int, most_rounds: int, tolerance: float
) -> np.ndarray:
    """Fit the interpolation weights by EM. Each iteration aggregates the held-out events into one row per bucket."""
    components = range(order + 1)
    expected_counts = np.zeros((order + 1, _LOG2_BUCKETS, order + 1))
    weights = _maximisation_step(expected_counts)
    best_log_likelihood = -np.inf
    for _ in range(most_rounds):
        weight_array = from_json(lit(str(weights.ravel().tolist())), "array<double>")
        weighted_probs = [
            (weight_array[col("bucket") * (order + 1) + n] * col(f"p{n}")).alias(
                f"p{n}"
            )
            for n in components
        ]
        mixture_prob = sum(col(f"p{n}") for n in components)
        posterior_sums = array(
            *(F.sum(col(f"p{n}") / mixture_prob) for n in components)
        )
        aggs = [
            posterior_sums.alias("shares"),
            count("*").alias("n"),
            F.sum(log10(mixture_prob)).alias("likelihood"),
        ]
        bucket_stats = (
            events.select("bucket", *weighted_probs)
            .groupBy("bucket")
            .agg(*aggs)
            .collect()
        )
        for row in bucket_stats:
            expected_counts[divmod(row.bucket, _LOG2_BUCKETS)] = row.shares
        weights = _maximisation_step(expected_counts)
        log_likelihood = sum(row.likelihood for row in bucket_stats) / max(
            sum(row.n for row in bucket_stats), 1
        )
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    return weights


def _score_block(
    block: int,
    rows: pa.Table,
    answers: pa.Table,
    weights: np.ndarray,
    training: _CorpusStats,
) -> pa.Table:
    counts, offsets = _lookup_ngram_counts(
        rows, answers, len(weights) - 1, without_deleted=False
    )
    bucket, estimates = _estimate_probabilities(counts, offsets, training)
    mixture_probs = sum(
        weights[..., n].ravel()[bucket] * estimate
        for n, estimate in enumerate(estimates)
    )
    baseline_probs = (counts[0] + 0.5) / (
        training.tokens + 0.5 * (training.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": pc.equal(rows["fold"], _UNSEEN),
            "n_tokens": np.diff(offsets),
            "n_known": sum_by_text(counts[0] > 0, offsets).astype(np.int64),
            "train_tokens": np.full(len(rows), training.tokens),
            "base_score": sum_by_text(np.log10(baseline_probs), offsets),
            "score": sum_by_text(np.log10(mixture_probs), offsets),
        }
    )


def _measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = find_tokens(*concat_texts(as_bytes(chunk["text"])), _WORD_BYTE_CLASSES)
        yield from pa.table(
            {"fold": chunk["fold"], "n_tokens": np.diff(words.bounds) + 1}
        ).to_batches()


def _sizes(texts: DataFrame, vocab_size: int) -> tuple[_CorpusStats, _CorpusStats]:
    """Return corpus statistics for the retained fold and for the full training set."""
    token_counts = texts.filter(col("fold") != _UNSEEN).mapInArrow(
        _measure_texts, "fold int, n_tokens long"
    )
    by_fold = {
        fold: totals
        for fold, *totals in token_counts.rollup("fold")
        .agg(count("*"), F.sum("n_tokens"))
        .collect()
    }
    return _CorpusStats(*by_fold.get(_RETAINED, (0, 0)), vocab_size), _CorpusStats(
        *by_fold.get(None, (0, 0)), vocab_size
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    order: int = 3,
    delete_one_in: int = 20,
    most_rounds: int = 30,
    tolerance: float = 1e-3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoringResult:
    """Train a model on the documents where ``held_out`` is not true, then score every document.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end marker is appended. A null or empty text has
    only the end marker, and long texts are not truncated. IDs are passed through, so they may be null or duplicated,
    and duplicate rows are each counted. Without training data, every score is 0. Empty input gives empty output, and
    other columns are ignored.

    Args:
        order: The maximum n-gram length.
        delete_one_in: One in this many training texts, selected by hash, goes to the deleted fold used to fit the
            weights. Its counts are included again for scoring. If the fold is empty, the weights stay uniform.
        most_rounds: The maximum number of EM iterations.
        tolerance: EM stops when the gain in log10 likelihood per token falls below this value.
        block_bytes: The bytes of text a task holds at once, unless a single text is larger. Does not affect the result.

    Returns:
        A result whose scores have, for each input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one-half
        smoothing), ``score`` (log10 probability under the interpolated model) and ``perplexity``.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    in_deleted_fold = pmod(xxhash64("text"), lit(delete_one_in)) == 0
    fold = (
        when(col("held_out"), _UNSEEN)
        .when(in_deleted_fold, _DELETED)
        .otherwise(_RETAINED)
    )
    texts = select_id_and_text(docs, held_out.alias("held_out")).select(
        "doc_id", "text", fold.alias("fold")
    )
    folds = (
        texts.filter(col("fold") == fold_id)
        for fold_id in (_RETAINED, _DELETED, _UNSEEN)
    )
    blocks = Blocks.of(*folds, block_bytes=block_bytes)

    def count_ngrams(length: int) -> DataFrame:
        build_counts = partial(
            blocks.census,
            partial(_count_block_ngrams, order=length),
            (np.add, np.add),
            _BYTES_PER_TOKEN,
        )
        return materialize_with_cleanup(docs.sparkSession, build_counts).withColumn(
            "order", lit(length)
        )

    # Count the longest n-grams first, while disk usage is lowest, because their shuffle needs the most space.
    ngram_counts = reduce(DataFrame.unionByName, map(count_ngrams, range(order, 0, -1)))
    retained_stats, train_stats = _sizes(
        texts,
        ngram_counts.filter(col("order") == 1).agg(F.sum("n_keys")).first()[0] or 0,
    )

    with temporary_tables():
        schema = ", ".join(["bucket int", *(f"p{n} float" for n in range(order + 1))])
        events = blocks.part(_DELETED).visit(
            ngram_counts.filter(col("part") == _DELETED),
            partial(_held_out_events, order=order, retained=retained_stats),
            schema,
        )
        weights = _fit_weights(
            materialize_with_cleanup(docs.sparkSession, lambda: events),
            order,
            most_rounds,
            tolerance,
        )

    scores = blocks.visit(
        ngram_counts,
        partial(_score_block, weights=weights, training=train_stats),
        _SCORES_SCHEMA,
    )
    return ScoringResult(
        scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens"))),
        weights,
    )
