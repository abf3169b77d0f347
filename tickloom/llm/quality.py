"""Quality filtering by importance resampling (Xie et al., 2023).

Two generative models, each a multinomial over hashed unigrams and bigrams, are fitted: one on the target texts and one
on the whole raw corpus. A document's importance weight is the ratio of its probabilities under the target and raw
models. Adding Gumbel noise to the log weights and taking the top k samples k documents in proportion to their weights,
without replacement.

The original method compares passages of equal length. Here each log weight is normalised to a fixed passage length so
that length does not dominate quality. Texts are never shuffled: the k-th largest key is used as a filter threshold.

Texts containing a toxic passage can be excluded from the sample: see :mod:`tickloom.llm.quality_veto`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf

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
    count_if,
    every,
    floor,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    some,
    when,
    xxhash64,
)

from tickloom.llm.quality_features import ngram_buckets, tokenize_and_hash
from tickloom.llm.quality_veto import NO_VETO, VETO_LOG_ODDS, VetoModel, fit_veto
from tickloom.llm.tables import (
    broadcast_or_salted_join,
    doc_identity_hash,
    select_id_and_text,
    text_or_empty,
)
from tickloom.llm.texts import iter_chunks, sum_by_text, use_small_batches
from tickloom.plans.ordered import Ordering
from tickloom.plans.scratch import materialize

BUCKETS = 1 << 18
PASSAGE_TOKENS = 128

# Added to every text's token count so that very short texts cannot get extreme weights.
_NEUTRAL_TOKENS = 8
# Added to every bucket of both models so that rare n-grams have a log ratio near zero.
_SMOOTHING_PSEUDOCOUNT = 16
# The cost of dropping a good document relative to keeping a bad one, used when choosing k.
_FALSE_NEGATIVE_COST = 3


def _partial_bucket_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in iter_chunks(batches):
        counts += np.bincount(
            ngram_buckets(*tokenize_and_hash(chunk["text"]), buckets).ravel(),
            minlength=buckets,
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_partial_bucket_counts, buckets=buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    The raw counts are scaled to the size of the target, and both get the same smoothing. If the target has no text,
    every ratio is therefore 1.
    """
    use_small_batches(raw.sparkSession)
    raw_counts = _bucket_counts(raw, buckets)
    target_counts = _bucket_counts(target, buckets)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(
        (target_counts + _SMOOTHING_PSEUDOCOUNT)
        / (expected_counts + _SMOOTHING_PSEUDOCOUNT)
    )


def importance_weight(log_ratios: np.ndarray, veto: VetoModel = NO_VETO) -> Column:
    """Return a struct column with each text's ``log_weight`` and the ``veto_log_odds`` of its worst passage.

    The log weight is normalised to the passage length, and is null for texts with no tokens.
    """

    @arrow_udf("log_weight double, veto_log_odds double")
    def score_texts(texts: pa.Array) -> pa.Array:
        log_weights = [pa.array([], pa.float64())]
        log_odds = [np.empty(0)]
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            tokens, offsets = tokenize_and_hash(chunk["text"])
            features = ngram_buckets(tokens, offsets, len(log_ratios))
            sums = sum_by_text(log_ratios[features].sum(axis=0), offsets)
            lengths = np.diff(offsets)
            log_weights.append(
                pa.array(
                    sums * PASSAGE_TOKENS / (lengths + _NEUTRAL_TOKENS),
                    mask=lengths == 0,
                )
            )
            log_odds.append(veto.log_odds(tokens, offsets))
        columns = [pa.concat_arrays(log_weights), pa.array(np.concatenate(log_odds))]
        return pa.StructArray.from_arrays(columns, ["log_weight", "veto_log_odds"])

    return score_texts(text_or_empty())


def _gumbel_key(weight: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_identity_hash()), 12) + 0.5
    ) / 2**52
    return when(
        weight.veto_log_odds < VETO_LOG_ODDS, weight.log_weight - log(-log(uniform))
    )


@dataclass(frozen=True)
class ResamplingResult:
    """A sample consisting of the documents whose Gumbel key (log weight plus noise) is at least ``threshold``.

    Null, empty and vetoed texts have a null key and are never sampled, and long texts are not truncated. The noise is
    derived from the ID and text, so IDs may be null or duplicated; rows with the same ID and text are sampled together.
    Empty input gives empty output. Other columns do not affect the sample.
    """

    threshold: float
    _docs: DataFrame
    _key: Column
    _weighed: DataFrame

    def decisions(self) -> DataFrame:
        """Return each row's ``doc_id``, ``kept`` flag, ``log_weight``, ``gumbel_key`` and ``veto_log_odds``."""
        is_selected = coalesce(col("gumbel_key") >= self.threshold, lit(False))
        return self._weighed.select(
            "doc_id",
            is_selected.alias("kept"),
            "log_weight",
            "gumbel_key",
            "veto_log_odds",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns."""
        return self._docs.filter(self._key >= self.threshold)


def _compute_weights(docs: DataFrame, weight: Column, seed: int) -> DataFrame:
    weighted = select_id_and_text(docs).withColumn("weight", weight)
    return materialize(
        weighted.select(
            "doc_id", "weight.*", _gumbel_key(col("weight"), seed).alias("gumbel_key")
        )
    )


def _select_top_k(
    docs: DataFrame, weighted: DataFrame, weight: Column, k: int, seed: int
) -> ResamplingResult:
    keys = weighted.filter(isnotnull("gumbel_key")).select(
        (-col("gumbel_key")).alias("descending")
    )
    kth_row = (
        Ordering(keys, ["descending"])
        .at_places(lambda n: array(least(n, lit(k))))
        .first()
    )
    return ResamplingResult(
        -kth_row.descending if kth_row else inf,
        docs,
        _gumbel_key(weight, seed),
        weighted,
    )


def resample(
    docs: DataFrame, target: DataFrame, k: int, *, buckets: int = BUCKETS, seed: int = 0
) -> ResamplingResult:
    """Sample ``k`` documents, or all if there are fewer, to approximate the distribution of ``target``."""
    weight = importance_weight(fit_log_ratios(target, docs, buckets))
    return _select_top_k(docs, _compute_weights(docs, weight, seed), weight, k, seed)


def _choose_sample_size(weighted: DataFrame, doc_labels: DataFrame) -> int:
    """Count the documents above the log weight threshold that best separates good labels from bad ones."""
    joined = broadcast_or_salted_join(
        weighted.filter(isnotnull("gumbel_key")),
        doc_labels,
        "doc_id",
        "gumbel_key",
        "left",
    )
    counts = (
        count("*").alias("all"),
        count_if("good").alias("good"),
        count_if(~col("good")).alias("bad"),
    )
    # Safe to collect: a log ratio of counts is at most a few dozen, so there are at most a few thousand bins.
    bins = joined.groupBy(floor("log_weight").alias("bin")).agg(*counts).toArrow()
    bin_index = bins["bin"].to_numpy() - bins["bin"].to_numpy().min(initial=0)
    n_total, n_good, n_bad = (
        np.bincount(bin_index, bins[name].to_numpy()) for name in ("all", "good", "bad")
    )
    if not n_good.any() or not n_bad.any():
        return int(n_total.sum())
    costs = np.cumulative_sum(
        _FALSE_NEGATIVE_COST * n_good - n_bad, include_initial=True
    )
    best_cutoffs = np.flatnonzero(costs == costs.min())
    return int(n_total[best_cutoffs[len(best_cutoffs) // 2] :].sum())


def _aggregate_labels(
    labels: DataFrame, is_toxic: Column, max_labels: int
) -> DataFrame:
    """Aggregate a sample of the labels into ``good`` and ``toxic`` flags per ``doc_id``, null where unlabelled."""
    flags = labels.select(
        col("doc_id").cast("long"),
        (col("quality") == 1).alias("good"),
        is_toxic.alias("toxic"),
    )
    flags = flags.filter("doc_id IS NOT NULL AND coalesce(good, toxic) IS NOT NULL")
    sample_modulus = max(ceil(flags.count() / max_labels), 1)
    sample = flags.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    return materialize(
        sample.groupBy("doc_id").agg(
            every("good").alias("good"), some("toxic").alias("toxic")
        )
    )


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    veto_toxic: bool = False,
    max_labels: int = 400_000,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> ResamplingResult:
    """Resample towards the documents rated 1 in ``labels`` (``doc_id``, ``quality``), choosing k from the labels.

    k is the number of documents above the weight threshold that best separates good labels from bad ones. If either
    class is missing, k covers all eligible documents. Labels with nulls are ignored, and the worst label is used when
    an ID has several. More than ``max_labels`` labels are downsampled by hash to about that many so that they can be
    broadcast. The raw model, the weights and k are always computed over all documents.

    Args:
        veto_toxic: Also read the ``toxic`` label, and exclude texts with a passage resembling those labelled 1.
    """
    doc_labels = _aggregate_labels(
        labels,
        col("toxic") == 1 if veto_toxic else lit(None).cast("boolean"),
        max_labels,
    )
    texts = select_id_and_text(docs)
    quality_labels = doc_labels.drop("toxic")
    veto = (
        fit_veto(
            broadcast_or_salted_join(texts, doc_labels.drop("good"), "doc_id", "text")
        )
        if veto_toxic
        else NO_VETO
    )
    target = broadcast_or_salted_join(
        texts, quality_labels.filter("good"), "doc_id", "text", "left_semi"
    )
    weight = importance_weight(fit_log_ratios(target, docs, buckets), veto)
    weighted = _compute_weights(docs, weight, seed)
    return _select_top_k(
        docs, weighted, weight, _choose_sample_size(weighted, quality_labels), seed
    )
