"""Test language model scores against a reference model built from Python counters."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.llm.corpus import documents, read_sample_rows, edge_case_documents
from tests.support import assert_rows_equal, sample_data_dir
from tickloom.llm.language_model import score_documents
from tickloom.llm.queries import language_model_scores


def trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class NgramCounts:
    def __init__(self, texts):
        self.grams = Counter(
            ngram[-n:] for text in texts for ngram in trigrams(text) for n in (1, 2, 3)
        )
        self.contexts = Counter(
            ngram[-n:-1]
            for text in texts
            for ngram in trigrams(text)
            for n in (1, 2, 3)
        )
        self.tokens, self.vocabulary = self.contexts[()], sum(
            len(ngram) == 1 for ngram in self.grams
        )

    def event(self, ngram, vocab_size):
        context_counts = [
            count for n in (1, 2, 3) if (count := self.contexts[ngram[-n:-1]])
        ]
        bucket = len(context_counts), (
            context_counts[-1].bit_length() - 1 if len(context_counts) > 1 else 0
        )
        probs = (
            self.grams[ngram[-n:]] / max(self.contexts[ngram[-n:-1]], 1)
            for n in (1, 2, 3)
        )
        return bucket, np.array([1 / (vocab_size + 1), *probs])


def brute_force_scores(rows, is_held_out, weights=None):
    counts = NgramCounts([text for doc_id, text in rows if not is_held_out(doc_id)])
    for doc_id, text in rows:
        token_freqs = [counts.grams[ngram[-1:]] for ngram in trigrams(text)]
        base_score = sum(
            log10((freq + 0.5) / (counts.tokens + 0.5 * (counts.vocabulary + 1)))
            for freq in token_freqs
        )
        row = (
            doc_id,
            is_held_out(doc_id),
            len(token_freqs),
            sum(freq > 0 for freq in token_freqs),
            counts.tokens,
            base_score,
        )
        if weights is not None:
            events = (
                counts.event(ngram, counts.vocabulary) for ngram in trigrams(text)
            )
            row += (sum(log10(weights[bucket] @ probs) for bucket, probs in events),)
        yield row


def test_edge_case_scores_match_interpolated_model_across_blocks(spark):
    result = score_documents(
        documents(spark, edge_case_documents()),
        col("doc_id") % 5 == 2,
        block_bytes=3000,
    )
    expected = brute_force_scores(
        edge_case_documents(),
        lambda doc_id: (doc_id or 0) > 0 and doc_id % 5 == 2,
        result.weights,
    )
    assert_rows_equal(result.scores.drop("perplexity"), expected)
    assert np.allclose(result.weights.sum(axis=2), 1)


def test_single_em_iteration_uses_deleted_interpolation(spark):
    rows = edge_case_documents()[:24]
    docs = documents(spark, rows)
    dev_texts = {
        row.text for row in docs.filter(pmod(xxhash64("text"), lit(3)) == 0).collect()
    }
    train_counts = NgramCounts([text for _, text in rows if text not in dev_texts])
    vocab_size = NgramCounts([text for _, text in rows]).vocabulary
    expected = {}
    for bucket, probs in (
        train_counts.event(ngram, vocab_size)
        for text in dev_texts
        for ngram in trigrams(text)
    ):
        prior = (np.arange(4) <= bucket[0]) / (bucket[0] + 1)
        expected[bucket] = expected.get(bucket, prior) + probs / probs.sum()
    weights = score_documents(docs, lit(False), delete_one_in=3, most_rounds=1).weights
    assert len(expected) > 3
    assert all(
        np.allclose(weights[bucket], counts / counts.sum(), atol=1e-6)
        for bucket, counts in expected.items()
    )


def test_model_learns_word_order_and_beats_unigram_baseline(spark):
    def generate_markov_text(seed):
        rng, words = random.Random(seed), [0, 1]
        for _ in range(100):
            words.append((3 * words[-2] + words[-1] + rng.randrange(2)) % 17)
        return " ".join(map(str, words))

    docs = documents(
        spark, [(doc_id, generate_markov_text(doc_id)) for doc_id in range(200)]
    )
    held_out = (
        score_documents(docs, col("doc_id") < 40, delete_one_in=5)
        .scores.filter("held_out")
        .collect()
    )
    assert len(held_out) == 40
    assert all(
        row.perplexity < 2.5 and 10 ** (-row.base_score / row.n_tokens) > 14
        for row in held_out
    )


def test_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    ).scores
    assert_rows_equal(
        scores_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert (
        score_documents(documents(spark, []), lit(False), order=1).scores.count() == 0
    )


def test_query_holds_out_one_fifth_by_id_checksum(spark):
    scores_df = language_model_scores(spark, sample_data_dir("sf0.001")).drop(
        "score", "perplexity"
    )
    rows = read_sample_rows("documents", "doc_id", "text")
    assert_rows_equal(
        scores_df,
        brute_force_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        ),
    )
