"""Tests for importance resampling: held-out accuracy, sample size and probabilities, and edge cases."""

from math import exp

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir, frame
from tickloom.llm.quality import resample, resample_by_labels
from tickloom.llm.quality_features import hash_to_bucket, tokenize_and_hash
from tickloom.llm.quality_veto import (
    VETO_LOG_ODDS,
    VETO_TOKENS,
    WORD_BUCKETS,
    VetoModel,
    fit_veto,
)
from tickloom.llm.tables import SCHEMAS, read_corpus_table

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def test_classifies_held_out_documents_accurately(spark):
    docs, labels = (
        read_corpus_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    kept_by_id = dict(
        resample_by_labels(docs, labels.filter("doc_id % 3 > 0"))
        .decisions()
        .select("doc_id", "kept")
        .collect()
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
        if row[0] % 3 == 0
    ]
    for quality, min_accuracy in ((1, 0.98), (0, 0.9)):
        correct = [
            kept_by_id[doc_id] == quality
            for doc_id, label in held_out
            if label == quality
        ]
        assert sum(correct) >= min_accuracy * len(correct) > 0


def test_samples_exactly_k_documents_in_proportion_to_weight(spark):
    docs = documents(spark, [(i, ["red", "blue"][i % 2]) for i in range(20_000)])
    target = documents(
        spark, [(i, "red" if i % 100 < 52 else "blue") for i in range(20_000)]
    )
    decisions = resample(docs, target, 1000, buckets=64).decisions().collect()
    weights = {row.doc_id % 2: exp(row.log_weight) for row in decisions}
    sampled = [row.doc_id % 2 for row in decisions if row.kept]
    assert len(sampled) == 1000 and weights[0] > 3 * weights[1]
    assert sum(sampled) / 1000 == pytest.approx(
        weights[1] / (weights[0] + weights[1]), abs=0.03
    )


def test_preserves_edge_case_columns_and_drops_low_quality_documents(spark):
    # Synthetic low-quality text: symbols after every word, or a single repeated word.
    low_quality = [
        (500 + i, generate_text(i, 300).replace(" ", "### ")) for i in range(10)
    ]
    low_quality += [(600 + i, f"{generate_text(i, 1)} " * 300) for i in range(10)]
    clean = edge_case_documents() + [
        (700 + i, generate_text(700 + i, 300)) for i in range(150)
    ]
    labels = [(doc_id, 0) for doc_id, _ in low_quality[::2]] + [
        (doc_id, 1) for doc_id, _ in clean[::2]
    ]
    labels += [(1, None), (None, 1), (500, 1)]
    docs = documents(spark, clean + low_quality)
    sample = resample_by_labels(docs, frame(spark, LABELS_SCHEMA, labels))
    assert_rows_equal(
        sample.documents(),
        documents(spark, [row for row in clean if (row[1] or "").strip()]),
    )
    assert_rows_equal(
        sample.decisions().filter("kept").select("doc_id"),
        sample.documents().select("doc_id"),
    )


def test_empty_tables(spark):
    assert (
        resample_by_labels(documents(spark, []), frame(spark, LABELS_SCHEMA, [(1, 1)]))
        .documents()
        .count()
        == 0
    )
    unlabelled = resample_by_labels(
        documents(spark, [(1, "text"), (2, None)]), frame(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        unlabelled.decisions().select("doc_id", "kept", "log_weight"),
        [(1, True, 0.0), (2, False, None)],
    )


def test_veto_drops_held_out_toxic_documents_and_keeps_clean_ones(spark):
    docs, labels = (
        read_corpus_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    sample = resample_by_labels(docs, labels.filter("doc_id % 3 > 0"), veto_toxic=True)
    kept_by_id = dict(sample.decisions().select("doc_id", "kept").collect())
    held_out = [
        row
        for row in read_sample_rows(
            "labels", "doc_id", "quality", "toxic", scale="sf0.1"
        )
        if row[0] % 3 == 0
    ]
    for label, should_keep, min_accuracy in (
        ((1, 0), True, 0.99),
        ((1, 1), False, 0.97),
        ((0, 0), False, 0.9),
    ):
        correct = [
            kept_by_id[row[0]] == should_keep for row in held_out if row[1:] == label
        ]
        assert sum(correct) >= min_accuracy * len(correct) > 0, label


def test_single_toxic_word_vetoes_long_text_and_duplicates_do_not_flag_other_words(
    spark,
):
    # "zork" is a placeholder toxic word. One toxic text has many exact and near duplicates, and shares rare words with clean texts.
    rare_words = [f"rarity{i}" for i in range(100)]
    toxic = [(1000 + i, f"{generate_text(1000 + i, 80)} Zork!") for i in range(60)] + [
        (1099, None)
    ]
    toxic += [
        (1100 + i, f"{generate_text(1100, 80)} zork {' '.join(rare_words)} {i}")
        for i in range(60)
    ] * 2
    non_toxic = edge_case_documents() + [
        (700 + i, generate_text(700 + i, 80)) for i in range(150)
    ]
    unlabelled = [
        (2000 + i, f"{generate_text(2000 + i, 8)} {word}")
        for i, word in enumerate(rare_words)
    ]
    unlabelled_toxic = [
        (3000, f"{generate_text(3000, 30_000)} zork"),
        (None, "zork and ZORK"),
    ]
    labels = [(doc_id, None, 1) for doc_id, _ in toxic] + [
        (doc_id, 1, 0) for doc_id, _ in non_toxic
    ]
    labels += [(1000, 1, 0), (2000, 1, None)]
    docs = documents(spark, toxic + non_toxic + unlabelled + unlabelled_toxic)
    docs = docs.withColumns({"toxic": lit("mine"), "weight": lit("mine")})
    sample = resample_by_labels(
        docs, frame(spark, SCHEMAS["labels"], labels), veto_toxic=True
    )
    vetoed_ids = {
        row.doc_id
        for row in sample.decisions().collect()
        if row.veto_log_odds >= VETO_LOG_ODDS
    }
    assert vetoed_ids == {doc_id for doc_id, text in toxic + unlabelled_toxic if text}
    kept_rows = {(row.doc_id, row.text) for row in sample.documents().collect()}
    assert kept_rows.isdisjoint(toxic + unlabelled_toxic) and kept_rows >= {
        row for row in non_toxic if (row[1] or "").strip()
    }


def test_veto_sums_only_distinct_flagged_words_in_same_window_and_document():
    # "zork" and "grue" are placeholder toxic words.
    word_buckets = np.sort(
        hash_to_bucket(tokenize_and_hash(pa.array(["zork grue"]))[0], WORD_BUCKETS)
    )
    filler = " ".join(f"w{i}" for i in range(VETO_TOKENS - 2))
    expected_by_text = {
        "": -1,
        "zork": 2,
        "grue": 2,
        "zork, a zork": 2,
        f"zork {filler} grue": 5,
        f"zork {filler} a grue": 2,
    }
    actual = VetoModel(word_buckets, np.array([3.0, 3.0]), -1.0).log_odds(
        *tokenize_and_hash(pa.array(list(expected_by_text)))
    )
    assert actual.tolist() == list(expected_by_text.values())


@pytest.mark.parametrize(("rows", "toxic"), [(0, 1), (30, 0), (30, 1), (30, None)])
def test_veto_flags_no_words_without_both_toxic_and_non_toxic_examples(
    spark, rows, toxic
):
    docs = documents(
        spark, [(i, "the same words" if i % 10 else None) for i in range(rows)]
    )
    assert (
        len(fit_veto(docs.withColumn("toxic", lit(toxic).cast("boolean"))).words) == 0
    )
