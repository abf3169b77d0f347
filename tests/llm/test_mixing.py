"""Test source mixing: quotas against hand-computed values, and samples against a sequential pass over each leaf."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count, cycle, groupby

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import edge_case_documents, with_conflicting_columns
from tests.support import assert_rows_equal, frame
from tickloom.llm import tables
from tickloom.llm.mixing import MixtureConfig, plan_mixture

SCHEMA = "doc_id bigint, text string, lang string, source string"
DOMAIN_RECIPE = MixtureConfig(
    domain_sources={"web": ["crawl", "forum"]},
    default_domain="books",
    domain_weights={"web": 3},
)


def make_corpus(spark, tokens_by_leaf):
    ids = count()
    rows = [
        (next(ids), "word " * 10, *leaf)
        for leaf, n_tokens in tokens_by_leaf.items()
        for _ in range(n_tokens // 10)
    ]
    return with_conflicting_columns(frame(spark, SCHEMA, rows))


def collect_quotas(mixture):
    return {(row.lang, row.source): row.quota for row in mixture.leaves.collect()}


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"budget_tokens": 800}, [250, 50, 300, 200]),
        ({"budget_tokens": 1600}, [300, 50, 600, 650]),
        ({"budget_tokens": 1600, "max_epochs": 2}, [500, 100, 600, 400]),
        ({"budget_tokens": 9999, "source_weights": {"forum": 0}}, [300, 0, 600, 1000]),
    ],
)
def test_unfilled_quota_is_redistributed_to_siblings_before_ancestors(
    spark, changes, expected
):
    tokens_by_leaf = {
        ("en", "crawl"): 300,
        ("en", "forum"): 50,
        ("de", "crawl"): 600,
        ("en", "novels"): 1000,
    }
    mixture = plan_mixture(
        make_corpus(spark, tokens_by_leaf), replace(DOMAIN_RECIPE, **changes)
    )
    assert collect_quotas(mixture) == dict(zip(tokens_by_leaf, expected))
    sample_counts = Counter(
        (row.lang, row.source) for row in mixture.documents().collect()
    )
    assert [10 * sample_counts[leaf] for leaf in tokens_by_leaf] == expected


def test_samples_epoch_prefix_closest_to_each_leaf_quota(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_BROADCAST_KEYS", 3)
    leaves = zip(cycle(["en", None]), cycle(["forum", "novels", None]))
    rows = [(*row, *leaf) for row, leaf in zip(edge_case_documents(), leaves)]
    rows += [
        (1000 + i, "word " * (1 + i % 50), "en", "crawl") for i in range(900)
    ] + rows[:2]
    docs = with_conflicting_columns(frame(spark, SCHEMA, rows))
    config = replace(DOMAIN_RECIPE, budget_tokens=90_001, max_epochs=3)
    mixture = plan_mixture(docs, config)
    quotas = collect_quotas(mixture)
    assert sum(quotas.values()) == 90_001

    samples_by_leaf, expected = defaultdict(list), []
    all_samples_df = plan_mixture(
        docs.repartition(5), replace(config, budget_tokens=10**9)
    ).draws()
    for sample in all_samples_df.orderBy("epoch", "turn").collect():
        samples_by_leaf[sample.lang, sample.source].append(sample)
    for leaf, samples in samples_by_leaf.items():
        remaining_quota = quotas[leaf]
        for tied_samples in (
            list(group) for _, group in groupby(samples, lambda sample: sample.turn)
        ):
            n_tokens = sum(sample.n_tokens for sample in tied_samples)
            expected += tied_samples if 0 < n_tokens <= 2 * remaining_quota else []
            remaining_quota -= n_tokens
    actual = mixture.draws().collect()
    assert_rows_equal([sample for sample in actual if sample.n_tokens], expected)
    assert mixture.documents().columns == docs.columns
    assert Counter(row.doc_id for row in mixture.documents().collect()) == Counter(
        sample.doc_id for sample in actual
    )


def test_different_seeds_give_different_samples_of_equal_size(spark):
    docs = make_corpus(spark, {("en", "crawl"): 2000})
    config = MixtureConfig(budget_share=0.5)
    first_ids, second_ids = (
        {
            row.doc_id
            for row in plan_mixture(docs, replace(config, seed=seed), lit(7))
            .draws()
            .collect()
        }
        for seed in (1, 2)
    )
    assert (
        len(first_ids) == len(second_ids) == 100
        and 25 < len(first_ids & second_ids) < 75
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mixture(make_corpus(spark, {}), DOMAIN_RECIPE).documents().count() == 0
    with pytest.raises(ValueError):
        MixtureConfig(language_weights={"en": -1})
