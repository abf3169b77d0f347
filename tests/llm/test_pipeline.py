"""Test the corpus pipeline, per stage and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import edge_case_documents, with_conflicting_columns
from tests.support import sample_data_dir, frame
from tickloom.llm.tables import SCHEMAS, read_corpus_table
from tickloom.llm.token_store import TokenStore
from tickloom.plans.scratch import materialize


def test_filter_stages_drop_rows_without_modifying_the_rest(spark):
    data_dir = sample_data_dir("sf0.001")
    edge_case_df = frame(
        spark,
        SCHEMAS["documents"],
        [(*row, None, None, None) for row in edge_case_documents()],
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents").union(edge_case_df)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.columns == docs.columns, name
        assert (
            Counter() < Counter(filtered_df.collect()) < Counter(docs.collect())
        ), name
        docs = filtered_df
    stored_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert Counter(row.doc_id for row in stored_df.collect()) == Counter(
        row.doc_id for row in docs.collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(
            spark, frame(spark, SCHEMAS["documents"], []), sample_data_dir("sf0.001")
        ).count()
        == 0
    )


def test_run_stores_retained_documents_contiguously_without_duplicates(spark):
    stored_rows = (
        corpus_pipeline.run(spark, sample_data_dir("sf0.001"))
        .orderBy("doc_id")
        .collect()
    )
    assert 100 < len({row.doc_id for row in stored_rows}) == len(stored_rows) < 170
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]


def test_cli_writes_token_store_to_output_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([sample_data_dir("sf0.001"), str(tmp_path)], spark)
    assert TokenStore(spark, str(tmp_path)).documents().count() == 200
