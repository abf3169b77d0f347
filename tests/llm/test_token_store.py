"""Tests that the token store returns the same token IDs as tokenizing each full text directly."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tests.llm.corpus import documents, read_sample_rows, edge_case_documents
from tests.support import assert_rows_equal, sample_data_dir
from tickloom.llm import tokenizing
from tickloom.llm.queries import token_checksums
from tickloom.llm.recipes import tokenizer_file
from tickloom.llm.token_store import write_token_store

EDGE_CASE_FRAGMENTS = [
    *"aZéÉß1.,#|' \n\t\x0b\x1c\x85\u00a0\u0301Σİ日🙂",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word" * 20,
]


def encode(rows, tokenizer_path):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            int.from_bytes(xxh64_digest((row[1] or "").encode(), 42), signed=True),
        )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 5000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.chunked_array([texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_store_round_trips_edge_cases_and_supports_lookups(spark, tmp_path):
    store = write_token_store(
        documents(spark, edge_case_documents()),
        str(tmp_path),
        tokenizer_file(),
        1,
        shard_bytes=1500,
    )
    expected = list(encode(edge_case_documents(), tokenizer_file()))
    assert_rows_equal(store.documents(), expected)
    assert (
        len(list(tmp_path.glob("shards/*.parquet")))
        == spark.read.parquet(f"{tmp_path}/shards").count()
        > 8
    )

    tokens = [
        (start + offset, doc_id, offset, token_id)
        for doc_id, start, _, ids in expected
        for offset, token_id in enumerate(np.frombuffer(ids, "<u4").tolist())
    ]
    positions = [*range(0, len(tokens), 997), len(tokens) - 1]
    assert_rows_equal(
        store.tokens_at([-1, *positions, len(tokens)]),
        [tokens[position] for position in positions],
    )
    query_ids = [1, tokens[0][3], 49_405]
    assert_rows_equal(
        store.counts(query_ids),
        [
            (token_id, sum(row[3] == token_id for row in tokens))
            for token_id in query_ids
        ],
    )
    assert_rows_equal(
        store.occurrences(query_ids[1]),
        [row[:3] for row in tokens if row[3] == query_ids[1]],
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), tokenizer_file(), 1)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(AnalysisException):
        write_token_store(
            documents(spark, [(1, "text")]), str(tmp_path), tokenizer_file(), 1
        )


def test_token_checksums_query_matches_reference_encoding(spark):
    expected = encode(read_sample_rows("documents", "doc_id", "text"), tokenizer_file())
    assert_rows_equal(
        token_checksums(spark, sample_data_dir("sf0.001")),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
