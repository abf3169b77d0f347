"""Test exact deduplication against plain Python and SQL references."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_rows_equal, sample_data_dir
from tickloom.llm import tables
from tickloom.llm.__main__ import main
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickloom.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tickloom.sources.schemas import table_path


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, sha)
        for sha, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("fan_in, digest_bits", [(2, 64), (4, 2)])
def test_groups_edge_case_rows_regardless_of_fan_in_and_hash_collisions(
    spark, fan_in, digest_bits
):
    docs = documents(spark, edge_case_documents(), partitions=11)
    assert_rows_equal(
        find_exact_duplicates(docs, fan_in=fan_in, digest_bits=digest_bits),
        brute_force_duplicates(edge_case_documents()),
    )


def test_handles_hot_key_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_BROADCAST_KEYS", 5)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id // 4}")
        for doc_id in range(300)
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)), brute_force_duplicates(rows)
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "ab"),
        (1, "a  b"),
        (1, "a  b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (4, ""),
        (1, "d"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduped_df, documents(spark, [(1, "a  b"), (None, "c"), (4, ""), (1, "d")])
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        ["exact_duplicate_groups", sample_data_dir("sf0.001"), str(tmp_path / "out")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    assert_rows_equal(
        exact_duplicate_groups(spark, data_dir),
        connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall(),
    )
