"""Tests for repeated-text removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir
from tickloom.llm.queries import repeated_text_report
from tickloom.llm.repeats import remove_repeats


def brute_force_repeats(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if data[offset : offset + width] in seen:
                removal_mask[offset : offset + width] = b"\x01" * width
            seen.add(data[offset : offset + width])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\x01+", removal_mask)
        ], remaining


def test_handles_edge_cases_and_repeats_across_and_within_documents(spark):
    line = generate_text(70, 12)
    passage = generate_text(71, 80)
    rows = edge_case_documents()
    rows += [
        (200 - i, f"{generate_text(200 + i, 30)} {line} {generate_text(300 + i, 30)}")
        for i in range(50)
    ]
    rows += [(300 + i, f"{generate_text(400 + i, 9)} {passage[i:]}") for i in range(50)]
    rows += [
        (400, "ab " * 500),
        (401, "y" * 99),
        (402, "y" * 100),
        (403, "y" * 100),
        (404, "y" * 99),
        (405, "z" * 101),
    ]
    actual = remove_repeats(documents(spark, rows), block_bytes=20_000)
    assert_rows_equal(actual.drop("text"), brute_force_repeats(rows, 100))


@pytest.mark.parametrize("width, crowd", [(1, 32), (14, 2), (14, 10_000), (25, 4)])
def test_matches_brute_force_on_highly_repetitive_text(spark, width, crowd):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("aaaaé\n", k=rng.randrange(300))))
        for doc_id in rng.sample(range(80), 80)
    ]
    actual = remove_repeats(
        documents(spark, rows), width, crowd=crowd, block_bytes=8000
    )
    assert_rows_equal(actual.drop("text"), brute_force_repeats(rows, width))


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    actual = remove_repeats(documents(spark, [(1, "abcdé"), (2, "abcdè!")]), 5)
    assert_rows_equal(actual.select("doc_id", "text"), [(1, "abcdé"), (2, "\ufffd!")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_text_report_hashes_remaining_bytes(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeats(
            read_sample_rows("documents", "doc_id", "text"), 100
        )
    ]
    assert_rows_equal(repeated_text_report(spark, sample_data_dir("sf0.001")), expected)
