"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir, frame
from tickloom.llm.components import connected_components
from tickloom.llm.queries import simhash_components
from tickloom.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = brute_force_components([fp for _, fp in fingerprints], 3)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp]
        ]
        yield doc_id, f"{fp:016x}", min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def test_finds_and_drops_near_duplicates_with_edge_cases(spark):
    rows = edge_case_documents() + [
        (100 + i, f"{generate_text(7, 400)} {generate_text(i, 3)}") for i in range(30)
    ]
    docs = documents(spark, rows)
    expected = list(brute_force_near_duplicates(rows))
    assert_rows_equal(find_near_duplicates(docs), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    components = brute_force_components([int(row[1], 16) for row in expected], 3)
    min_id_by_component = {
        min(components[int(fp_hex, 16)]): min_id for _, fp_hex, min_id, _ in expected
    }
    assert_rows_equal(
        [
            (min(components[simhash(row.text)]), row.doc_id)
            for row in deduplicated.collect()
        ],
        min_id_by_component.items(),
    )


@pytest.mark.parametrize(
    "distance, largest_bucket", [(0, 1024), (3, 1024), (3, 60), (6, 1024)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, distance, largest_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0] * 90
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(600)
    )
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]
    edges = find_similarity_edges(
        frame(spark, "fingerprint bigint", zip(fingerprints)), distance, largest_bucket
    )
    expected = [
        (fp, min(members))
        for fp, members in brute_force_components(fingerprints, distance).items()
        if fp != min(members)
    ]
    assert_rows_equal(connected_components(edges), expected)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = frame(
        spark,
        "node bigint, other bigint",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert_rows_equal(
        connected_components(edges), [(node, 0) for node in range(1, 100)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_components_query_matches_brute_force(spark):
    actual = simhash_components(spark, sample_data_dir("sf0.001"))
    assert_rows_equal(
        actual,
        brute_force_near_duplicates(read_sample_rows("documents", "doc_id", "text")),
    )
