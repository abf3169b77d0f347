"""Test decontamination on hand-written variants of synthetic questions and on the sample corpus."""

import pytest

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir, frame
from tickloom.llm import tables
from tickloom.llm.decontamination import drop_contaminated, find_contamination
from tickloom.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market, where {3} sells {4} apples. "
    "If {5} buys half of them from {6}, how many apples are left at the stall?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "Alice", "Bob"
)
REWRITTEN_ITEM = QUESTION_TEMPLATE.format(
    "Mary Ann", "1,250.5", "km", "Émile", "forty-two", "Mary Ann", "Émile"
)


def make_benchmark(spark, rows):
    return frame(spark, "item_id bigint, text string", rows)


def test_flags_copies_and_consistent_rewrites_without_false_positives(spark):
    cases = {
        "copied": (BENCHMARK_ITEM, [1], False),
        "shouted": (BENCHMARK_ITEM.upper().replace(" ", "!! "), [1], False),
        "typeset": (
            "“" + BENCHMARK_ITEM.lower().replace(" ", "\u00a0") + "”",
            [1],
            False,
        ),
        "quoted in part": (" ".join(BENCHMARK_ITEM.split()[:14]), [1], False),
        "rewritten": (REWRITTEN_ITEM, [1], True),
        "inconsistent": (
            QUESTION_TEMPLATE.format("Carol", 3, "miles", "Dave", 12, "Erin", "Frank"),
            [],
            False,
        ),
        "a common phrase": ("how many apples are left at the stall", [], False),
        "a short item": ("so name the largest moon now", [2], False),
        "too short an item": ("yes or no", [], False),
    }
    rows = [
        (i, f"{generate_text(i, 40)}\n{case[0]}\n{generate_text(99, 9)}")
        for i, case in enumerate(cases.values())
    ]
    benchmark_df = make_benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, "Name the largest moon."),
            (3, "Yes or no?"),
            (4, None),
        ],
    )
    results = (
        find_contamination(documents(spark, rows), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert {
        name: (row.item_ids, row.reparameterised) for name, row in zip(cases, results)
    } == {name: case[1:] for name, case in cases.items()}
    assert results[0].overlap == 1 and [row.contaminated for row in results] == [
        bool(row.item_ids) for row in results
    ]


def test_boilerplate_matches_only_when_long_or_with_item_specific_text(spark):
    short_phrase = "which of the following statements is true about the"
    long_phrase = generate_text(1, 14)
    items = [
        (item_id, f"{short_phrase} {generate_text(100 + item_id, 20)}")
        for item_id in range(12)
    ]
    items += [
        (item_id, f"{long_phrase} {generate_text(100 + item_id, 20)}")
        for item_id in range(12, 24)
    ]
    item_suffix = " ".join(generate_text(105, 20).split()[-8:])
    docs = documents(
        spark,
        [
            (1, short_phrase),
            (2, item_suffix),
            (3, f"{item_suffix} and {short_phrase}"),
            (4, long_phrase),
        ],
    )
    result_df = find_contamination(docs, make_benchmark(spark, items)).select(
        "doc_id", "item_ids"
    )
    assert_rows_equal(result_df, [(1, []), (2, []), (3, [5]), (4, list(range(12, 24)))])


@pytest.mark.parametrize("broadcast_bytes", [0, tables.MOST_BROADCAST_BYTES])
def test_edge_case_rows_are_checked_independently(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "MOST_BROADCAST_BYTES", broadcast_bytes)
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
        (60, BENCHMARK_ITEM),
        (60, BENCHMARK_ITEM),
        (61, f"{generate_text(61, 40_000)} {BENCHMARK_ITEM}"),
    ]
    split_item_rows = [
        (70, "intro " + BENCHMARK_ITEM[:50]),
        (71, BENCHMARK_ITEM[50:95]),
    ]
    docs = documents(
        spark, edge_case_documents() + contaminated_rows + split_item_rows, partitions=1
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(None, BENCHMARK_ITEM)]))
    assert_rows_equal(
        clean_df, documents(spark, edge_case_documents() + split_item_rows)
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM), (2, None)]), make_benchmark(spark, [])
    )
    assert_rows_equal(
        result_df, [(1, False, [], 0.0, False), (2, False, [], 0.0, False)]
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [
        text.upper()
        for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected_ids = {
        doc_id for doc_id, text in rows if any(item in text.upper() for item in items)
    }
    flagged = (
        benchmark_contamination(spark, sample_data_dir("sf0.01"))
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
