"""Test license scanning: exact phrases against a Python reference, and edited notices with hand-written cases."""

import re

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame
from tickloom.llm.license_templates import KEY_PHRASES, LICENSE_NOTICES, LicenseTemplate
from tickloom.llm.licenses import find_licenses
from tickloom.llm.queries import license_report
from tickloom.sources.schemas import table_path


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def match_key_phrases(doc_id, text):
    words = tokenize(text)
    phrases = [(label, tokenize(phrase)) for label, phrase in KEY_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_counts_every_key_phrase_occurrence(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        *read_sample_rows("documents", "doc_id", "text"),
        (901, "cc by CC-BY cc cc_by, by cc"),
        (902, "All\nrights   RESERVED."),
        (902, "All\nrights   RESERVED."),
        (
            None,
            "GNU general public license; general public; all rights not reserved; écc by; cc byé; cc by",
        ),
        (903, "Licensed under CC BY-NC 4.0. Released under the MIT License."),
    ]
    frame(spark, "doc_id bigint, text string", rows).write.parquet(
        table_path(tmp_path, "documents")
    )
    report = license_report(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in report], [match_key_phrases(*row) for row in rows]
    )
    assert [(row.labels, row.score) for row in report if row.doc_id == 903] == [
        ("cc-by,cc-by-nc,mit", 1.0)
    ]
    assert all((row.score > 0) == (row.labels != "") for row in report)


def test_matches_edited_but_not_reordered_or_partial_notices(spark):
    words = [f"w{i}" for i in range(30)]
    texts = {
        1: words,
        2: [*words[:10], "two", "more", *words[10:20], *words[21:]],
        3: words[:15],
        4: [
            word
            for i in range(0, 30, 6)
            for word in (*words[i + 3 : i + 6], *words[i : i + 3])
        ],
        5: [*words[:15], *["filler"] * 40, *words[15:]],
        6: words * 2,
    }
    docs = documents(
        spark, [(doc_id, " ".join(["intro", *text])) for doc_id, text in texts.items()]
    )
    results = find_licenses(docs, [LicenseTemplate("own", " ".join(words))]).collect()
    spans = {
        row.doc_id: [
            (span.first_word, span.last_word, span.score) for span in row.spans
        ]
        for row in results
    }
    assert spans == {
        1: [(1, 30, 1)],
        2: [(1, 31, 29 / 30)],
        3: [],
        4: [],
        5: [],
        6: [(1, 30, 1), (31, 60, 1)],
    }


def test_detects_each_standard_notice_embedded_in_text(spark):
    rows = [
        (i, f"{generate_text(i, 50)}\n// {text.upper()}")
        for i, (_, text) in enumerate(LICENSE_NOTICES)
    ]
    for row in find_licenses(documents(spark, rows), LICENSE_NOTICES).collect():
        assert [span.label for span in row.spans] == [LICENSE_NOTICES[row.doc_id].label]


def test_empty_input_and_empty_template_list(spark):
    assert find_licenses(documents(spark, [])).count() == 0
    assert_rows_equal(find_licenses(documents(spark, [(1, "cc by")]), []), [(1, 2, [])])
