"""Tests for URL filtering: rules against plain Python, segmentation against brute force, naive Bayes against hand-computed values."""

import re
from itertools import combinations, pairwise
from math import log

import pytest

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, sample_data_dir, frame
from tickloom.llm.queries import url_verdicts
from tickloom.llm.recipes import URL_RULES
from tickloom.llm.url_filter import (
    find_best_segmentation,
    classify_urls,
    build_page_lexicon,
)
from tickloom.sources.schemas import table_path

PAGES_SCHEMA = "page_id bigint, url string, html string"


def match_url_rules(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def run_url_filter(spark, urls, rules, words, seeds=()):
    pages = with_conflicting_columns(
        frame(spark, "page_id bigint, url string", enumerate(urls))
    )
    lexicon = frame(
        spark, "word string, count bigint", [(word, 10) for word in words.split()]
    )
    rules_df = frame(spark, "host string, path string, verdict string", rules)
    return (
        classify_urls(pages, rules_df, lexicon, seeds=seeds, block_above=0.75)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    # Synthetic URLs.
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
            "x://org/#/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://notexample.org/es/",
            "http://É.com/de/",
        ),
        *(
            "http://a.com:80/de/",
            "http://a.net/go?to=http://b.com/de/",
            "http://.example.org/en/12\n/x",
        ),
        "http://" + "a." * 3000 + "com/fr/" + "b" * 5000,
    ]
    rows = [(None if i % 2 else 1, url, None) for i, url in enumerate(urls * 2)]
    rows += read_sample_rows("pages", "page_id", "url", "html")
    frame(spark, PAGES_SCHEMA, rows).write.parquet(table_path(tmp_path, "pages"))
    classified = url_verdicts(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [(*row[:4], row.rule and row.verdict) for row in classified],
        [match_url_rules(*row[:2]) for row in rows],
    )
    assert {row.verdict for row in classified} == {"allow", "block"}


@pytest.mark.parametrize("name", ["therapist", "theretherapist", "theatre", "a"])
def test_viterbi_segmentation_matches_brute_force(name):
    counts = {
        "the": 50,
        "there": 9,
        "therapist": 2,
        "rap": 3,
        "is": 20,
        "t": 1,
        "a": 30,
        "at": 9,
        "re": 2,
    }
    log_probs = {word: log(count / 126) for word, count in counts.items()}
    boundary_lists = (
        [0, *inner, len(name)]
        for size in range(len(name))
        for inner in combinations(range(1, len(name)), size)
    )
    segmentations = (
        [name[start:end] for start, end in pairwise(boundaries)]
        for boundaries in boundary_lists
    )
    best = max(
        segmentations,
        key=lambda words: sum(
            log_probs.get(word, -5 + len(word) * log(0.1)) for word in words
        ),
    )
    assert find_best_segmentation(name, log_probs, -5) == best


def test_classifies_unlisted_hosts_by_hostname_tokens(spark):
    blocked = ["luckycasino.test", "casinobonus.test"]
    allowed = ["citylibrary.test", "librarynews.test"]
    rules = [(host, "", "block") for host in blocked] + [
        (host, "", "allow") for host in allowed
    ]
    rules.append((None, "", "block"))
    urls = [
        f"http://{host}"
        for host in (*blocked, *allowed, "bonuscasinoxq.test", "citynews.test")
    ]
    *_, casino, news = run_url_filter(
        spark, urls, rules, "lucky casino bonus city library news test"
    )
    assert casino.tokens == ["host:bonus", "host:casino", "host:xq", "host:test"]
    assert (casino.rule, casino.verdict, casino.block_probability) == (
        None,
        "block",
        pytest.approx(6 / 7),
    )
    assert (news.rule, news.verdict, news.block_probability) == (
        None,
        "allow",
        pytest.approx(1 / 5),
    )


def test_seed_word_propagates_to_cooccurring_words_without_overriding_rules(spark):
    # Synthetic URLs. The seed word is not in the lexicon.
    urls = ["http://luckycasinobonus.test"] * 10 + ["http://citynews.test"] * 10
    urls += [
        None,
        "http://luckybonus.test",
        "http://newscity.test",
        "http://casino.test",
    ]
    classified = run_url_filter(
        spark,
        urls,
        [("casino.test", "", "allow")],
        "lucky bonus city news test",
        seeds=["casino"],
    )
    assert classified[0].tokens == [
        "host:lucky",
        "host:casino",
        "host:bonus",
        "host:test",
    ]
    assert [row.verdict for row in classified] == ["block"] * 10 + ["allow"] * 11 + [
        "block",
        "allow",
        "allow",
    ]
    assert run_url_filter(spark, [], [], "", seeds=["casino"]) == []


def test_blocks_spam_and_allows_legitimate_sample_pages_when_no_rule_matches(spark):
    unmatched = (
        url_verdicts(spark, sample_data_dir("sf0.1")).filter("rule IS NULL").collect()
    )
    spam = [
        row.verdict for row in unmatched if re.search("casino|bets|pills", row.host)
    ]
    legitimate = [row.verdict for row in unmatched if "-" not in row.host]
    assert (
        set(spam) == {"block"}
        and legitimate.count("allow") >= 0.99 * len(legitimate) > 0
    )


def test_lexicon_counts_only_visible_words(spark):
    html = '<p class="x">Big cats&amp;big <b>dogs</b></p><script>var a="</p>";</script><STYLE>p{}</STYLE>'
    lexicon = build_page_lexicon(
        frame(spark, PAGES_SCHEMA, [(1, "", html), (2, "", None)])
    )
    assert_rows_equal(lexicon, [("big", 2), ("cats", 1), ("dogs", 1)])


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES, "word") == []
    (unmatched,) = run_url_filter(spark, ["http://a.test/b"], [], "")
    assert (unmatched.verdict, unmatched.block_probability) == ("allow", 0.5)
