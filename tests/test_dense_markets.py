"""Tests for operators that avoid pairwise joins or sequential scans, against brute force on dense data."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.support import assert_rows_equal, at, frame, find_scans, settings
from tickloom.functions.times import HOUR, SECOND, timestamp_ntz_literal
from tickloom.operators.matching import (
    ALLOWED_LATENESS,
    MATCH_WINDOW,
    match_quotes,
    flag_affected_trades,
)
from tickloom.operators.trailing_leaders import rank_trailing_volumes
from tickloom.sources.schemas import TRADE_SCHEMA

START, STEP = at("09:58:00"), 10 * SECOND
PRICE_POINTS_SCHEMA = "seq bigint, symbol string, quote_time timestamp_ntz, buyprice double, sellprice double"
TRADES_SCHEMA = "trade_id string, symbol string, trade_time timestamp_ntz, received_at timestamp_ntz"
QUOTES_SCHEMA = "seq bigint, symbol string, quote_time timestamp_ntz, received_at timestamp_ntz, bid_price double, ask_price double"


def test_new_quotes_affect_only_trades_within_match_window(spark):
    cases = {"before": -0.1, "with": 0, "last": 10, "after": 10.1}
    trades = [
        (name, "AAA", START + SECOND * offset, START + SECOND * offset)
        for name, offset in cases.items()
    ]
    trades += [
        ("other symbol", "BBB", START, START),
        ("out of patience", "AAA", START, START - 11 * SECOND),
    ]
    flagged = flag_affected_trades(
        frame(
            spark,
            "trade_id string, symbol string, trade_time timestamp_ntz, received_at timestamp_ntz",
            trades,
        ),
        frame(
            spark,
            "symbol string, quote_time timestamp_ntz, received_at timestamp_ntz",
            [("AAA", START, START)],
        ),
    )
    assert_rows_equal(
        flagged.filter("has_news").select("trade_id"), [("with",), ("last",)]
    )


@pytest.mark.parametrize(
    "delays",
    [[0], range(-2, 25), range(-25, 40)],
    ids=["prompt", "some delayed", "any delay"],
)
def test_match_quotes_matches_brute_force(spark, delays):
    rng = Random(3)

    def generate_event():
        event_time = START + SECOND * rng.randrange(160) / 4
        return rng.choice("AAB"), event_time, event_time + SECOND * rng.choice(delays)

    trades = [(f"t{i}", *generate_event()) for i in range(400)]
    quotes = [(seq, *generate_event(), float(seq), seq + 0.5) for seq in range(1500)]
    expected = []
    for trade in trades:
        _, symbol, trade_time, trade_arrival = trade
        matches = sorted(
            (quote_time, *prices)
            for _, quote_symbol, quote_time, quote_arrival, *prices in quotes
            if quote_symbol == symbol
            and trade_time - MATCH_WINDOW <= quote_time <= trade_time
            and quote_arrival <= trade_arrival + ALLOWED_LATENESS
        )
        expected.append(
            (*trade, len(matches), *(matches[-1] if matches else [None] * 3))
        )
    actual = match_quotes(
        frame(
            spark,
            "trade_id string, symbol string, trade_time timestamp_ntz, received_at timestamp_ntz",
            trades,
        ),
        frame(
            spark,
            "seq bigint, symbol string, quote_time timestamp_ntz, received_at timestamp_ntz,"
            "bid_price double, ask_price double",
            quotes,
        ),
    )
    assert_rows_equal(actual, expected)


def test_match_quotes_reads_quotes_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda seq: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    quotes = [(seq, "AAA", START - SECOND * seq, START, 1.0, 2.0) for seq in range(10)]
    trades = frame(spark, TRADES_SCHEMA, [("a", "AAA", START, START)])
    actual = match_quotes(
        trades, frame(spark, QUOTES_SCHEMA, quotes).filter(counting_udf("seq"))
    )
    assert_rows_equal(actual.select("quote_count"), [(10,)])
    assert rows_read.value == len(quotes)


def test_late_quote_does_not_trigger_rescan_of_finalized_trades(spark):
    trades = [(f"t{i}", "AAA", START + STEP * i, START + STEP * i) for i in range(200)]
    late_quotes = [(1, "AAA", START, START + 15 * SECOND, 1.0, 2.0)]
    actual = match_quotes(
        frame(spark, TRADES_SCHEMA, trades), frame(spark, QUOTES_SCHEMA, late_quotes)
    )
    assert_rows_equal(actual.filter("quote_count > 0").select("trade_id"), [("t1",)])
    files = [
        file
        for scan in find_scans(actual, "LogicalRelation")
        for file in scan.relation().inputFiles()
    ]
    assert sum(pq.read_metadata(file).num_rows for file in files) < 2 * len(trades)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_match_quotes_preserves_trades_with_nulls_or_no_quotes(spark, threshold):
    trades = [
        ("a", "AAA", START, START),
        ("b", None, START, START),
        ("c", "AAA", None, START),
        ("d", "B", START, None),
    ]
    quotes = [
        (1, "AAA", START, START),
        (2, None, START, START),
        (3, "AAA", START, None),
        (4, "B", START, START),
    ]

    def count_matches(trades, quotes):
        priced_quotes = [(*quote, 1.0, 2.0) for quote in quotes]
        matched = match_quotes(
            frame(spark, TRADES_SCHEMA, trades),
            frame(spark, QUOTES_SCHEMA, priced_quotes),
        )
        return matched.select("trade_id", "quote_count")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            count_matches(trades, quotes), [("a", 1), ("b", 0), ("c", 0), ("d", 0)]
        )
        assert_rows_equal(count_matches(trades[:1] * 2, []), [("a", 0), ("a", 0)])
        assert_rows_equal(count_matches([], quotes), [])


@pytest.mark.parametrize(("symbols", "deepest"), [(40, 50), (300, 100)])
def test_rank_trailing_volumes_matches_brute_force(spark, symbols, deepest):
    rng = Random(4)
    trades = [
        (
            f"t{i}",
            f"S{rng.randrange(symbols)}",
            float(rng.randrange(-3, 9)),
            START + STEP * rng.randrange(900),
        )
        for i in range(4000)
    ]
    top_n_values = [1, 2, 3, 8, 9, deepest]
    requests = [
        (i, START + STEP * rng.randrange(-9, 1300), rng.choice(top_n_values))
        for i in range(300)
    ]
    expected = []
    for request_id, requested_at, top_n in requests:
        volumes = Counter()
        for _, symbol, volume, trade_time in trades:
            if requested_at - HOUR <= trade_time <= requested_at:
                volumes[symbol] += volume
        ranking = sorted(volumes.items(), key=lambda entry: (-entry[1], entry[0]))[
            :top_n
        ]
        expected += [
            (request_id, rank, *entry) for rank, entry in enumerate(ranking, start=1)
        ]
    requests_df = frame(
        spark, "request_id bigint, requested_at timestamp_ntz, top_n int", requests
    )
    assert_rows_equal(
        rank_trailing_volumes(requests_df, frame(spark, TRADE_SCHEMA, trades)), expected
    )
