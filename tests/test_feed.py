"""Tests for feed message parsing. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal, at, frame, physical_plan
from tickloom.operators import feed
from tickloom.sources import feeds
from tickloom.sources.schemas import MESSAGE_SCHEMA

TRADE = {
    "trdMatchID": "a",
    "symbol": "AAA",
    "size": 1000,
    "foreignNotional": 42.5,
    "timestamp": "2024-01-01T10:00:00.120Z",
}

MALFORMED_PAYLOADS = [
    None,
    "",
    "{bad",
    "null",
    '"insert"',
    '[{"action":"insert"}]',
    "{'action':'insert'}",
    '{"action":"insert",}',
    '{"action":"insert"} trailing',
    '{"action":"insert"}{"action":"insert"}',
    '{"action":"insert"},{"marker":0}]}',
    '{"action":"insert","data":[{"price":NaN}]}',
    '{"action":"insert","data":[{"symbol":01}]}',
    '{"action":"insert","data":[{"note":"raw\ttab"}]}',
]


def make_messages(spark, *payloads):
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return frame(
        spark,
        MESSAGE_SCHEMA,
        [(seq, at("10:00"), text) for seq, text in enumerate(texts)],
    )


def make_insert_payload(*elements):
    return {"table": "trade", "action": "insert", "data": list(elements)}


def test_filters_trade_and_quote_messages_by_action(spark):
    actions = [
        {"action": action}
        for action in ("insert", "update", None, "Partial", "partial")
    ]
    nested = {"request": {"action": "insert"}}
    escaped = ' { "\\u0061ction" : "insert" }\n'
    messages_df = make_messages(
        spark, *actions, {}, nested, escaped, *MALFORMED_PAYLOADS
    )
    assert_rows_equal(
        feed.filter_trade_messages(messages_df).select("seq"), [(0,), (7,)]
    )
    assert_rows_equal(
        feed.filter_quote_messages(messages_df).select("seq"),
        [(0,), (1,), (2,), (3,), (7,)],
    )


def test_normalize_trades_uses_quote_currency_volume_and_stored_time(spark):
    assert_rows_equal(
        feed.normalize_trades(make_messages(spark, make_insert_payload(TRADE))),
        [(0, 0, "a", "AAA", 42.5, at("12:00:00.120"))],
    )


def test_malformed_field_does_not_affect_other_fields_or_elements(spark):
    messages_df = make_messages(
        spark,
        make_insert_payload(
            TRADE | {"size": "unknown"},
            None,
            7,
            TRADE | {"size": 2**40, "timestamp": "today"},
        ),
    )
    assert_rows_equal(
        feed.flatten_trades(messages_df).select(
            "pos", "trade_id", "trade_size", "trade_time"
        ),
        [
            (0, "a", None, at("10:00:00.120")),
            (1, None, None, None),
            (2, None, None, None),
            (3, "a", 2**40, None),
        ],
    )


def test_normalize_quotes_maps_ask_to_sell_price_and_bid_to_buy_price(spark):
    quote = {
        "symbol": "AAA",
        "bidPrice": 100,
        "askPrice": 100.5,
        "timestamp": "2024-01-01T13:00:00.123999+03:00",
    }
    prices_df = feed.normalize_quotes(make_messages(spark, make_insert_payload(quote)))
    assert_rows_equal(prices_df, [(0, 0, "AAA", 100.5, 100.0, at("12:00:00.123"))])


def test_filters_do_not_reparse_payload(spark):
    plan = physical_plan(
        feed.normalize_trades(make_messages(spark, make_insert_payload(TRADE)))
    )
    assert plan.count("StructField(action,VariantType") == 1


def test_parse_kafka_address_distinguishes_topics_from_directories():
    brokers = "a.example:9092,b.example:9092"
    assert feeds.parse_kafka_address(f"kafka://{brokers}/trades") == (brokers, "trades")
    assert feeds.parse_kafka_address("hdfs:///feeds/trades") is None
    with pytest.raises(ValueError, match="topic"):
        feeds.parse_kafka_address("kafka://a.example:9092")


def test_seq_is_preserved_for_relayed_records_and_otherwise_derived_from_offset(spark):
    key, value, headers = feeds.to_kafka_records(
        frame(spark, MESSAGE_SCHEMA, [(77, at("09:00"), "é")])
    ).first()
    timestamp = datetime(2024, 1, 1, 10, tzinfo=UTC)
    relayed_record = (key.encode(), value.encode(), 0, 5, timestamp, headers)
    records_df = spark.createDataFrame(
        [
            relayed_record,
            (b"7", None, 1, 0, timestamp, None),
            (b"7", b"x", 0, 1, timestamp, [("seq", b"7")]),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key string, value binary>>",
    )
    expected = [
        (77, at("10:00"), "é"),
        (1, at("10:00"), None),
        (4096, at("10:00"), "x"),
    ]
    assert_rows_equal(feeds.from_kafka_records(records_df), expected)
    with pytest.raises(SparkRuntimeException, match="partitions"):
        feeds.from_kafka_records(records_df, partitions=1).collect()
