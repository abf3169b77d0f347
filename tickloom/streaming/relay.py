"""Stateless streams that filter a raw feed and forward the matching messages unchanged."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed import filter_quote_messages, filter_trade_messages
from tickloom.sources.feeds import build_message_sink, read_message_stream
from tickloom.streaming.batches import CONTINUOUSLY, Interval, start


def start_trade_relay(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
) -> StreamingQuery:
    """Forward the messages that report new trades."""
    return start(
        build_message_sink(
            filter_trade_messages(read_message_stream(spark, source)), target
        ),
        progress,
        interval,
    )


def start_quote_relay(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
) -> StreamingQuery:
    """Forward the messages that report quotes."""
    return start(
        build_message_sink(
            filter_quote_messages(read_message_stream(spark, source)), target
        ),
        progress,
        interval,
    )
