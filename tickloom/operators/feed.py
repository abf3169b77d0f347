"""Parse raw feed messages into typed trades and quotes. Parsing needs no shuffle and also works on streams.

A message has a ``seq`` (arrival order), a ``received_at`` timestamp and a ``payload``. The payload is usually
an envelope, ``{"table": <channel>, "action": ..., "data": [<element>, ...]}``, but may be any string or null.
"""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tickloom.functions.columns import evaluate_once, sum_or_zero
from tickloom.functions.json_fields import parse_envelope, parse_iso_timestamp
from tickloom.functions.times import (
    SECOND,
    truncate_to_millis,
    floor_timestamp,
    to_stored_time,
)

# The trading pairs that the feeds subscribe to.
SUBSCRIBED_SYMBOLS = ("XBTUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT", "LINKUSDT")

QUOTE_BATCH_INTERVAL = 10 * SECOND


class FeedField(NamedTuple):
    """A field of a feed element: its JSON key, output column name and data type."""

    key: str
    name: str
    kind: str

    def declaration(self) -> str:
        """Return the field's DDL for the JSON parser. Timestamps are read as strings and strictly validated later."""
        return f"{self.key} {'string' if self.kind == 'timestamp_ntz' else self.kind}"

    def read(self, element: Column) -> Column:
        """Return the typed value, or null if it is missing, cannot be parsed or overflows a double."""
        value = element[self.key]
        if self.kind == "double":
            return when(F.abs(value) < float("inf"), value)
        return parse_iso_timestamp(value) if self.kind == "timestamp_ntz" else value


# The fields of the exchange's trade and quote elements.
SYMBOL = FeedField("symbol", "symbol", "string")
TRADE_TIME = FeedField("timestamp", "trade_time", "timestamp_ntz")
TRADE_ID = FeedField("trdMatchID", "trade_id", "string")
TRADE_VOLUME = FeedField("foreignNotional", "foreign_notional", "double")
TRADE_FIELDS = (
    TRADE_TIME,
    SYMBOL,
    FeedField("side", "side", "string"),
    FeedField("size", "trade_size", "bigint"),
    FeedField("price", "price", "double"),
    FeedField("tickDirection", "tick_direction", "string"),
    TRADE_ID,
    FeedField("grossValue", "gross_value", "bigint"),
    FeedField("homeNotional", "home_notional", "double"),
    TRADE_VOLUME,
    FeedField("trdType", "trade_type", "string"),
)
QUOTE_FIELDS = (
    FeedField("timestamp", "quote_time", "timestamp_ntz"),
    SYMBOL,
    FeedField("bidSize", "bid_size", "bigint"),
    FeedField("bidPrice", "bid_price", "double"),
    FeedField("askPrice", "ask_price", "double"),
    FeedField("askSize", "ask_size", "bigint"),
)

# Required fields for the trade log. The first missing field in this order is reported as the rejection reason.
LOGGED_FIELDS = (TRADE_ID, SYMBOL, TRADE_VOLUME, TRADE_TIME)


def parse_messages(
    messages: DataFrame, fields: Sequence[FeedField] = (SYMBOL,)
) -> DataFrame:
    """Add the parsed envelope as ``message``, null for a malformed payload. Only ``fields`` are decoded."""
    element_schema = ", ".join(field.declaration() for field in fields)
    return messages.withColumn(
        "message", evaluate_once(parse_envelope("payload", element_schema))
    )


def _action() -> Column:
    return col("message.action").try_cast("string")


def is_trade_message() -> Column:
    """Check whether a parsed message contains new trades rather than a snapshot, correction or control message."""
    return _action().eqNullSafe("insert")


def is_quote_message() -> Column:
    """Check whether a parsed message contains quotes: it has an action (even a JSON null) and is not a snapshot."""
    return col("message.action").isNotNull() & ~_action().eqNullSafe("partial")


def filter_trade_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that contain new trades."""
    return parse_messages(messages).filter(is_trade_message()).drop("message")


def filter_quote_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that contain quotes."""
    return parse_messages(messages).filter(is_quote_message()).drop("message")


def explode_elements(
    parsed: DataFrame, fields: Sequence[FeedField], *passthrough_cols: str
) -> DataFrame:
    """Explode parsed messages into one row per element, with ``seq``, its position ``pos`` and the typed fields."""
    elements = parsed.select(
        "seq", *passthrough_cols, posexplode("message.data").alias("pos", "element")
    )
    return elements.select(
        "seq",
        *passthrough_cols,
        "pos",
        *(field.read(col("element")).alias(field.name) for field in fields),
    )


def flatten_trades(messages: DataFrame) -> DataFrame:
    """Parse every element of every well-formed message as a trade."""
    return explode_elements(parse_messages(messages, TRADE_FIELDS), TRADE_FIELDS)


def flatten_quotes(messages: DataFrame) -> DataFrame:
    """Parse every element of every well-formed message as a quote."""
    return explode_elements(parse_messages(messages, QUOTE_FIELDS), QUOTE_FIELDS)


def _parse_ticks(
    messages: DataFrame, fields: Sequence[FeedField], condition: Column
) -> DataFrame:
    return explode_elements(
        parse_messages(messages, fields).filter(condition), fields, "received_at"
    )


def capture_trades(messages: DataFrame) -> DataFrame:
    """Extract new trades from the trade channel, with all their fields."""
    return _parse_ticks(
        messages, TRADE_FIELDS, is_trade_message() & (col("message.table") == "trade")
    )


def capture_quotes(messages: DataFrame) -> DataFrame:
    """Extract quotes from the quote channel, with all their fields."""
    return _parse_ticks(
        messages, QUOTE_FIELDS, is_quote_message() & (col("message.table") == "quote")
    )


def filter_subscribed_elements(
    messages: DataFrame, channel: str, symbols: Iterable[str] = SUBSCRIBED_SYMBOLS
) -> DataFrame:
    """Return the elements on ``channel`` that match ``symbols``. A message may contain multiple symbols."""
    fields = (SYMBOL, FeedField("timestamp", "event_time", "timestamp_ntz"))
    channel_messages = parse_messages(messages, fields).filter(
        col("message.table") == channel
    )
    subscribed_elements = explode_elements(channel_messages, fields).filter(
        col("symbol").isin(list(symbols))
    )
    return subscribed_elements.select(lit(channel).alias("channel"), "*")


def _explode_trades_outer(
    parsed: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per new trade, or a placeholder row for a message with none.

    ``passthrough_cols`` are populated only on the first row of each message.
    """
    has_trades = is_trade_message() & (array_size("message.data") > 0)
    data = when(has_trades, col("message.data")).otherwise(array(lit(None)))
    trades = explode_elements(
        parsed.withColumn("message", struct(data.alias("data"))),
        LOGGED_FIELDS,
        *passthrough_cols,
    )
    is_complete = reduce(
        and_, (isnotnull(field.name) for field in LOGGED_FIELDS), isnotnull("seq")
    )
    first_row_values = {
        name: when(col("pos") == 0, col(name)) for name in passthrough_cols
    }
    return trades.withColumns(
        {"trade_id": when(is_complete, col("trade_id")), **first_row_values}
    )


def extract_log_trades(
    parsed: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract complete new trades in the trade log schema from messages parsed with ``LOGGED_FIELDS``.

    A trade's volume is its value in the quote currency, not its number of contracts.

    ``passthrough_cols`` are retained on the first row of each message, which avoids a separate pass to read them.
    If any are given, the result also includes placeholder rows and incomplete trades, both with a null ``trade_id``.
    """
    if passthrough_cols:
        trades = _explode_trades_outer(parsed, passthrough_cols)
    else:
        trades = explode_elements(
            parsed.filter(is_trade_message()), LOGGED_FIELDS
        ).dropna()
    return trades.select(
        "seq",
        "pos",
        "trade_id",
        "symbol",
        col("foreign_notional").alias("trade_volume"),
        to_stored_time("trade_time").alias("currenttimestamp"),
        *passthrough_cols,
    )


def normalize_trades(messages: DataFrame) -> DataFrame:
    """Parse raw messages and apply :func:`extract_log_trades`. Redelivered trades are not deduplicated."""
    return extract_log_trades(parse_messages(messages, LOGGED_FIELDS))


def to_price_rows(
    quotes: DataFrame, *passthrough_cols: str, whole_millis: bool = True
) -> DataFrame:
    """Map typed quotes to the price table schema: ask to ``sellprice``, bid to ``buyprice``, time to stored time."""
    stored_time = to_stored_time("quote_time")
    return quotes.select(
        *passthrough_cols,
        "symbol",
        col("ask_price").alias("sellprice"),
        col("bid_price").alias("buyprice"),
        (truncate_to_millis(stored_time) if whole_millis else stored_time).alias(
            "currenttimestamp"
        ),
    )


def normalize_quotes(messages: DataFrame, whole_millis: bool = True) -> DataFrame:
    """Extract quotes with a non-null symbol and timestamp, in the price table schema."""
    fields = [field for field in QUOTE_FIELDS if not field.name.endswith("_size")]
    quotes = explode_elements(
        parse_messages(messages, fields).filter(is_quote_message()), fields
    )
    return to_price_rows(
        quotes.dropna(subset=["symbol", "quote_time"]),
        "seq",
        "pos",
        whole_millis=whole_millis,
    )


def rejects() -> Column:
    """Return the trade log validation errors for a message parsed with ``LOGGED_FIELDS``. For use in a ``select``.

    The result is an array of ``pos`` and ``reason`` structs: the first missing field of each incomplete element,
    or position -1 and ``malformed`` if the message cannot be parsed.
    """

    def find_first_missing_field(element: Column, pos: Column) -> Column:
        missing_keys = [
            when(field.read(element).isNull(), field.key) for field in LOGGED_FIELDS
        ]
        return struct(pos.alias("pos"), coalesce(*missing_keys).alias("reason"))

    malformed = array(struct(lit(-1).alias("pos"), lit("malformed").alias("reason")))
    incomplete = F.filter(
        transform("message.data", find_first_missing_field),
        lambda x: x["reason"].isNotNull(),
    )
    return evaluate_once(
        when(col("message").isNull(), malformed).when(is_trade_message(), incomplete)
    )


def quote_batch_counts(
    messages: DataFrame, interval: timedelta = QUOTE_BATCH_INTERVAL
) -> DataFrame:
    """Count all messages, quote messages and quote elements per arrival interval."""
    return (
        parse_messages(messages)
        .groupBy(floor_timestamp("received_at", interval).alias("batch_start"))
        .agg(
            count("*").alias("messages"),
            count_if(is_quote_message()).alias("forwarded"),
            sum_or_zero(array_size("message.data"), is_quote_message()).alias(
                "row_count"
            ),
        )
    )
