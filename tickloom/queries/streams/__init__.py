"""Queries that run each streaming job over all available input and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import DAY
from tickloom.jobs.system import MarketSystem
from tickloom.plans.scratch import new_output_path
from tickloom.queries.defaults import CLOCK
from tickloom.sources.schemas import MESSAGE_SCHEMA, SCHEMAS, read_table, table_path
from tickloom.sources.store import PRICE_TABLE, ROLLUP_TABLE, TRADE_LOG, Table
from tickloom.streaming.alerts import ALERT_TABLE, start_whale_alerts
from tickloom.streaming.batches import CATCH_UP
from tickloom.streaming.capture import start_quote_capture, start_trade_capture
from tickloom.streaming.deliveries import DELIVERY_LOG, start_unique_trades
from tickloom.streaming.leaderboard import LEADERBOARD_TABLE, start_leaderboard
from tickloom.streaming.matches import MATCH_TABLE, start_quote_matching
from tickloom.streaming.prices import (
    AUDIT_TABLE,
    start_price_updates,
    start_quote_audit,
)
from tickloom.streaming.relay import start_quote_relay, start_trade_relay
from tickloom.streaming.rollups import start_hourly_rollups


def _run_stream_to_completion(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    source: str,
    target: str = "",
    **options,
) -> str:
    """Run a stream over all available input and return its target path, which defaults to a new directory."""
    target = target or new_output_path(spark, start.__name__.removeprefix("start_"))
    start(
        spark, source, target, f"{target}_progress", CATCH_UP, **options
    ).awaitTermination()
    return target


def trade_feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward new trade messages, filtering out snapshots, control messages and noise."""
    output_path = _run_stream_to_completion(
        spark, start_trade_relay, table_path(data_dir, "trade_feed")
    )
    return (
        spark.read.schema(MESSAGE_SCHEMA).parquet(output_path).select("seq", "payload")
    )


def quote_feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward quote messages, filtering out snapshots, control messages and noise."""
    output_path = _run_stream_to_completion(
        spark, start_quote_relay, table_path(data_dir, "quote_feed")
    )
    return (
        spark.read.schema(MESSAGE_SCHEMA).parquet(output_path).select("seq", "payload")
    )


def trade_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the raw trade feed as typed ticks with all fields."""
    output_path = _run_stream_to_completion(
        spark, start_trade_capture, table_path(data_dir, "trade_feed")
    )
    return spark.read.schema(SCHEMAS["trade_ticks"]).parquet(output_path)


def quote_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the raw quote feed as typed ticks with all fields."""
    output_path = _run_stream_to_completion(
        spark, start_quote_capture, table_path(data_dir, "quote_feed")
    )
    return spark.read.schema(SCHEMAS["quote_ticks"]).parquet(output_path)


def latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest bid and ask from the raw quote stream into a copy of the price table."""
    initial_prices = read_table(spark, data_dir, "current_price")
    price_table = Table(spark, new_output_path(spark, "prices"), PRICE_TABLE).create(
        initial_prices
    )
    _run_stream_to_completion(
        spark,
        start_price_updates,
        table_path(data_dir, "quote_feed"),
        price_table.root.path,
    )
    return price_table.read().select(*initial_prices.columns)


def quote_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the quote stream per ten-second window: message count, row count and whether there was data to write."""
    return Table(
        spark,
        _run_stream_to_completion(
            spark, start_quote_audit, table_path(data_dir, "quote_feed")
        ),
        AUDIT_TABLE,
    ).read()


def feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from both raw feeds through the three stored tables to per-symbol metrics."""
    system = MarketSystem(spark, new_output_path(spark, "system"))
    return system.catch_up(
        table_path(data_dir, "trade_feed"), table_path(data_dir, "quote_feed"), CLOCK
    )


def unique_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream with redelivered trades into a log with one row per trade."""
    return Table(
        spark,
        _run_stream_to_completion(
            spark, start_unique_trades, table_path(data_dir, "trade_ticks")
        ),
        DELIVERY_LOG,
    ).read()


def hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each hourly window of the trade stream as it closes, and update it for late-arriving trades."""
    output_path = _run_stream_to_completion(
        spark, start_hourly_rollups, table_path(data_dir, "trade_ticks")
    )
    return Table(spark, output_path, ROLLUP_TABLE).read()


def whale_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming trades whose volume is a high outlier relative to the symbol's trade history."""
    history = read_table(spark, data_dir, "historical_trades")
    output_path = _run_stream_to_completion(
        spark, start_whale_alerts, table_path(data_dir, "trade_ticks"), history=history
    )
    return Table(spark, output_path, ALERT_TABLE).read()


def top_volumes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three symbols by volume over a one-hour window that slides every five minutes."""
    output_path = _run_stream_to_completion(
        spark, start_leaderboard, table_path(data_dir, "historical_trades"), period=DAY
    )
    return Table(spark, output_path, LEADERBOARD_TABLE).read()


def trade_quote_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade and quote streams, matching each trade to the latest quote in the preceding ten seconds."""
    trades_path = table_path(data_dir, "trade_ticks")
    quotes_path = table_path(data_dir, "quote_ticks")
    output_path = _run_stream_to_completion(
        spark, start_quote_matching, trades_path, quote_source=quotes_path, period=DAY
    )
    return Table(spark, output_path, MATCH_TABLE).read().drop("received_at")
