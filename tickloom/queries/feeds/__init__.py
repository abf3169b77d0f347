"""Queries for parsing the raw feeds and monitoring feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.reports import export_quotes
from tickloom.operators import feed, health
from tickloom.plans.passes import repartition_to_all_cores
from tickloom.plans.scratch import new_output_path
from tickloom.sources.schemas import read_table
from tickloom.sources.store import Table


def _read_messages(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    return repartition_to_all_cores(
        read_table(spark, data_dir, f"{channel}_feed"), "seq"
    )


def flatten_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten trade messages into typed rows with all eleven fields."""
    return feed.flatten_trades(_read_messages(spark, data_dir, "trade"))


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten quote messages into typed rows with all six fields."""
    return feed.flatten_quotes(_read_messages(spark, data_dir, "quote"))


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize complete records of new trades to the trade log schema, keeping duplicate deliveries."""
    return feed.normalize_trades(_read_messages(spark, data_dir, "trade"))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed's valid quotes to the price table schema."""
    return feed.normalize_quotes(_read_messages(spark, data_dir, "quote"))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each feed to its own channel and the subscribed symbols."""
    trades = feed.filter_subscribed_elements(
        _read_messages(spark, data_dir, "trade"), "trade"
    )
    return trades.union(
        feed.filter_subscribed_elements(
            _read_messages(spark, data_dir, "quote"), "quote"
        )
    )


def quote_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the captured quotes as JSON records and read them back."""
    return export_quotes(
        read_table(spark, data_dir, "quote_ticks"),
        new_output_path(spark, "quote_records"),
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one minute between messages in each feed."""
    return health.find_feed_outages(
        {
            channel: read_table(spark, data_dir, f"{channel}_feed")
            for channel in ("trade", "quote")
        }
    )


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on late trades that arrived after their hourly rollup."""
    return health.late_trade_audit(read_table(spark, data_dir, "trade_ticks"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's hourly latency and compare it with its target."""
    return health.feed_latency(
        read_table(spark, data_dir, "trade_ticks"),
        read_table(spark, data_dir, "quote_ticks"),
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and symbol counts per hour, per day and overall."""
    return health.distinct_trade_estimates(read_table(spark, data_dir, "trade_ticks"))


def trade_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries rejected as duplicates by the trade log's key, flagging conflicts with the stored record."""
    deliveries = feed.normalize_trades(_read_messages(spark, data_dir, "trade"))
    return health.find_duplicate_deliveries(
        deliveries, read_table(spark, data_dir, "historical_trades")
    )
