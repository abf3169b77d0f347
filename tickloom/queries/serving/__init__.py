"""Serving queries for individual API requests and for batch replay of the request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import LOCAL_ZONE
from tickloom.jobs.sql import run_sql
from tickloom.operators import activity, requests
from tickloom.operators.feed import SUBSCRIBED_SYMBOLS
from tickloom.operators.rollups import get_latest_runs, filter_recent_hours
from tickloom.plans.scratch import new_output_path
from tickloom.queries.defaults import CLOCK
from tickloom.sources.schemas import read_table

# Before, across and after the end of daylight saving time.
LOCAL_CLOCKS = (
    datetime(2024, 10, 26, 14, 30, 45),
    datetime(2024, 10, 27, 4, 30, 45),
    CLOCK,
)

SYMBOL_OVERVIEW_SQL = """
WITH logged AS (
    SELECT symbol, count(*) AS logged_trades, max(currenttimestamp) AS last_trade_time
    FROM historical_trades GROUP BY symbol
), rolled_up AS (
    SELECT symbol, count(DISTINCT hour_start) AS rolled_up_hours FROM symbol_stats_last_hour GROUP BY symbol
)
SELECT symbol, logged_trades, last_trade_time, coalesce(rolled_up_hours, 0) AS rolled_up_hours, buyprice, sellprice
FROM logged LEFT JOIN rolled_up USING (symbol) LEFT JOIN current_price USING (symbol)
"""


def _read_latest_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_runs(read_table(spark, data_dir, "symbol_stats_last_hour"))


def _new_response_path(spark: SparkSession, name: str) -> str:
    return f"{new_output_path(spark, 'response')}/{name}.json"


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollups for the last twelve full hours as flat rows."""
    return filter_recent_hours(_read_latest_rollups(spark, data_dir), CLOCK, hours=12)


def local_clock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour totals and the log-scaled volume ranking as of three past local times."""
    trades = read_table(spark, data_dir, "historical_trades")
    return activity.local_activity(
        trades, {as_of: as_of for as_of in LOCAL_CLOCKS}, LOCAL_ZONE
    )


def price_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the expected price for each logged request from the quotes received as of the request time."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.price_at_request_time(
        api_requests, read_table(spark, data_dir, "quote_ticks")
    )


def trade_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged request for a symbol's recent trade count."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.answer_trade_count_requests(
        api_requests, read_table(spark, data_dir, "historical_trades")
    )


def top_volume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged request for the top volumes in the preceding hour."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.answer_top_volume_requests(
        api_requests, read_table(spark, data_dir, "historical_trades")
    )


def trades_for_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten XBTUSDT trades."""
    return activity.trades_for_symbol(
        read_table(spark, data_dir, "historical_trades"), "XBTUSDT"
    )


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query that summarizes each traded symbol across the trade, rollup and price tables."""
    table_names = ("historical_trades", "symbol_stats_last_hour", "current_price")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return run_sql(SYMBOL_OVERVIEW_SQL, *tables)
