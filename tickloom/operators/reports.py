"""Reports built from rollups: ranked, labelled, formatted and scaled for charts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, when

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.text import format_amount, format_hour_label
from tickloom.functions.times import (
    HOUR,
    last_complete_intervals,
    interval_index,
    trailing,
)
from tickloom.operators.rollups import (
    METRIC_COLUMNS,
    filter_recent_hours,
    recent_totals,
)
from tickloom.plans.ordered import with_row_number
from tickloom.plans.scratch import materialize


def activity_report(rollups: DataFrame, as_of: datetime, hours: int = 6) -> DataFrame:
    """Rank all symbols over the last ``hours`` complete hours, once per ``kind``: ``transactions`` and ``volume``."""
    totals = recent_totals(rollups, as_of, hours).select(
        "symbol",
        col("total_transaction_count").cast("string").alias("count_text"),
        col("total_transaction_count").cast("double").alias("transactions"),
        col("total_trade_volume").alias("volume"),
    )
    amounts = materialize(
        totals.unpivot(
            ["symbol", "count_text"], ["transactions", "volume"], "kind", "amount"
        )
    )
    amount_text = when(col("kind") == "transactions", col("count_text")).otherwise(
        format_amount("amount")
    )
    return with_row_number(amounts, [-col("amount"), "symbol"], by=["kind"]).select(
        "kind",
        "symbol",
        "place",
        "amount",
        amount_text.alias("amount_text"),
        log1p("amount").alias("log_amount"),
    )


def hourly_report(rollups: DataFrame, as_of: datetime, hours: int = 12) -> DataFrame:
    """Format the rollups of the last ``hours`` complete hours, ordered by hour descending and then by symbol."""
    recent_rollups = materialize(filter_recent_hours(rollups, as_of, hours))
    return with_row_number(
        recent_rollups, [-interval_index("hour_start", HOUR), "symbol"]
    ).select(
        "place",
        "symbol",
        format_hour_label("hour_start").alias("hour_label"),
        *METRIC_COLUMNS,
        format_amount("total_trade_volume").alias("volume_text"),
        log1p("transaction_count").alias("log_count"),
        log1p("total_trade_volume").alias("log_volume"),
    )


def dashboard_metrics(
    rollups: DataFrame, recent_trades: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the six-hour totals, trailing-hour volume and current price of every symbol in any input.

    ``recent_trades`` only needs to cover the last hour, provided that every complete hour has been rolled up.
    """
    in_six_hours = last_complete_intervals(6, HOUR, as_of).holds("hour_start")
    in_last_hour = trailing(HOUR, as_of).holds("currenttimestamp")
    unioned = rollups.unionByName(recent_trades, allowMissingColumns=True).unionByName(
        prices, allowMissingColumns=True
    )
    return unioned.groupBy("symbol").agg(
        sum_or_zero("transaction_count", in_six_hours).alias("transactions_6h"),
        sum_or_zero("total_trade_volume", in_six_hours).alias("volume_6h"),
        sum_or_zero("trade_volume", in_last_hour).alias("volume_1h"),
        F.max("buyprice").alias("buyprice"),
        F.max("sellprice").alias("sellprice"),
    )
