"""Run ad hoc SQL against the trade, rollup and price tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame


def register_views(trades: DataFrame, rollups: DataFrame, prices: DataFrame) -> None:
    """Register the three tables as temporary views under their standard names."""
    trades.createOrReplaceTempView("historical_trades")
    rollups.createOrReplaceTempView("symbol_stats_last_hour")
    prices.select(
        "symbol", "sellprice", "buyprice", "currenttimestamp"
    ).createOrReplaceTempView("current_price")


def run_sql(
    statement: str,
    trades: DataFrame,
    rollups: DataFrame,
    prices: DataFrame,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over the views. ``parameters`` are bound to ``:name`` markers, never interpolated."""
    register_views(trades, rollups, prices)
    return trades.sparkSession.sql(statement, args=dict(parameters or {}))
