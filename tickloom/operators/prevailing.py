"""As-of joins of trades to the prevailing quote, with no limit on quote age."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, struct, when

from tickloom.functions.prices import mid_price
from tickloom.functions.times import MINUTE
from tickloom.operators.quantiles import with_fences
from tickloom.operators.ticks import (
    filter_complete_deliveries,
    deduplicate_trades,
    filter_priced_deliveries,
    filter_tradable_quotes,
)
from tickloom.plans.joins import as_of_join
from tickloom.plans.scratch import materialize


def _join_prevailing_quote(
    probes: DataFrame, time_column: str, quote_ticks: DataFrame, like: DataFrame
) -> DataFrame:
    return as_of_join(
        probes,
        filter_tradable_quotes(quote_ticks),
        ["symbol"],
        probe_time=time_column,
        event_time="quote_time",
        best=struct("quote_time", "seq", "bid_price", "ask_price"),
        name="quote",
        like=like,
    )


def trades_with_prevailing_quote(
    trade_ticks: DataFrame, quote_ticks: DataFrame
) -> DataFrame:
    """Return each trade with its prevailing quote and ``slippage``, positive when the price is worse than quoted."""
    deliveries = filter_priced_deliveries(trade_ticks).select(
        "seq", "trade_id", "symbol", "trade_time", "price", "side"
    )
    slippage = when(col("side") == "Buy", col("price") - col("quote.ask_price")).when(
        col("side") == "Sell", col("quote.bid_price") - col("price")
    )
    return _join_prevailing_quote(
        deduplicate_trades(deliveries), "trade_time", quote_ticks, like=deliveries
    ).select(
        "trade_id",
        "symbol",
        "trade_time",
        "price",
        "quote.quote_time",
        "quote.bid_price",
        "quote.ask_price",
        slippage.alias("slippage"),
    )


def whale_price_impact(
    trade_ticks: DataFrame, quote_ticks: DataFrame, horizon: timedelta = MINUTE
) -> DataFrame:
    """Summarise per symbol the absolute mid-price move over ``horizon`` after high-volume outliers and other trades."""
    columns = ["seq", "symbol", "trade_time", "foreign_notional"]
    trades = materialize(
        deduplicate_trades(filter_complete_deliveries(trade_ticks)).select(*columns)
    )
    probe_times = posexplode(
        array("trade_time", col("trade_time") + lit(horizon))
    ).alias("look", "time")
    is_whale = col("foreign_notional") > col("fence_hi")
    probes = with_fences(trades, "foreign_notional").select(
        "seq", "symbol", is_whale.alias("is_whale"), probe_times
    )
    unlabelled_probes = trades.select(
        "seq", "symbol", lit(False).alias("is_whale"), probe_times
    )

    mid = mid_price("quote.bid_price", "quote.ask_price")
    mid_before, mid_after = (
        F.max(when(col("look") == probe_index, mid)) for probe_index in (0, 1)
    )
    return (
        _join_prevailing_quote(probes, "time", quote_ticks, like=unlabelled_probes)
        .groupBy("seq", "symbol", "is_whale")
        .agg((F.abs(mid_after - mid_before) / mid_before * 100).alias("move"))
        .filter(col("move").isNotNull())
        .groupBy("symbol", "is_whale")
        .agg(
            count("*").alias("trade_count"),
            avg("move").alias("mean_move_pct"),
            F.max("move").alias("max_move_pct"),
        )
    )
