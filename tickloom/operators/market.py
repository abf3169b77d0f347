"""Price, spread and volume time series, computed from typed trade and quote ticks. Timestamps are UTC."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline_outer,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    row_number,
    sequence,
    struct,
    when,
)

from tickloom.functions.columns import correlation, sum_or_zero
from tickloom.functions.prices import spread_percent
from tickloom.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    decimal_seconds_between,
    floor_timestamp,
    interval_index,
    interval_start,
)
from tickloom.operators.ticks import (
    filter_complete_deliveries,
    deduplicate_trades,
    filter_priced_deliveries,
    filter_tradable_quotes,
    deduplicate_ticks,
)
from tickloom.plans.ordered import Ordering, take_top_n, running_max
from tickloom.plans.scratch import materialize


def _price_in_time_order() -> Column:
    return struct("trade_time", "seq", "price")


def price_bars(
    trade_ticks: DataFrame,
    interval: timedelta = MINUTE,
    start_col: str = "minute_start",
) -> DataFrame:
    """Compute OHLC bars per symbol and interval, with volumes and VWAP weighted by base-currency quantity."""
    base_quantity = when(col("home_notional") > 0, col("home_notional"))
    return (
        deduplicate_trades(filter_priced_deliveries(trade_ticks))
        .groupBy("symbol", floor_timestamp("trade_time", interval).alias(start_col))
        .agg(
            F.min(_price_in_time_order())["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(_price_in_time_order())["price"].alias("close_price"),
            count("*").alias("trade_count"),
            F.sum("foreign_notional").alias("volume"),
            sum_or_zero("foreign_notional", col("side") == "Buy").alias("buy_volume"),
            (F.sum(base_quantity * col("price")) / F.sum(base_quantity)).alias("vwap"),
        )
    )


def with_previous_quote(quotes: DataFrame, *value_cols: str) -> DataFrame:
    """Add a ``previous`` struct with the time, ``seq`` and ``value_cols`` of the symbol's preceding quote.

    Drops each symbol's first quote, as well as duplicates, which sort directly after their original.
    """
    order_cols = ["quote_time", "seq"]
    ordering = Ordering(
        quotes.select("symbol", *order_cols, *value_cols),
        order_cols,
        by=["symbol"],
        merge_copies=True,
    )
    paired = ordering.running(
        previous=running_max(struct(*order_cols, *value_cols)).before()
    )
    return paired.filter(col("previous.seq") != col("seq"))


def hourly_spread_stats(quote_ticks: DataFrame) -> DataFrame:
    """Compute time-weighted spread statistics and crossed-market duration per symbol and hour."""
    quote_intervals = (
        with_previous_quote(
            filter_tradable_quotes(quote_ticks), "bid_price", "ask_price"
        )
        .filter(col("previous.quote_time") < col("quote_time"))
        .select(
            "symbol",
            col("previous.quote_time").alias("since"),
            col("quote_time").alias("until"),
            spread_percent("previous.bid_price", "previous.ask_price").alias("spread"),
            (col("previous.bid_price") > col("previous.ask_price")).alias("crossed"),
        )
    )
    hour_indices = sequence(
        interval_index("since", HOUR),
        interval_index(col("until") - lit(MICROSECOND), HOUR),
    )
    overlap_seconds = decimal_seconds_between(
        greatest("since", "hour_start"), least("until", col("hour_start") + lit(HOUR))
    )
    return (
        quote_intervals.withColumn("hour", explode(hour_indices))
        .withColumn("hour_start", interval_start("hour", HOUR))
        .withColumn("micros", (overlap_seconds * 1_000_000).cast("bigint"))
        .groupBy("symbol", "hour_start")
        .agg(
            (F.sum("micros") / 1e6).alias("covered_seconds"),
            (F.sum(col("spread") * col("micros")) / F.sum("micros")).alias(
                "mean_spread_pct"
            ),
            F.min("spread").alias("min_spread_pct"),
            F.max("spread").alias("max_spread_pct"),
            (sum_or_zero("micros", col("crossed")) / 1e6).alias("crossed_seconds"),
        )
    )


def volume_correlations(trade_ticks: DataFrame) -> DataFrame:
    """Correlate each symbol's hourly volume with its trade count and its log price range."""
    hourly_stats = (
        deduplicate_trades(filter_priced_deliveries(trade_ticks))
        .groupBy("symbol", interval_index("trade_time", HOUR))
        .agg(
            count("*").alias("trades"),
            F.sum("foreign_notional").alias("volume"),
            log(F.max("price") / F.min("price")).alias("move"),
        )
    )
    return hourly_stats.groupBy("symbol").agg(
        count("*").alias("active_hours"),
        correlation("volume", "trades").alias("count_corr"),
        correlation("volume", "move").alias("move_corr"),
    )


def spread_volume_relation(trade_ticks: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Compute each symbol's mean spread for the top and bottom halves of its hours, ranked by volume."""
    hourly_volumes = (
        deduplicate_trades(filter_complete_deliveries(trade_ticks))
        .groupBy("symbol", interval_index("trade_time", HOUR).alias("hour"))
        .agg(F.sum("foreign_notional").alias("volume"))
    )
    hourly_spreads = (
        deduplicate_ticks(
            filter_tradable_quotes(quote_ticks),
            "symbol",
            "quote_time",
            "bid_price",
            "ask_price",
        )
        .groupBy("symbol", interval_index("quote_time", HOUR).alias("hour"))
        .agg(avg(spread_percent("bid_price", "ask_price")).alias("spread"))
    )
    volume_window = Window.partitionBy("symbol").orderBy(desc("volume"), "hour")
    hour_count = count("*").over(
        volume_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_high_volume = col("busy")
    return (
        hourly_volumes.join(hourly_spreads, ["symbol", "hour"])
        .withColumn("busy", 2 * row_number().over(volume_window) <= hour_count)
        .groupBy("symbol")
        .agg(
            count_if(is_high_volume).alias("busy_hours"),
            count_if(~is_high_volume).alias("quiet_hours"),
            avg(when(is_high_volume, col("spread"))).alias("busy_spread_pct"),
            avg(when(~is_high_volume, col("spread"))).alias("quiet_spread_pct"),
        )
        .filter(col("busy_hours") > 0)
    )


def symbol_comovement(trade_ticks: DataFrame, top_n: int = 50) -> DataFrame:
    """Compute the correlation matrix of hourly log returns for the ``top_n`` symbols by volume, one row per pair.

    Only these symbols are paired, and each is first aggregated to one return per hour.
    """
    hourly_stats = materialize(
        deduplicate_trades(filter_priced_deliveries(trade_ticks))
        .groupBy("symbol", interval_index("trade_time", HOUR).alias("hour"))
        .agg(
            F.sum("foreign_notional").alias("volume"),
            F.max(_price_in_time_order())["price"].alias("close"),
        )
    )
    total_volumes = hourly_stats.groupBy("symbol").agg(F.sum("volume").alias("volume"))
    top_symbols = take_top_n(total_volumes, [-col("volume"), "symbol"], top_n).select(
        "symbol"
    )

    time_window = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive_hour = lag("hour").over(time_window) == col("hour") - 1
    log_return = log(col("close") / lag("close").over(time_window))
    return_series = (
        hourly_stats.join(broadcast(top_symbols), "symbol")
        .withColumn("entry", when(is_consecutive_hour, struct("hour", log_return)))
        .groupBy("symbol")
        .agg(map_from_entries(collect_list("entry")).alias("returns"))
    )
    pairs = (
        return_series.agg(collect_list(struct("symbol", "returns")).alias("all"))
        .select(explode("all").alias("a"), "all")
        .select(
            "a",
            explode(
                F.filter("all", lambda other: other["symbol"] > col("a.symbol"))
            ).alias("b"),
        )
    )
    aligned_returns = map_zip_with(
        "a.returns",
        "b.returns",
        lambda _, x, y: when((x + y).isNotNull(), struct(x.alias("x"), y.alias("y"))),
    )
    return (
        pairs.select(
            col("a.symbol").alias("symbol_a"),
            col("b.symbol").alias("symbol_b"),
            inline_outer(map_values(aligned_returns)),
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            count("x").alias("shared_hours"), correlation("x", "y").alias("return_corr")
        )
    )
