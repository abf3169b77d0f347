"""Data profiling for a trade table: columns, summary statistics, symbols and largest trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.text import format_time_of_day
from tickloom.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from tickloom.operators.quantiles import QUARTILES, exact_quantiles
from tickloom.operators.ticks import deduplicate_by_key, filter_not_null
from tickloom.plans.ordered import (
    Ordering,
    take_top_n,
    with_row_number,
    row_count,
    running_sum,
)
from tickloom.plans.scratch import materialize


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, non-null count and row count, in a single pass."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtype).alias("dtype"),
            F.count(col(f"`{name}`")).alias("non_null"),
            F.count("*").alias("row_count"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def describe_trades(trades: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of the volumes and the timestamps in epoch seconds.

    The sample standard deviation is computed for volumes only.
    """
    numeric_trades = trades.withColumn(
        "currenttimestamp",
        seconds_between(timestamp_ntz_literal(EPOCH), "currenttimestamp"),
    )
    stddevs = {
        "trade_volume": stddev_samp("trade_volume"),
        "currenttimestamp": lit(None),
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("n"),
            avg(name).alias("mean_value"),
            stddev.alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name, stddev in stddevs.items()
    ]
    summary = materialize(
        numeric_trades.agg(array(*column_stats).alias("figures")).select(
            inline("figures")
        )
    )
    values = numeric_trades.unpivot("trade_id", list(stddevs), "column_name", "value")
    quartiles = exact_quantiles(
        values,
        "value",
        QUARTILES,
        ["column_name"],
        sum(row.n for row in summary.collect()),
    )
    joined = summary.join(broadcast(quartiles), "column_name", "left")
    return joined.select(*summary.columns[:-1], *QUARTILES, "max_value")


def symbol_counts(trades: DataFrame) -> DataFrame:
    """Rank all symbols by trade count."""
    counts = (
        filter_not_null(trades, "symbol")
        .groupBy("symbol")
        .agg(F.count("*").alias("trade_count"))
    )
    return with_row_number(materialize(counts), [-col("trade_count"), "symbol"])


def symbol_volume_stats(trades: DataFrame, volume: str = "trade_volume") -> DataFrame:
    """Compute the count, mean, sum, min and max of each symbol's non-null volumes."""
    return trades.groupBy("symbol").agg(
        F.count(volume).alias("volume_count"),
        avg(volume).alias("volume_mean"),
        sum_or_zero(volume).alias("volume_sum"),
        F.min(volume).alias("volume_min"),
        F.max(volume).alias("volume_max"),
    )


def volume_by_symbol(trades: DataFrame) -> DataFrame:
    """Rank all symbols by total volume and compute their market share."""
    volumes = materialize(
        trades.groupBy("symbol").agg(F.sum("trade_volume").alias("total_volume"))
    )
    ranked = Ordering(volumes, [-col("total_volume"), "symbol"]).running(
        place=row_count(), market=running_sum("total_volume").overall()
    )
    share = try_divide("total_volume", "market")
    return ranked.select("symbol", "total_volume", share.alias("market_share"), "place")


def distinct_symbols(trades: DataFrame) -> DataFrame:
    """Return the distinct symbols, numbered in order of their first trade."""
    first_trades = deduplicate_by_key(
        trades, ["symbol"], ["currenttimestamp", "trade_id"]
    ).select(
        "symbol",
        col("currenttimestamp").alias("first_time"),
        col("trade_id").alias("first_trade_id"),
    )
    return with_row_number(
        materialize(first_trades), ["first_time", "first_trade_id", "symbol"]
    )


def whale_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` trades by volume, labelled like ``XBTUSDT (09:05:07)``. Ties go to the earlier trade."""
    sort_keys = [-col("trade_volume"), "currenttimestamp", "trade_id"]
    label = concat(
        "symbol", lit(" ("), format_time_of_day("currenttimestamp"), lit(")")
    )
    return take_top_n(
        filter_not_null(trades, "trade_volume"), sort_keys, count
    ).withColumn("trade_label", label)
