"""Feed health metrics: outages, latency, late-arriving trades and duplicate deliveries."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    decimal_seconds_between,
    floor_timestamp,
    seconds_between,
    interval_index,
)
from tickloom.operators.quantiles import SKETCH_ACCURACY
from tickloom.operators.ticks import (
    filter_complete_deliveries,
    deduplicate_trades,
    filter_not_null,
    deduplicate_ticks,
)
from tickloom.plans.joins import lookup_join
from tickloom.plans.scratch import materialize

# The latency that each feed should stay below, in milliseconds.
LATENCY_TARGETS = {"trade": 100, "quote": 50}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def find_feed_outages(
    feeds: Mapping[str, DataFrame], gap_threshold: timedelta = MINUTE
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive messages, of any type, in each feed.

    Such a gap cannot fit inside a time bucket of width ``gap_threshold``, so only each bucket's first and last
    arrivals matter. This bounds the row count by the number of buckets, regardless of message volume.
    """
    arrivals = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("feed"), "received_at")
            for name, df in feeds.items()
        ),
    )
    buckets = arrivals.groupBy(
        "feed", interval_index("received_at", gap_threshold).alias("step")
    ).agg(
        F.min("received_at").alias("silent_until"), F.max("received_at").alias("last")
    )
    gap_start = lag("last").over(Window.partitionBy("feed").orderBy("step"))
    return (
        buckets.select("feed", gap_start.alias("silent_from"), "silent_until")
        .filter(col("silent_until") - col("silent_from") > lit(gap_threshold))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def late_trade_audit(trade_ticks: DataFrame) -> DataFrame:
    """Summarise the late-arriving trades that an end-of-hour rollup would miss, per affected symbol and UTC hour."""
    trades = deduplicate_trades(filter_complete_deliveries(trade_ticks)).withColumn(
        "hour_start", floor_timestamp("trade_time", HOUR)
    )
    hour_end = col("hour_start") + lit(HOUR)
    is_late = col("received_at") >= hour_end
    return (
        trades.groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("foreign_notional").alias("total_volume"),
            count_if(is_late).alias("late_count"),
            F.sum(when(is_late, col("foreign_notional"))).alias("late_volume"),
            seconds_between(hour_end, F.max("received_at")).alias("max_late_seconds"),
        )
        .filter(col("late_count") > 0)
    )


def feed_latency(trade_ticks: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Count deliveries that missed the latency target and estimate latency quantiles, per feed and UTC arrival hour."""

    def compute_latencies(feed: str, ticks: DataFrame) -> DataFrame:
        event_time_col = f"{feed}_time"
        latency_ms = (
            decimal_seconds_between(event_time_col, "received_at") * 1000
        ).cast("double")
        return (
            deduplicate_ticks(
                filter_not_null(ticks, event_time_col), event_time_col, "received_at"
            )
            .select(lit(feed).alias("feed"), "received_at", latency_ms.alias("delay"))
            .withColumn("slow", col("delay") >= LATENCY_TARGETS[feed])
        )

    quantiles = percentile_approx("delay", [0.5, 0.99], SKETCH_ACCURACY)
    return (
        compute_latencies("trade", trade_ticks)
        .union(compute_latencies("quote", quote_ticks))
        .groupBy("feed", floor_timestamp("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n"),
            count_if("slow").alias("slow_count"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p99_ms"),
            F.max("delay").alias("max_ms"),
        )
    )


def distinct_trade_estimates(trade_ticks: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct trades and symbols per UTC hour, per day and overall.

    The input is scanned once to build hourly HyperLogLog sketches, which are merged for the daily and overall rows.
    """

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the values first, because a sketch over strings would skip the empty string.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _SKETCH_BITS
        ).alias(col_name)

    hourly_sketches = (
        filter_not_null(trade_ticks, "trade_time")
        .groupBy(floor_timestamp("trade_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("deliveries"),
            build_hll_sketch("trade_id"),
            build_hll_sketch("symbol"),
        )
    )
    day_start = floor_timestamp("hour", DAY)
    start_by_grain = create_map(
        lit("hour"), col("hour"), lit("day"), day_start, lit("all"), day_start
    )
    return (
        hourly_sketches.select("*", explode(start_by_grain).alias("grain", "start"))
        .groupBy("grain", when(col("grain") != "all", col("start")).alias("period"))
        .agg(
            F.min("start").alias("period_start"),
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("trade_id")).alias("distinct_trades"),
            hll_sketch_estimate(hll_union_agg("symbol")).alias("distinct_symbols"),
        )
        .drop("period")
    )


def find_duplicate_deliveries(deliveries: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Find deliveries with a duplicate ``trade_id`` and flag those that conflict with the retained record.

    The retained record is the existing trade log row if there is one, otherwise the first delivery. Only duplicated
    IDs are joined back.
    """
    deliveries = materialize(deliveries)
    arrival_cols = ["seq", "pos"]
    value_cols = ["symbol", "trade_volume", "currenttimestamp"]
    existing_trades = lookup_join(
        trade_log,
        deliveries.select("trade_id"),
        ["trade_id"],
        "currenttimestamp",
        "left_semi",
    )
    versions = deliveries.unionByName(
        existing_trades, allowMissingColumns=True
    ).groupBy("trade_id")
    # Existing log rows have null arrival columns, so they sort first.
    first_version = F.min(
        struct(*(col(name).alias(f"kept_{name}") for name in arrival_cols + value_cols))
    )
    duplicated_ids = versions.agg(
        first_version.alias("first"), count("*").alias("versions")
    ).filter("versions > 1")
    retained_records = materialize(duplicated_ids.select("trade_id", "first.*"))
    joined = lookup_join(
        deliveries, retained_records, ["trade_id"], struct(arrival_cols)
    )

    def differs_from_retained(col_names: list[str]) -> Column:
        return reduce(or_, (col(name) != col(f"kept_{name}") for name in col_names))

    return joined.filter(
        isnull("kept_seq") | differs_from_retained(arrival_cols)
    ).select(
        "seq",
        "pos",
        "trade_id",
        "kept_seq",
        col("kept_trade_volume").alias("kept_volume"),
        col("trade_volume").alias("replay_volume"),
        differs_from_retained(value_cols).alias("is_conflict"),
    )
