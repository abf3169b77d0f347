"""Exact top symbols by trailing-hour volume at many different request times.

Joining each request time to its hour of trades, or even to every symbol, would scale with the product of two
large tables. Instead, time is split into five-minute buckets (``cell``). All request times in a bucket share
eleven full buckets of trades and differ only in the two partial buckets at the window edges. This gives lower
and upper bounds on each symbol's volume for the whole bucket. A symbol whose upper bound is below the n-th
largest lower bound cannot be in the top n, so exact sums are needed only for the few remaining candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    Span,
    timestamp_ntz_literal,
    interval_index,
)
from tickloom.plans.joins import lookup_join, salted_join
from tickloom.plans.ordered import (
    Ordering,
    running_count_if,
    with_row_number,
    running_sum,
)
from tickloom.plans.scratch import materialize
from tickloom.plans.sliding import explode_sliding_windows

BUCKET_DURATION = 5 * MINUTE

_BUCKETS_PER_HOUR = HOUR // BUCKET_DURATION
# Widen the bounds by this fraction of the absolute volume to allow for floating-point rounding in the sums.
_BOUND_TOLERANCE = 1e-9
# Up to this rank, each task prunes a bucket's ranking before the shuffle. Deeper rankings are range-partitioned.
_SHALLOW_RANK_LIMIT = 64


def _compute_volume_bounds(trades: DataFrame) -> DataFrame:
    """Compute the shared ``core`` volume and the lower and upper volume bounds per symbol and request bucket."""
    volume = col("trade_volume")
    bucket_volumes = trades.groupBy(
        "symbol", interval_index("currenttimestamp", BUCKET_DURATION).alias("slot")
    ).agg(
        sum_or_zero(volume, volume > 0).alias("gain"),
        sum_or_zero(volume, volume < 0).alias("loss"),
    )
    is_full_bucket = col("ahead").between(1, _BUCKETS_PER_HOUR - 1)
    core_volume = F.sum(when(is_full_bucket, col("gain") + col("loss")))
    tolerance = _BOUND_TOLERANCE * F.sum(col("gain") - col("loss"))
    return (
        explode_sliding_windows(bucket_volumes, "symbol", 0, _BUCKETS_PER_HOUR)
        .groupBy("symbol", (col("slot") + col("ahead")).alias("cell"))
        .agg(
            core_volume.alias("core"),
            (core_volume + sum_or_zero("loss", ~is_full_bucket) - tolerance).alias(
                "least"
            ),
            (
                zeroifnull(core_volume)
                + sum_or_zero("gain", ~is_full_bucket)
                + tolerance
            ).alias("most"),
        )
    )


def _find_candidate_symbols(
    request_times: DataFrame, bounds: DataFrame, max_depth: int
) -> DataFrame:
    """Return the symbols that could rank within each requested depth in each bucket."""
    requested_depths = request_times.select("cell", "depth").distinct()
    rank = row_number().over(Window.partitionBy("cell").orderBy(desc("least")))
    ranked = bounds.select("cell", rank.alias("depth"), col("least").alias("floor"))
    thresholds = ranked.filter(col("depth") <= min(max_depth, _SHALLOW_RANK_LIMIT))
    if max_depth > _SHALLOW_RANK_LIMIT:
        deep_buckets = materialize(
            requested_depths.filter(col("depth") > _SHALLOW_RANK_LIMIT).select("cell")
        )
        deep_bounds = lookup_join(
            bounds.filter("least IS NOT NULL"),
            deep_buckets,
            ["cell"],
            "symbol",
            "left_semi",
        )
        deep_ranked = with_row_number(
            deep_bounds, [-col("least"), "symbol"], ["cell"]
        ).filter(col("place") > _SHALLOW_RANK_LIMIT)
        thresholds = thresholds.union(deep_ranked.select("cell", "place", "least"))
    return (
        lookup_join(
            bounds,
            materialize(requested_depths.join(thresholds, ["cell", "depth"], "left")),
            ["cell"],
            "symbol",
        )
        .filter(col("floor").isNull() | (col("most") >= col("floor")))
        .select("cell", "depth", "symbol", "core")
    )


def _window_edges(entry_time: Column, exit_time: Column) -> Column:
    """Generate one row for each edge of a trailing-hour window, with a ``time`` and a ``distance`` sort key.

    Within a bucket, trades already in the window have an entry time at or before the request time, and trades
    still in the window have an exit time at or after it.
    """
    epoch = timestamp_ntz_literal(EPOCH)
    return inline(
        array(
            struct(
                lit("entered").alias("edge"),
                entry_time.alias("time"),
                (entry_time - epoch).alias("distance"),
            ),
            struct(
                lit("staying").alias("edge"),
                exit_time.alias("time"),
                (epoch - exit_time).alias("distance"),
            ),
        )
    )


def _compute_exact_volumes(
    request_times: DataFrame, candidates: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute each candidate's volume at each request time in its bucket, omitting windows where it has no trades.

    Volumes are only added, never subtracted back out, so small values are not lost to floating-point cancellation.
    """
    traded_at = col("currenttimestamp")
    events = trades.select(
        "trade_id",
        "symbol",
        "trade_volume",
        _window_edges(traded_at, traded_at + lit(HOUR)),
    )
    events = events.withColumn("cell", interval_index("time", BUCKET_DURATION))
    events = lookup_join(
        events,
        candidates.select("symbol", "cell"),
        ["symbol", "cell"],
        "trade_id",
        "left_semi",
    )
    event_volumes = events.groupBy("symbol", "cell", "edge", "distance").agg(
        F.sum("trade_volume").alias("volume")
    )
    probes = request_times.join(candidates, ["cell", "depth"])
    probes = probes.select(
        "symbol", "cell", "depth", "core", _window_edges(col("time"), col("time"))
    )
    timeline = probes.unionByName(event_volumes, allowMissingColumns=True)
    timeline = materialize(
        timeline.withColumn("distance", col("distance").cast("decimal(18,6)"))
    )
    # Event rows have a null depth, so they sort before probes with the same timestamp.
    running_totals = Ordering(
        timeline, ["distance", "depth"], by=["symbol", "cell", "edge"]
    ).running(
        passed=running_sum("volume"), instants=running_count_if(isnotnull("volume"))
    )
    has_trades = (F.max("instants") > 0) | F.max("core").isNotNull()
    return (
        running_totals.filter(isnotnull("depth"))
        .groupBy("time", "depth", "symbol")
        .agg(
            when(has_trades, F.sum("passed") + zeroifnull(F.max("core"))).alias(
                "total_volume"
            )
        )
        .filter(isnotnull("total_volume"))
    )


def rank_trailing_volumes(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each request's ``top_n`` symbols by volume over the hour up to and including ``requested_at``."""
    depth = least(F.pow(2, ceil(log2("top_n"))), lit(2**31 - 1)).cast("int")
    requests = requests.select(
        "request_id", "top_n", col("requested_at").alias("time"), depth.alias("depth")
    )
    earliest, latest, max_depth = requests.agg(
        F.min("time"), F.max("time"), F.max("depth")
    ).first()
    time_range = (
        Span(earliest, latest + MICROSECOND).reaching_back(HOUR)
        if max_depth
        else Span(EPOCH, EPOCH)
    )
    trades = trades.filter(time_range.holds("currenttimestamp"))

    request_times = requests.select(
        "time", "depth", interval_index("time", BUCKET_DURATION).alias("cell")
    )
    candidates = materialize(
        _find_candidate_symbols(
            request_times, materialize(_compute_volume_bounds(trades)), max_depth or 1
        )
    )
    rank = row_number().over(
        Window.partitionBy("time", "depth").orderBy(desc("total_volume"), "symbol")
    )
    ranked = _compute_exact_volumes(
        request_times.distinct(), candidates, trades
    ).withColumn("place", rank)
    return (
        salted_join(
            requests,
            ranked.filter(col("place") <= col("depth")),
            ["time", "depth"],
            "request_id",
            "inner",
        )
        .filter(col("place") <= col("top_n"))
        .select("request_id", "place", "symbol", "total_volume")
    )
