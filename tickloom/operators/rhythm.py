"""Trading activity patterns per symbol: intraday profiles, volume spikes and trade bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.functions.times import HOUR, SECOND, interval_index, interval_start
from tickloom.operators.rollups import first_hour

HOURS_PER_DAY = 24


def hourly_volumes(trades: DataFrame) -> DataFrame:
    """Sum ``volume`` per symbol and ``hour``, a consecutive hour index. Hours without trades are omitted."""
    hour = interval_index("currenttimestamp", HOUR)
    return trades.groupBy("symbol", hour.alias("hour")).agg(
        F.sum("trade_volume").alias("volume")
    )


def intraday_profile(trades: DataFrame) -> DataFrame:
    """Aggregate trades by hour of day across all days and flag the peak hour. Returns 24 rows per symbol."""
    hourly_stats = trades.groupBy(
        "symbol", F.hour("currenttimestamp").alias("hour")
    ).agg(count("*").alias("count"), F.sum("trade_volume").alias("volume"))
    symbol_stats = hourly_stats.groupBy("symbol").agg(
        map_from_entries(collect_list(struct("hour", struct("count", "volume")))).alias(
            "by_hour"
        ),
        F.sum("count").alias("trades"),
        max_by("hour", struct("count", -col("hour"))).alias("peak"),
    )
    metrics = try_element_at("by_hour", "hour_of_day")
    return symbol_stats.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    ).select(
        "symbol",
        "hour_of_day",
        zeroifnull(metrics["count"]).alias("transaction_count"),
        zeroifnull(metrics["volume"]).alias("total_volume"),
        (zeroifnull(metrics["count"]) / col("trades")).alias("trade_share"),
        (col("hour_of_day") == col("peak")).alias("is_peak"),
    )


def volume_spikes(
    trades: DataFrame, baseline_hours: int = 24, threshold: float = 3.0
) -> DataFrame:
    """Return the hours whose volume z-score exceeds ``threshold``, relative to the symbol's preceding hours.

    Hours without trades count as 0 in the baseline. No rows are generated for them: the moments of the observed
    hours are combined with those of the implicit zeros.
    """
    if baseline_hours < 2:
        raise ValueError(f"a deviation needs at least two hours, got {baseline_hours}")
    baseline_window = (
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    aggregates = {
        "present": count,
        "sum": F.sum,
        "variance": var_pop,
        "least": F.min,
        "most": F.max,
    }
    hourly_stats = hourly_volumes(trades).withColumns(
        {
            name: aggregate("volume").over(baseline_window)
            for name, aggregate in aggregates.items()
        }
    )
    n_present = col("present")
    n_missing = baseline_hours - col("present")
    has_variance = (col("least") < col("most")) | ((n_missing > 0) & (col("most") != 0))
    sum_sq_dev = n_present * col("variance") + try_divide(
        col("sum") ** 2 * n_missing, n_present * baseline_hours
    )
    return (
        hourly_stats.filter(has_variance)
        .select(
            "symbol",
            interval_start("hour", HOUR).alias("hour_start"),
            "volume",
            (col("sum") / baseline_hours).alias("baseline_mean"),
            sqrt(sum_sq_dev / (baseline_hours - 1)).alias("baseline_std"),
        )
        .withColumn(
            "z_score", try_divide(col("volume") - col("baseline_mean"), "baseline_std")
        )
        .filter(col("z_score") > threshold)
        .filter(col("hour_start") >= first_hour(trades) + lit(baseline_hours * HOUR))
    )


def _merge_adjacent_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge runs that are less than a second apart within each symbol and ``group_key``."""
    window = Window.partitionBy("symbol", "group").orderBy("burst_start")
    is_new_run = col("burst_start") - lag("burst_end").over(window) >= lit(SECOND)
    return (
        runs.withColumn("group", group_key)
        .withColumn("breaks", is_new_run)
        .withColumn(
            "run",
            count_if("breaks").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("symbol", "group", "run")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_volume").alias("total_volume"),
        )
        .select("symbol", "burst_start", "burst_end", "trade_count", "total_volume")
    )


def trade_bursts(trades: DataFrame) -> DataFrame:
    """Sessionize each symbol's trades into bursts: maximal runs of two or more trades with gaps under a second.

    Runs are merged bottom-up so that no step's group size grows with a symbol's trade count. All trades in the same
    clock second belong to one run, an hour has at most 3,600 such seconds, and only the two runs at the boundaries of
    an hour can extend into another hour.
    """
    per_second_runs = trades.groupBy(
        "symbol", interval_index("currenttimestamp", SECOND)
    ).agg(
        F.min("currenttimestamp").alias("burst_start"),
        F.max("currenttimestamp").alias("burst_end"),
        count("*").alias("trade_count"),
        F.sum("trade_volume").alias("total_volume"),
    )
    hour = interval_index("burst_start", HOUR)
    padded_start_hour = interval_index(col("burst_start") - lit(SECOND), HOUR)
    at_hour_boundary = padded_start_hour != interval_index(
        col("burst_end") + lit(SECOND), HOUR
    )
    is_burst = col("trade_count") >= 2

    per_hour_runs = _merge_adjacent_runs(per_second_runs, hour).filter(
        is_burst | at_hour_boundary
    )
    return _merge_adjacent_runs(per_hour_runs, when(~at_hour_boundary, hour)).filter(
        is_burst
    )
