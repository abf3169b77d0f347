"""Market-wide time series operations across all symbols, ordered by timestamp and then by trade id."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tickloom.functions.times import (
    MINUTE,
    seconds_between,
    interval_index,
    interval_start,
)
from tickloom.plans.ordered import Ordering, running_max, row_count, row_tiebreaker

_TIME_ORDER = ("currenttimestamp", "trade_id")


def _build_time_ordering(trades: DataFrame) -> Ordering:
    # Ids may be duplicated or null in an export, so break ties on the other columns to keep the order deterministic.
    return Ordering(
        trades,
        [*_TIME_ORDER, *(name for name in trades.columns if name not in _TIME_ORDER)],
    )


def trades_by_time(trades: DataFrame) -> DataFrame:
    """Number all trades in time order. Writing the result as is preserves that order in the output files."""
    return _build_time_ordering(trades).running(place=row_count())


def with_interarrival(trades: DataFrame) -> DataFrame:
    """Add ``time_diff``, the seconds since the previous trade in any symbol; null for the first trade."""
    lagged = _build_time_ordering(trades).running(
        previous=running_max("currenttimestamp").before()
    )
    return lagged.select(
        *trades.columns,
        seconds_between("previous", "currenttimestamp").alias("time_diff"),
    )


def interarrival_gaps(trades: DataFrame, *columns: str) -> DataFrame:
    """Return only ``time_diff`` and ``columns``. The order of simultaneous trades is irrelevant, so ids are not read."""
    ordering = Ordering(trades, ["currenttimestamp"], spread=[row_tiebreaker(trades)])
    lagged = ordering.running(previous=running_max("currenttimestamp").before())
    return lagged.select(
        *columns, seconds_between("previous", "currenttimestamp").alias("time_diff")
    )


def with_rolling_mean(trades: DataFrame, length: int = 50) -> DataFrame:
    """Add ``rolling_mean``, the mean volume of the last ``length`` trades; null until the window is full."""
    if length < 1:
        raise ValueError(f"a rolling mean needs at least one trade, got {length}")
    windowed = _build_time_ordering(trades).trailing(
        length, _trades=count("*"), _volume=F.sum("trade_volume")
    )
    mean = when(col("_trades") == length, col("_volume") / length)
    return windowed.select(*trades.columns, mean.alias("rolling_mean"))


def resample_volume(
    trades: DataFrame, step: timedelta = MINUTE, start_name: str = "minute_start"
) -> DataFrame:
    """Sum market volume per ``step`` from the first trade to the last, filling empty intervals with 0."""
    bounds = trades.agg(
        *(
            interval_index(aggregate("currenttimestamp"), step)
            for aggregate in (F.min, F.max)
        )
    )
    first, last = bounds.first()
    intervals = (
        trades.sparkSession.range(0)
        if first is None
        else trades.sparkSession.range(first, last + 1)
    )
    bucketed = trades.select(
        interval_index("currenttimestamp", step).alias("id"), "trade_volume"
    )
    return (
        bucketed.union(intervals.select("id", lit(0.0)))
        .groupBy("id")
        .agg(F.sum("trade_volume").alias("volume"))
        .select(interval_start("id", step).alias(start_name), "volume")
    )
