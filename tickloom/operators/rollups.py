"""Hourly rollups of trade count and volume per symbol, and the queries built on them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    convert_timezone,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.text import format_iso_timestamp
from tickloom.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    Span,
    floor_datetime,
    floor_timestamp,
    last_complete_intervals,
    to_local_time,
    seconds_between,
    to_utc,
)
from tickloom.plans.sliding import explode_sliding_windows

METRIC_COLUMNS = ("transaction_count", "total_trade_volume")


def trade_aggregates() -> list[Column]:
    """Return the count and total volume aggregates for a group of trades."""
    return [
        count("*").alias("transaction_count"),
        F.sum("trade_volume").alias("total_trade_volume"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that sum the metrics of partial rollups."""
    return [F.sum(name).alias(name) for name in METRIC_COLUMNS]


def hourly_rollup(trades: DataFrame) -> DataFrame:
    """Aggregate trades per symbol and hour. Hours without trades are omitted."""
    return trades.groupBy(
        "symbol", floor_timestamp("currenttimestamp", HOUR).alias("hour_start")
    ).agg(*trade_aggregates())


def last_hour_rollup(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the rollup of the last complete hour before ``as_of``."""
    return hourly_rollup(
        trades.filter(last_complete_intervals(1, HOUR, as_of).holds("currenttimestamp"))
    )


def add_rollups(rollups: DataFrame) -> DataFrame:
    """Sum partial rollups into one row per symbol and hour."""
    return rollups.groupBy("symbol", "hour_start").agg(*rollup_aggregates())


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate an append-only history of rollup runs, keeping the highest ``id`` per symbol and hour."""
    return runs.groupBy("symbol", "hour_start").agg(
        *(max_by(name, "id").alias(name) for name in METRIC_COLUMNS)
    )


def filter_recent_hours(rollups: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Keep the rollups of the last ``hours`` complete hours. Missing hours are not filled in."""
    return rollups.filter(
        last_complete_intervals(hours, HOUR, as_of).holds("hour_start")
    )


def recent_totals(rollups: DataFrame, as_of: datetime, hours: int = 6) -> DataFrame:
    """Sum each symbol's trade count and volume over the last ``hours`` complete hours."""
    return (
        filter_recent_hours(rollups, as_of, hours)
        .groupBy("symbol")
        .agg(
            F.sum("transaction_count").alias("total_transaction_count"),
            F.sum("total_trade_volume").alias("total_trade_volume"),
        )
    )


def hourly_series(rollups: DataFrame, as_of: datetime, hours: int = 12) -> DataFrame:
    """Collect the last ``hours`` complete hours into one ``series`` array per symbol, oldest first, skipping gaps."""
    entry = struct(
        format_iso_timestamp("hour_start").alias("hour_start"), *METRIC_COLUMNS
    )
    series = sort_array(collect_list(entry))
    return (
        filter_recent_hours(rollups, as_of, hours)
        .groupBy("symbol")
        .agg(series.alias("series"))
    )


def flatten_series(series: DataFrame) -> DataFrame:
    """Explode the output of :func:`hourly_series` back into rollup rows."""
    entries = series.select("symbol", inline("series"))
    return entries.withColumn("hour_start", col("hour_start").cast("timestamp_ntz"))


def rolling_totals(rollups: DataFrame, hours: int = 6) -> DataFrame:
    """Compute :func:`recent_totals` as of every hour boundary whose window is non-empty."""
    if hours < 1:
        raise ValueError(f"a rolling window needs at least one hour, got {hours}")
    return (
        explode_sliding_windows(rollups, "symbol", 1, hours)
        .groupBy(
            "symbol", (col("hour_start") + lit(HOUR) * col("ahead")).alias("as_of_hour")
        )
        .agg(
            count("*").cast("int").alias("hours_present"),
            F.sum("transaction_count").alias("total_transaction_count"),
            F.sum("total_trade_volume").alias("total_trade_volume"),
        )
    )


def first_hour(trades: DataFrame) -> Column:
    """Return the earliest trade time truncated to the hour, as a scalar subquery."""
    return trades.agg(floor_timestamp(F.min("currenttimestamp"), HOUR)).scalar()


def reconcile_rollups(
    trades: DataFrame, runs: DataFrame, as_of: datetime, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile a history of rollup runs against the trade log, over the complete hours that the log covers.

    ``status`` is ``missing`` for an hour that was never stored, ``orphan`` for a stored hour without trades, and
    otherwise ``count_differs``, ``volume_differs`` or ``ok`` based on the latest run.
    """
    complete_hours = Span(None, floor_datetime(as_of, HOUR))
    expected = hourly_rollup(trades.filter(complete_hours.holds("currenttimestamp")))
    stored = (
        runs.filter(
            complete_hours.holds("hour_start")
            & (col("hour_start") >= first_hour(trades))
        )
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("stored_rows"),
            max_by("transaction_count", "id").alias("stored_count"),
            max_by("total_trade_volume", "id").alias("stored_volume"),
        )
    )
    status = (
        when(col("stored_count").isNull(), "missing")
        .when(col("transaction_count").isNull(), "orphan")
        .when(col("transaction_count") != col("stored_count"), "count_differs")
        .when(
            F.abs(col("total_trade_volume") - col("stored_volume")) <= tolerance, "ok"
        )
        .otherwise("volume_differs")
    )
    return expected.join(stored, ["symbol", "hour_start"], "full").select(
        "symbol",
        "hour_start",
        zeroifnull("transaction_count").alias("log_count"),
        zeroifnull("total_trade_volume").alias("log_volume"),
        zeroifnull("stored_rows").alias("stored_rows"),
        "stored_count",
        "stored_volume",
        status.alias("status"),
    )


def local_day_rollup(trades: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate trades by calendar day in ``zone``. Stored timestamps are an hour off during daylight saving time.

    ``moved_count`` counts the trades whose stored date differs from the local date. ``day_hours`` is the day's length.
    """
    localized = trades.withColumn(
        "local_date", to_local_time(to_utc("currenttimestamp"), zone).cast("date")
    )
    date_differs = col("currenttimestamp").cast("date") != col("local_date")
    daily = localized.groupBy("symbol", "local_date").agg(
        *trade_aggregates(), count_if(date_differs).alias("moved_count")
    )
    midnight = col("local_date").cast("timestamp_ntz")
    start, end = (
        convert_timezone(lit(zone), lit("UTC"), time)
        for time in (midnight, midnight + lit(DAY))
    )
    day_hours = F.round(seconds_between(start, end) / 3600).cast("int")
    return daily.select(
        "symbol",
        "local_date",
        day_hours.alias("day_hours"),
        *METRIC_COLUMNS,
        "moved_count",
    )


def daily_control_totals(trades: DataFrame) -> DataFrame:
    """Compute control totals per stored date and symbol, for reconciling two copies of a trade log."""
    return trades.groupBy(
        col("currenttimestamp").cast("date").alias("trade_date"), "symbol"
    ).agg(
        *trade_aggregates(),
        F.min("currenttimestamp").alias("first_time"),
        F.max("currenttimestamp").alias("last_time"),
    )
