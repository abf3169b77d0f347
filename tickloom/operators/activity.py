"""Recent trading activity metrics, computed from the raw trade log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    Span,
    floor_datetime,
    last_complete_intervals,
    to_local_time,
    timestamp_ntz_literal,
    local_to_stored_datetime,
    to_utc,
    trailing,
)
from tickloom.plans.ordered import take_top_n, with_row_number
from tickloom.plans.scratch import materialize

# Default symbols to list when there are no recent trades.
FALLBACK_SYMBOLS = (
    "XBTUSD",
    "ETHUSD",
    "ADAUSD",
    "SOLUSD",
    "DOGEUSD",
    "XRPUSD",
    "LINKUSD",
)


def count_recent_trades(
    trades: DataFrame, symbols: Sequence[str], as_of: datetime, minutes: int = 5
) -> DataFrame:
    """Count trades per requested symbol in the last complete ``minutes``. Unknown or inactive symbols get 0."""
    recent_trades = trades.filter(
        last_complete_intervals(minutes, MINUTE, as_of).holds("currenttimestamp")
    )
    matched = recent_trades.filter(col("symbol").isin(list(symbols))).select(
        "symbol", lit(1).alias("trades")
    )
    symbol_array = lit(list(symbols)).cast("array<string>")
    zero_counts = trades.sparkSession.range(1, numPartitions=1).select(
        explode(symbol_array), lit(0)
    )
    return (
        matched.union(zero_counts)
        .groupBy("symbol")
        .agg(F.sum("trades").alias("number_of_trades"))
    )


def trailing_hour_volumes(
    trades: DataFrame, as_of: datetime, until: datetime | None = None
) -> DataFrame:
    """Sum volume per symbol from one hour before ``as_of`` through ``until`` (inclusive; unbounded if None)."""
    recent_trades = trades.filter(
        trailing(HOUR, as_of, until).holds("currenttimestamp")
    )
    return recent_trades.groupBy("symbol").agg(
        F.sum("trade_volume").alias("total_volume")
    )


def top_volumes(
    trades: DataFrame, as_of: datetime, top_n: int = 3, until: datetime | None = None
) -> DataFrame:
    """Return the ``top_n`` symbols by volume in the trailing hour."""
    return take_top_n(
        trailing_hour_volumes(trades, as_of, until),
        [-col("total_volume"), "symbol"],
        top_n,
    )


def local_windows(
    as_of: datetime, zone: str, until: datetime | None
) -> tuple[Span, Span]:
    """Return the last six complete hours and the trailing hour for a local ``as_of``, in stored time.

    Both windows measure elapsed time.
    """
    hour_start = local_to_stored_datetime(
        floor_datetime(as_of, HOUR).replace(fold=as_of.fold), zone
    )
    return Span(hour_start - 6 * HOUR, hour_start), trailing(
        HOUR,
        local_to_stored_datetime(as_of, zone),
        until and local_to_stored_datetime(until, zone),
    )


def local_activity(
    trades: DataFrame, until_by_as_of: Mapping[datetime, datetime | None], zone: str
) -> DataFrame:
    """Compute six-hour totals and the trailing hour's rank and log volume for several as-of times in one pass.

    ``until_by_as_of`` maps each as-of time to the optional upper bound of its trailing hour. All input and output
    times are local to ``zone``. ``volume_1h``, ``place`` and ``log_volume`` are null for symbols with no trades in
    the trailing hour.
    """
    windows = {
        as_of: local_windows(as_of, zone, until)
        for as_of, until in until_by_as_of.items()
    }
    window_flags = (
        struct(
            timestamp_ntz_literal(as_of),
            *(span.holds("currenttimestamp") for span in spans)
        )
        for as_of, spans in windows.items()
    )
    recent_trades = trades.filter(
        Span(min(six_hours.start for six_hours, _ in windows.values())).holds(
            "currenttimestamp"
        )
    )
    flagged = recent_trades.select(
        "*", inline(array(*window_flags)).alias("as_of", "in_six_hours", "in_hour")
    )
    totals = flagged.filter("in_six_hours OR in_hour").groupBy("as_of", "symbol")
    totals = totals.agg(
        to_local_time(to_utc(F.max("currenttimestamp")), zone).alias("last_trade"),
        count_if("in_six_hours").alias("transactions_6h"),
        sum_or_zero("trade_volume", col("in_six_hours")).alias("volume_6h"),
        F.sum(when(col("in_hour"), col("trade_volume"))).alias("volume_1h"),
    )
    ranked = with_row_number(
        materialize(totals),
        [isnull("volume_1h"), -col("volume_1h"), "symbol"],
        ["as_of"],
    )
    rank = when(isnotnull("volume_1h"), col("place"))
    return ranked.withColumns({"place": rank, "log_volume": log1p("volume_1h")})


def active_symbols(
    trades: DataFrame,
    as_of: datetime,
    limit: int = 50,
    fallback: Sequence[str] = FALLBACK_SYMBOLS,
) -> DataFrame:
    """Return the selectable symbols: the top symbols by trailing-hour volume, or ``fallback`` if none traded."""
    ranked_symbols = sort_array(collect_list(struct("place", "symbol")))["symbol"]
    top_symbols = top_volumes(trades, as_of, limit).agg(ranked_symbols.alias("leaders"))
    is_empty = size("leaders") == 0
    symbols = when(is_empty, lit(list(fallback)).cast("array<string>")).otherwise(
        col("leaders")
    )
    return top_symbols.select(
        is_empty.alias("is_fallback"), posexplode(symbols).alias("index", "symbol")
    ).select(
        timestamp_ntz_literal(as_of).alias("as_of"),
        (col("index") + 1).alias("place"),
        "symbol",
        (col("index") == 0).alias("is_default"),
        "is_fallback",
    )


def trades_for_symbol(trades: DataFrame, symbol: str, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` trades for a symbol."""
    return take_top_n(
        trades.filter(col("symbol") == symbol), ["currenttimestamp", "trade_id"], limit
    )
