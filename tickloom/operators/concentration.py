"""Trade volume concentration metrics: Lorenz curves, Pareto curves and the Gini index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    log2,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.columns import integer_divide, sum_or_zero
from tickloom.plans.ordered import (
    Ordering,
    PartialSum,
    running_count_if,
    row_count,
    row_tiebreaker,
    running_sum,
)

PARETO_SHARE = 0.8

# Volumes within a bin of the approximate Lorenz curve differ by less than 2.2%, which bounds its error by 0.0055.
BINS_PER_DOUBLING = 32


def _with_cumulative_shares(
    trades: DataFrame, group_cols: list[str], largest_first: bool
) -> DataFrame:
    """Add each trade's volume rank (``place``), group size (``n``) and cumulative volume ``share``."""
    volume = col("trade_volume")
    ordering = Ordering(
        trades,
        [-volume if largest_first else volume],
        group_cols,
        spread=[row_tiebreaker(trades)],
    )
    running_totals = ordering.running(
        place=row_count(),
        n=row_count().overall(),
        reached=running_sum(volume),
        whole=running_sum(volume).overall(),
    )
    # Floating-point sums of the same values can differ, so use the total on the last row to end at exactly 1.
    cumulative_volume = when(col("place") == col("n"), col("whole")).otherwise(
        col("reached")
    )
    return running_totals.withColumn("share", try_divide(cumulative_volume, "whole"))


def lorenz_curve(trades: DataFrame) -> DataFrame:
    """Compute each symbol's Lorenz curve, with one point per trade in ascending volume order."""
    return _with_cumulative_shares(trades, ["symbol"], largest_first=False).select(
        "symbol",
        col("place").alias("point_index"),
        (col("place") / col("n")).alias("trade_share"),
        col("share").alias("volume_share"),
    )


def pareto_curve(trades: DataFrame) -> DataFrame:
    """Compute the cumulative share of market volume at each trade, largest first and indexed from 0."""
    return _with_cumulative_shares(trades, [], largest_first=True).select(
        (col("place") - 1).alias("idx"),
        "trade_volume",
        col("share").alias("cumulative_share"),
    )


def pareto_cutoff(trades: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Return one row describing where the :func:`pareto_curve` first exceeds ``share``.

    Only trades near the cutoff are sorted. ``pareto_percent`` uses the zero-based index, so it counts one trade
    fewer than ``trades_needed``.
    """

    def may_contain_cutoff(
        place: PartialSum, reached: PartialSum, whole: PartialSum, losses: PartialSum
    ) -> Column:
        # The curve is monotonic unless there are negative volumes. The tolerance covers rounding error in the sums.
        share_gap = share - try_divide(reached.outside, whole.outside)
        return (losses.outside > 0) | share_gap.between(
            -1e-6, try_divide(reached.own, whole.outside) + 1e-6
        )

    volume = col("trade_volume")
    candidates = Ordering(trades, [-volume], spread=[row_tiebreaker(trades)]).search(
        may_contain_cutoff,
        place=row_count(),
        reached=running_sum(volume),
        whole=running_sum(volume).overall(),
        losses=running_count_if(volume < 0).overall(),
    )
    cutoff = candidates.filter(try_divide("reached", "whole") > share).agg(
        F.min("place").alias("trades_needed")
    )
    index = col("trades_needed") - 1
    return cutoff.withColumn("trades", trades.agg(count("*")).scalar()).select(
        "trades",
        index.alias("pareto_idx"),
        (try_divide(index, "trades") * 100).alias("pareto_percent"),
        "trades_needed",
    )


def volume_concentration(trades: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Compute each symbol's Gini index, trades needed to exceed ``share`` of volume, and top 1% volume share.

    Negative volumes are excluded because these metrics are undefined for them.
    """
    volume = col("trade_volume")
    rank = col("place")
    n = col("n")
    gini = try_divide(F.sum((n + 1 - 2 * rank) * volume), count("*") * F.sum(volume))
    top_percent_volume = sum_or_zero(volume, rank <= integer_divide(n + 99, 100))
    return (
        _with_cumulative_shares(
            trades.filter(volume >= 0), ["symbol"], largest_first=True
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            F.sum(volume).alias("total_volume"),
            F.round(gini, 9).alias("gini"),
            F.min(when(col("share") - share > 1e-9, rank)).alias("trades_needed"),
            try_divide(top_percent_volume, F.sum(volume)).alias("top_percent_share"),
        )
    )


def approx_lorenz_curve(trades: DataFrame) -> DataFrame:
    """Approximate each symbol's Lorenz curve at every integer percentile without sorting the trades.

    Volumes are counted and summed in narrow logarithmic bins, whose number is bounded by the range of a double.
    The curve is exact at bin boundaries and linearly interpolated within each bin.
    """
    bin_index = floor(log2("trade_volume") * BINS_PER_DOUBLING)
    bin_totals = (
        trades.filter(col("trade_volume") >= 0)
        .groupBy("symbol", bin_index.alias("band"))
        .agg(count("*").alias("count"), F.sum("trade_volume").alias("volume"))
    )
    bin_window = Window.partitionBy("symbol").orderBy(asc_nulls_first("band"))
    preceding_window = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = bin_totals.withColumns(
        {
            "count_below": zeroifnull(F.sum("count").over(preceding_window)),
            "volume_below": zeroifnull(F.sum("volume").over(preceding_window)),
            "trades": F.sum("count").over(full_window),
            "whole": F.sum("volume").over(full_window),
        }
    )
    first_percent = integer_divide(100 * col("count_below"), col("trades")) + 1
    last_percent = integer_divide(
        100 * (col("count_below") + col("count")), col("trades")
    )
    bin_fraction = (col("percent") * col("trades") - 100 * col("count_below")) / (
        100 * col("count")
    )
    return (
        running_totals.filter((col("whole") > 0) & (first_percent <= last_percent))
        .withColumn("percent", explode(sequence(first_percent, last_percent)))
        .select(
            "symbol",
            col("percent").cast("int").alias("trade_percent"),
            "trades",
            ((col("volume_below") + bin_fraction * col("volume")) / col("whole")).alias(
                "volume_share"
            ),
        )
    )
