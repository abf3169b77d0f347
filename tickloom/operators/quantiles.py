"""Trade volume quantiles, box plot statistics and outlier detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
)

from tickloom.plans.joins import lookup_join
from tickloom.plans.ordered import Ordering, row_tiebreaker
from tickloom.plans.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# A volume is an outlier if it lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def exact_quantiles(
    rows: DataFrame,
    value: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values, one column per entry of ``levels``.

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This uses a distributed sort
    instead and looks up the two ranks that bound each level. ``size`` is the approximate row count, if known.
    """

    def fractional_index(level: float, n: Column) -> Column:
        return (n - 1) * level

    def bounding_ranks(n: Column) -> Column:
        return array(
            *(
                fn(fractional_index(level, n)) + 1
                for level in levels.values()
                for fn in (floor, ceil)
            )
        )

    def interpolate(level: float) -> Column:
        index = fractional_index(level, col("n"))
        low, high = (
            F.max(when(col("place") == fn(index) + 1, col(value)))
            for fn in (floor, ceil)
        )
        return low + (high - low) * F.max(index - floor(index))

    ordering = Ordering(
        rows.filter(col(value).isNotNull()),
        [value],
        by,
        spread=[row_tiebreaker(rows)],
        size=size,
    )
    return (
        ordering.at_places(bounding_ranks)
        .groupBy(*by)
        .agg(*(interpolate(p).alias(name) for name, p in levels.items()))
    )


def volume_fences(trades: DataFrame, volume: str = "trade_volume") -> DataFrame:
    """Compute each symbol's exact volume quartiles and Tukey fences (outlier bounds)."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    quartiles = exact_quantiles(trades, volume, QUARTILES, by=["symbol"])
    return quartiles.withColumns(
        {"fence_lo": col("q1") - margin, "fence_hi": col("q3") + margin}
    )


def with_fences(trades: DataFrame, volume: str = "trade_volume") -> DataFrame:
    """Join each trade to its symbol's :func:`volume_fences`."""
    return lookup_join(
        trades,
        materialize(volume_fences(trades, volume)),
        ["symbol"],
        row_tiebreaker(trades),
    )


def volume_box_stats(trades: DataFrame) -> DataFrame:
    """Compute box plot statistics per symbol.

    Each whisker ends at the most extreme volume within its fence, but never inside the box.
    """
    volume = col("trade_volume")
    return (
        with_fences(trades)
        .groupBy("symbol", *QUARTILES)
        .agg(
            least("q1", F.min(when(volume >= col("fence_lo"), volume))).alias(
                "whisker_lo"
            ),
            greatest("q3", F.max(when(volume <= col("fence_hi"), volume))).alias(
                "whisker_hi"
            ),
        )
    )


def volume_outliers(trades: DataFrame) -> DataFrame:
    """Return the trades whose volume is strictly outside their symbol's fences."""
    within_fences = col("trade_volume").between(col("fence_lo"), col("fence_hi"))
    return (
        with_fences(trades)
        .filter(~within_fences)
        .select(*trades.columns, "fence_lo", "fence_hi")
    )


def approx_volume_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's quartiles and 99th percentile in one pass that shuffles only sketches."""
    levels = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    summary = trades.groupBy("symbol").agg(
        count("*").alias("n"),
        F.min("trade_volume").alias("min_volume"),
        percentile_approx("trade_volume", list(levels.values()), SKETCH_ACCURACY).alias(
            "estimates"
        ),
        F.max("trade_volume").alias("max_volume"),
    )
    estimates = (
        col("estimates")[index].alias(name) for index, name in enumerate(levels)
    )
    return summary.select("symbol", "n", "min_volume", *estimates, "max_volume")
