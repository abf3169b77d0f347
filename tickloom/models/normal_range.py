"""Estimate each symbol's normal range of trade volume by iterative outlier removal (sigma clipping).

A symbol's remaining volumes always form an interval, so an iteration needs only its summary statistics, not a list of
values. Each iteration runs two aggregations over the trades of unconverged symbols, however many trades a symbol has.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, when

from tickloom.plans.joins import lookup_join
from tickloom.plans.ordered import row_tiebreaker
from tickloom.plans.scratch import materialize

# Values on the threshold are kept. This relative tolerance makes that independent of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-12


def normal_volume_range(
    trades: DataFrame, n_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Per symbol, drop volumes over ``n_stddevs`` from the mean of those remaining, up to ``max_iterations`` times."""
    if n_stddevs < 1 or max_iterations < 1:
        raise ValueError(
            f"expected at least one deviation and one pass, got {n_stddevs} and {max_iterations}"
        )
    volume = col("trade_volume")
    volumes = trades.select("symbol", volume, row_tiebreaker(trades).alias("identity"))
    agg_funcs = {"count": count, "least": F.min, "mean": avg, "most": F.max}
    stats = [agg_func(volume).alias(name) for name, agg_func in agg_funcs.items()]
    residual = volume - col("mean")
    # The mean residual is the rounding error in the first-pass mean, which grows with the number of trades.
    moments = avg(residual).alias("drift"), (
        F.sum(residual**2) - F.sum(residual) * avg(residual)
    ).alias("squares")
    limit = n_stddevs**2 * (1 + _ROUNDING_TOLERANCE) * col("squares")
    is_inlier = (col("least") == col("most")) | (
        (residual - col("drift")) ** 2 * (col("count") - 1) <= limit
    )

    def filter_in_range(ranges: DataFrame) -> DataFrame:
        return lookup_join(volumes, ranges, ["symbol"], "identity").filter(
            volume.between(col("least"), col("most"))
        )

    unconverged = materialize(
        trades.groupBy("symbol").agg(count("*").alias("trades"), *stats)
    )
    converged = []
    for iteration in range(1, max_iterations + 1):
        moments_df = materialize(
            filter_in_range(unconverged).groupBy(*unconverged.columns).agg(*moments)
        )
        rounds = (
            when(count("*") < F.max("count"), iteration)
            .otherwise(iteration - 1)
            .alias("rounds")
        )
        ranges = materialize(
            filter_in_range(moments_df)
            .filter(is_inlier)
            .groupBy("symbol", "trades")
            .agg(rounds, *stats)
        )
        converged.append(ranges.filter(col("rounds") < iteration))
        unconverged = ranges.filter(col("rounds") == iteration)
        if unconverged.isEmpty():
            break
    return reduce(DataFrame.union, converged, unconverged).select(
        "symbol",
        "rounds",
        col("count").alias("kept_trades"),
        (col("trades") - col("count")).alias("removed_trades"),
        col("least").alias("normal_min"),
        greatest("least", least("mean", "most")).alias("normal_mean"),
        col("most").alias("normal_max"),
    )
