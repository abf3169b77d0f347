"""Histograms and density estimates for a numeric column. Each takes two passes and shuffles only partial sums."""

import json
from math import log, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from tickloom.plans.slices import bisect
from tickloom.sources.schemas import create_empty_df

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-30

_DOUBLE_PRECISION = 1e-17


def _sum_per_index(amounts: DataFrame, num_indices: int) -> DataFrame:
    """Sum ``amount`` by ``index``, zero-filling missing indices below ``num_indices``."""
    zeros = amounts.sparkSession.range(num_indices, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    return amounts.union(zeros).groupBy("index").agg(F.sum("amount").alias("amount"))


def histogram(
    rows: DataFrame, value: str, bins: int = 50, count_name: str = "count"
) -> DataFrame:
    """Count non-null values in equal-width bins from the minimum to the maximum, which the last bin includes.

    Empty bins have a count of 0. A single distinct value is centred in a range of width 1. Returns no rows if
    there are no values.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    values = rows.filter(col(value).isNotNull())
    n, low, high = values.agg(
        count("*"), zeroifnull(F.min(value)), zeroifnull(F.max(value))
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = from_json(
        lit(json.dumps([*(low + index * width for index in range(bins)), high])),
        "array<double>",
    )
    # Compare against the edges directly, since floating-point division can put boundary values in the wrong bin.
    indexed = bisect(
        values.select(value), "_bin", F.slice(edges, 2, bins - 1), bins - 1, col(value)
    )
    binned = indexed.select(col("_bin").alias("index"), lit(1).alias("amount"))
    return _sum_per_index(binned, bins if n else 0).select(
        col("index").alias("bin"),
        get(edges, "index").alias("lo"),
        get(edges, col("index") + 1).alias("hi"),
        col("amount").alias(count_name),
    )


def density(
    rows: DataFrame, value: str, points: int = 200, bins: int = 50
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from minimum to maximum.

    ``scaled`` is the density scaled to overlay a histogram with ``bins`` bins. Returns no rows if there are fewer
    than two distinct values. Each kernel is truncated to nearby grid points; the total truncation error is below
    the floating-point precision of the smallest reported density.
    """
    if points < 2:
        raise ValueError(f"a density curve needs at least two points, got {points}")
    values = rows.filter(col(value).isNotNull())
    n, low, high, stddev = values.agg(
        count("*"), F.min(value), F.max(value), stddev_samp(value)
    ).first()
    if low == high or not stddev:
        return create_empty_df(
            rows.sparkSession, "grid_index int, x double, density double, scaled double"
        )
    bandwidth = stddev * n**-0.2
    kernel_peak = 1 / (bandwidth * sqrt(2 * pi))
    kernel_radius = bandwidth * sqrt(
        2 * max(log(kernel_peak) - log(MIN_DENSITY * _DOUBLE_PRECISION), 1)
    )
    spacing = (high - low) / (points - 1)

    def to_grid_point(index: Column) -> Column:
        return low + index * (high - low) / (points - 1)

    first_index = greatest(
        floor((col(value) - low - kernel_radius) / spacing), lit(0)
    ).cast("int")
    last_index = least(
        floor((col(value) - low + kernel_radius) / spacing), lit(points - 1)
    ).cast("int")
    distance = (to_grid_point(col("index")) - col(value)) / bandwidth
    kernels = values.withColumn(
        "index", explode(sequence(first_index, last_index))
    ).select("index", exp(-distance * distance / 2).alias("amount"))
    raw_density = col("amount") * kernel_peak / n
    curve = _sum_per_index(kernels, points).select(
        col("index").alias("grid_index"),
        to_grid_point(col("index")).alias("x"),
        when(raw_density < MIN_DENSITY, 0.0).otherwise(raw_density).alias("density"),
    )
    return curve.withColumn("scaled", col("density") * n * (high - low) / bins)
