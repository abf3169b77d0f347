"""Exploratory analysis of trade sizes, timing and volume concentration."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.csv_load import load_csv_lines
from tickloom.jobs.exploration import explore_csv_lines
from tickloom.operators import concentration, profiles, quantiles, timeline
from tickloom.operators.distributions import density, histogram
from tickloom.operators.ticks import deduplicate_trades, filter_not_null
from tickloom.plans.scratch import materialize, new_output_path
from tickloom.sources.schemas import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "historical_trades")


def _materialize_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(timeline.interarrival_gaps(_trades(spark, data_dir)))


def csv_trades_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with mixed timestamp formats into a typed table sorted by time."""
    return load_csv_lines(
        read_table(spark, data_dir, "trade_csv_lines"),
        new_output_path(spark, "csv_load"),
    ).trades


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis on CSV exports, write the result tables and return a one-row summary."""
    return explore_csv_lines(
        read_table(spark, data_dir, "trade_csv_lines"),
        new_output_path(spark, "exploration"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-null count of each column in the captured trades."""
    return profiles.column_profile(read_table(spark, data_dir, "trade_ticks"))


def describe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for trade volumes and timestamps, including exact quartiles."""
    return profiles.describe_trades(_trades(spark, data_dir))


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by trade count."""
    return profiles.symbol_counts(_trades(spark, data_dir))


def symbol_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sum, minimum and maximum of volume per symbol over deduplicated trade ticks."""
    trades = deduplicate_trades(
        filter_not_null(
            read_table(spark, data_dir, "trade_ticks"), "trade_id", "symbol"
        )
    )
    return profiles.symbol_volume_stats(trades, "foreign_notional")


def volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by all-time volume, including each symbol's market share."""
    return profiles.volume_by_symbol(_trades(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct symbols, ordered by first trade."""
    return profiles.distinct_symbols(_trades(spark, data_dir))


def whale_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest trades with their chart labels."""
    return profiles.whale_trades(_trades(spark, data_dir))


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of trade volumes with 50 equal-width bins."""
    return histogram(_trades(spark, data_dir), "trade_volume", count_name="trade_count")


def volume_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of trade volumes."""
    return density(_trades(spark, data_dir), "trade_volume")


def volume_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact volume quartiles and box plot whiskers per symbol."""
    return quantiles.volume_box_stats(_trades(spark, data_dir))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades whose volume lies outside their symbol's box plot fences."""
    return quantiles.volume_outliers(_trades(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's volume quartiles and 99th percentile without sorting the trade log."""
    return quantiles.approx_volume_quantiles(_trades(spark, data_dir))


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample market volume to one-minute intervals, filling empty intervals with 0."""
    return timeline.resample_volume(_trades(spark, data_dir))


def trade_interarrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each trade's interarrival time, measured from the previous trade in any symbol."""
    return timeline.with_interarrival(_trades(spark, data_dir).drop("trade_volume"))


def interarrival_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of trade interarrival times with 50 equal-width bins."""
    return histogram(
        _materialize_gaps(spark, data_dir), "time_diff", count_name="gap_count"
    )


def interarrival_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of trade interarrival times."""
    return density(_materialize_gaps(spark, data_dir), "time_diff")


def rolling_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean volume over the last 50 trades across all symbols."""
    return timeline.with_rolling_mean(_trades(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's Lorenz curve: cumulative volume share from the smallest trade to the largest."""
    return concentration.lorenz_curve(_trades(spark, data_dir))


def approx_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate a 100-point Lorenz curve per symbol without sorting the trade log."""
    return concentration.approx_lorenz_curve(_trades(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total volume from the largest trade to the smallest."""
    return concentration.pareto_curve(_trades(spark, data_dir))


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of trades that account for 80 percent of total volume."""
    return concentration.pareto_cutoff(_trades(spark, data_dir))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare symbols by how strongly their volume is concentrated in a few trades."""
    return concentration.volume_concentration(_trades(spark, data_dir))
