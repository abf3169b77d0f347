"""Exploratory data analysis of trades, producing the tables used for charts and a one-row summary."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tickloom.operators import concentration, profiles
from tickloom.operators.distributions import density, histogram
from tickloom.operators.quantiles import exact_quantiles, volume_box_stats
from tickloom.operators.ticks import filter_not_null
from tickloom.operators.timeline import (
    interarrival_gaps,
    resample_volume,
    with_rolling_mean,
)
from tickloom.plans.passes import run_concurrently
from tickloom.plans.scratch import materialize, temporary_tables
from tickloom.sources.csv_trades import (
    filter_accepted_trades,
    parse_csv_lines,
    read_csv_lines,
)
from tickloom.sources.exports import write_parquet

# Breaks ties between duplicate rows, so they can be spread across tasks to avoid skew.
_ROW_ID_COLUMN = "row_id"

Analyses = dict[str, Callable[[DataFrame], DataFrame]]

TRADE_ANALYSES: Analyses = {
    "column_profile": lambda trades: profiles.column_profile(
        trades.drop(_ROW_ID_COLUMN)
    ),
    "summary_statistics": profiles.describe_trades,
    "symbol_statistics": profiles.symbol_volume_stats,
    "volume_histogram": partial(
        histogram, value="trade_volume", count_name="trade_count"
    ),
    "volume_density": partial(density, value="trade_volume"),
    "box_statistics": volume_box_stats,
    "largest_trades": profiles.whale_trades,
    "volume_per_minute": resample_volume,
    "rolling_mean": with_rolling_mean,
    "lorenz_curves": concentration.lorenz_curve,
    "pareto_curve": concentration.pareto_curve,
    "pareto_cutoff": concentration.pareto_cutoff,
}
GAP_ANALYSES: Analyses = {
    "gap_histogram": partial(histogram, value="time_diff", count_name="gap_count"),
    "gap_density": partial(density, value="time_diff"),
    "gap_median": partial(exact_quantiles, value="time_diff", levels={"median": 0.5}),
}


def _write_analyses(
    rows: DataFrame, analyses: Analyses, output: str
) -> dict[str, DataFrame]:
    def write(name: str) -> DataFrame:
        with temporary_tables():
            return write_parquet(
                analyses[name](rows).drop(_ROW_ID_COLUMN), f"{output}/{name}"
            )

    return dict(
        zip(
            analyses,
            run_concurrently(
                rows.sparkSession, *(partial(write, name) for name in analyses)
            ),
        )
    )


def _build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Derive the summary metrics from the output tables so that the two stay consistent."""

    def get_metric(table_name: str, agg_expr: Column) -> Column:
        return tables[table_name].agg(agg_expr).scalar()

    volume_median = F.max(when(col("column_name") == "trade_volume", col("q2")))
    peak_minute = min_by("minute_start", struct(-col("volume"), "minute_start"))
    market_stats = tables["symbol_statistics"].agg(
        zeroifnull(F.sum("volume_count")).alias("trades"),
        count("*").alias("symbols"),
        F.sum("volume_sum").alias("total_volume"),
        F.max("volume_max").alias("max_volume"),
        min_by("symbol", struct(-col("volume_sum"), "symbol")).alias("top_symbol"),
    )
    return market_stats.select(
        "trades",
        "symbols",
        "total_volume",
        get_metric("summary_statistics", volume_median).alias("median_volume"),
        "max_volume",
        "top_symbol",
        get_metric("volume_per_minute", peak_minute).alias("peak_minute"),
        tables["gap_median"].scalar().alias("median_gap_seconds"),
        tables["pareto_cutoff"]
        .select("pareto_percent")
        .scalar()
        .alias("pareto_percent"),
    )


def explore_trades(trades: DataFrame, output: str) -> DataFrame:
    """Analyze trades with a non-null symbol, volume and timestamp, writing each analysis as Parquet under ``output``.

    Returns the summary, which is also written there.
    """
    with temporary_tables():
        valid_trades = filter_not_null(
            trades, "symbol", "trade_volume", "currenttimestamp"
        )
        valid_trades = materialize(
            valid_trades.withColumn(_ROW_ID_COLUMN, monotonically_increasing_id())
        )

        def analyze_gaps() -> dict[str, DataFrame]:
            with temporary_tables():
                return _write_analyses(
                    materialize(interarrival_gaps(valid_trades, _ROW_ID_COLUMN)),
                    GAP_ANALYSES,
                    output,
                )

        trade_tables, gap_tables = run_concurrently(
            trades.sparkSession,
            partial(_write_analyses, valid_trades, TRADE_ANALYSES, output),
            analyze_gaps,
        )
    return write_parquet(_build_summary(trade_tables | gap_tables), f"{output}/summary")


def explore_csv_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse CSV lines and run :func:`explore_trades` on the valid trades."""
    return explore_trades(
        filter_accepted_trades(parse_csv_lines(lines, exact_times=False)), output
    )


def explore_csv_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run :func:`explore_trades` on a CSV file or a directory of CSV files."""
    return explore_csv_lines(read_csv_lines(spark, source), output)
