"""Queries for dashboard tables and report exports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY
from tickloom.jobs.reports import export_activity_reports, export_hourly_report
from tickloom.operators import activity
from tickloom.operators.rollups import get_latest_runs
from tickloom.plans.scratch import new_output_path
from tickloom.queries.defaults import CLOCK, UTC_CLOCK
from tickloom.sources.schemas import read_table


def activity_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by trade count and by volume over the last six full hours, and export both rankings as CSV."""
    rollups = get_latest_runs(read_table(spark, data_dir, "symbol_stats_last_hour"))
    return export_activity_reports(rollups, new_output_path(spark, "reports"), CLOCK)


def hourly_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV report of the last twelve full hours, newest first."""
    rollups = get_latest_runs(read_table(spark, data_dir, "symbol_stats_last_hour"))
    return export_hourly_report(rollups, new_output_path(spark, "reports"), CLOCK)


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active symbols a user can select, as of ``CLOCK`` and one day later."""
    trades = read_table(spark, data_dir, "historical_trades")
    return activity.active_symbols(trades, CLOCK).union(
        activity.active_symbols(trades, CLOCK + DAY)
    )
