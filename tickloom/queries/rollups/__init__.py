"""Queries that build, reconcile and aggregate the hourly rollups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR
from tickloom.jobs.rollup import backfill_rollups, import_rollups, run_hourly_rollup
from tickloom.operators import rollups
from tickloom.plans.scratch import new_output_path
from tickloom.queries.defaults import CLOCK
from tickloom.sources.schemas import read_table, table_path
from tickloom.sources.store import TRADE_LOG, Table

RETENTION_CUTOFF = datetime(2024, 10, 25)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rollup of the last full hour without storing it."""
    return rollups.last_hour_rollup(
        read_table(spark, data_dir, "historical_trades"), CLOCK
    )


def hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last full hour's rollup to a copy of the rollup table and return the whole table."""
    output_path = new_output_path(spark, "rollups")
    import_rollups(spark, table_path(data_dir, "symbol_stats_last_hour"), output_path)
    return run_hourly_rollup(
        spark, table_path(data_dir, "historical_trades"), output_path, CLOCK
    ).read()


def hourly_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rollups for every full hour in the trade log."""
    trades_path = table_path(data_dir, "historical_trades")
    return backfill_rollups(
        spark,
        trades_path,
        new_output_path(spark, "rollups"),
        first_hour=None,
        last_hour=CLOCK - HOUR,
    ).read()


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored rollups against the trade log to find missing, stale and duplicate hours."""
    rollup_runs = read_table(spark, data_dir, "symbol_stats_last_hour")
    return rollups.reconcile_rollups(
        read_table(spark, data_dir, "historical_trades"), rollup_runs, CLOCK
    )


def rolling_six_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling six-hour totals for every hour in the rollup history."""
    return rollups.rolling_totals(
        rollups.get_latest_runs(read_table(spark, data_dir, "symbol_stats_last_hour")),
        hours=6,
    )


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by local calendar day, accounting for daylight saving time transitions."""
    return rollups.local_day_rollup(read_table(spark, data_dir, "historical_trades"))
