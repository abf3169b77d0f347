"""Maintain the rollup table. Each hour is overwritten atomically and in full, so the jobs are idempotent."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.times import (
    ALL_TIME,
    HOUR,
    Span,
    floor_datetime,
    last_complete_intervals,
)
from tickloom.jobs.maintenance import first_intact_hour
from tickloom.operators.rollups import hourly_rollup, get_latest_runs
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import ROLLUP_TABLE, TRADE_LOG, Table, read_stored

logger = logging.getLogger(__name__)

_COVERED_FOLDERS_KEY = "covered_folders"


def read_rollups(spark: SparkSession, path: str, span: Span = ALL_TIME) -> DataFrame:
    """Read one row per symbol and hour from a rollup table or a plain Parquet run history with an ``id`` column."""
    if Table.is_at(spark, path):
        return Table(spark, path, ROLLUP_TABLE).read(span)
    runs = spark.read.schema(SCHEMAS["symbol_stats_last_hour"]).parquet(path)
    return get_latest_runs(runs.filter(span.holds("hour_start")))


def import_rollups(spark: SparkSession, history_path: str, rollups_path: str) -> Table:
    """Create the rollup table from a run history if it does not already exist."""
    table = Table(spark, rollups_path, ROLLUP_TABLE)
    if not table.exists():
        table.commit(read_rollups(spark, history_path))
    return table


def backfill_rollups(
    spark: SparkSession,
    log_path: str,
    rollups_path: str,
    first_hour: datetime | None,
    last_hour: datetime,
) -> Table:
    """Rebuild the rollups from ``first_hour`` (the earliest trade's hour if None) to ``last_hour``, inclusive.

    Hours whose trades have been expired from the log keep their existing rollups.
    """
    if first_hour is None:
        first_hour = (
            read_stored(spark, log_path, TRADE_LOG)
            .agg(F.min("currenttimestamp"))
            .first()[0]
            or datetime.max
        )
    elif first_hour > last_hour:
        raise ValueError(
            f"the first hour {first_hour} is after the last hour {last_hour}"
        )
    if Table.is_at(spark, log_path):
        first_hour = max(
            first_hour, first_intact_hour(Table(spark, log_path, TRADE_LOG))
        )

    span = Span(
        floor_datetime(first_hour, HOUR), floor_datetime(last_hour, HOUR) + HOUR
    )
    table = Table(spark, rollups_path, ROLLUP_TABLE)
    table.replace(hourly_rollup(read_stored(spark, log_path, TRADE_LOG, span)), span)
    logger.info(
        "rolled up %s from %s until %s into %s",
        log_path,
        span.start,
        span.end,
        rollups_path,
    )
    return table


def run_hourly_rollup(
    spark: SparkSession, log_path: str, rollups_path: str, as_of: datetime
) -> Table:
    """Roll up the last complete hour before ``as_of``."""
    hour = last_complete_intervals(1, HOUR, as_of).start
    return backfill_rollups(spark, log_path, rollups_path, hour, hour)


def refresh_rollups(log: Table, rollups: Table, as_of: datetime) -> None:
    """Incrementally refresh all complete hours before ``as_of``, including late-arriving trades and missed runs.

    The rollup table's metadata tracks the fully processed log directories, so only days with unprocessed
    directories are read.
    """
    refresh_span = Span(first_intact_hour(log), floor_datetime(as_of, HOUR))
    day_by_folder = {
        folder: log.span_of(folder) for folder in log.folders([refresh_span])
    }
    stale_days = {
        day_by_folder[folder]
        for folder in day_by_folder.keys()
        - set(rollups.note(_COVERED_FOLDERS_KEY) or ())
    }
    if not stale_days:
        return
    trades = log.scan(
        folder for folder, day in day_by_folder.items() if day in stale_days
    ).filter(refresh_span.holds(log.time))
    stale_folders = rollups.folders(stale_days)
    existing = rollups.scan(stale_folders).withColumn("id", lit(0))
    updates = hourly_rollup(trades).withColumn("id", lit(1))
    covered_folders = [
        folder
        for folder, day in day_by_folder.items()
        if day.end and day.end <= refresh_span.end
    ]
    rollups.commit(
        get_latest_runs(existing.unionByName(updates)),
        stale_folders,
        {_COVERED_FOLDERS_KEY: covered_folders},
    )
