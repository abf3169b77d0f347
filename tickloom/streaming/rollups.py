"""Hourly rollups computed directly from a tick stream, written when an hour closes and updated for late trades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, MINUTE, floor_timestamp, interval_index
from tickloom.operators.rollups import add_rollups, rollup_aggregates, trade_aggregates
from tickloom.sources.schemas import ROLLUP_SCHEMA
from tickloom.sources.store import ROLLUP_TABLE, TableLayout, Table
from tickloom.streaming.batches import CONTINUOUSLY, MicroBatch, Interval, start_batches
from tickloom.streaming.deliveries import (
    with_trade_log_columns,
    read_marked_deliveries,
    new_trades,
)

CLOSING_DELAY = 10 * MINUTE

_OPEN_HOURS_TABLE = TableLayout(f"{ROLLUP_SCHEMA}, newest timestamp_ntz")


def _compute_partial_rollups(marked: DataFrame) -> DataFrame:
    return (
        with_trade_log_columns(new_trades(marked))
        .groupBy(
            "symbol", floor_timestamp("currenttimestamp", HOUR).alias("hour_start")
        )
        .agg(*trade_aggregates(), F.max("currenttimestamp").alias("newest"))
    )


def start_hourly_rollups(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
    closing_delay: timedelta = CLOSING_DELAY,
) -> StreamingQuery:
    """Maintain the rollup table at ``target``. An hour closes once any trade is ``closing_delay`` past its end.

    Partial aggregates for open hours are stored in the checkpoint directory. Late trades, which a watermark
    would drop, are merged into the existing rollup for their hour.
    """
    rollup_table = Table(spark, target, ROLLUP_TABLE).create()
    state_table = Table(spark, f"{progress}/open_hours", _OPEN_HOURS_TABLE)

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(state_table):
            return
        folders = state_table.folders()
        pending_df = state_table.scan(folders).unionByName(batch.rows)
        # The latest trade seen so far is always in an open hour.
        first_open_hour = pending_df.agg(
            interval_index(F.max("newest") - lit(closing_delay), HOUR)
        ).first()[0]
        is_closed = interval_index("hour_start", HOUR) < first_open_hour
        # Commit the open-hour state last, so that a retried batch reads the same state as its first attempt.
        batch.merge(rollup_table, pending_df.filter(is_closed), add_rollups)
        open_groups = pending_df.filter(~is_closed).groupBy("symbol", "hour_start")
        state_table.commit(
            open_groups.agg(*rollup_aggregates(), F.max("newest").alias("newest")),
            folders,
            batch.receipt,
        )

    stream_df = read_marked_deliveries(
        spark, source, "symbol", "trade_time", "foreign_notional"
    )
    return start_batches(
        stream_df, write_batch, progress, interval, prepare=_compute_partial_rollups
    )
