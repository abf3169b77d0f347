"""A leaderboard of the top symbols by volume over a one-hour window that slides every five minutes."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, MINUTE, floor_timestamp, in_any_span
from tickloom.plans.sliding import explode_sliding_windows
from tickloom.sources.feeds import read_parquet_stream
from tickloom.sources.schemas import TRADE_SCHEMA
from tickloom.sources.store import TableLayout, Table
from tickloom.streaming.batches import CONTINUOUSLY, MicroBatch, Interval, start_batches

SLIDE_DURATION = 5 * MINUTE

LEADERBOARD_TABLE = TableLayout(
    "window_end timestamp_ntz, place int, symbol string, total_volume double",
    "window_end",
    HOUR,
)

_SLOT_TABLE = TableLayout(
    "symbol string, slot timestamp_ntz, volume double", "slot", HOUR
)


def _sum_slot_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("symbol", "slot").agg(F.sum("volume").alias("volume"))


def _aggregate_trades_by_slot(trades: DataFrame) -> DataFrame:
    slot = floor_timestamp("currenttimestamp", SLIDE_DURATION)
    return _sum_slot_volumes(
        trades.select("symbol", slot.alias("slot"), col("trade_volume").alias("volume"))
    )


def _rank_symbols_per_window(slots_df: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` symbols by volume for each window that contains one of the slots."""
    rank = row_number().over(
        Window.partitionBy("window_end").orderBy(desc("total_volume"), "symbol")
    )
    return (
        explode_sliding_windows(slots_df, "symbol", 1, HOUR // SLIDE_DURATION)
        .groupBy(
            "symbol",
            (col("slot") + lit(SLIDE_DURATION) * col("ahead")).alias("window_end"),
        )
        .agg(F.sum("volume").alias("total_volume"))
        .withColumn("place", rank)
        .filter(col("place") <= places)
    )


def start_leaderboard(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
    places: int = 3,
    period: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain the leaderboard at ``target`` from a directory of logged trades, which may arrive out of order.

    Volumes per symbol and five-minute slot are stored in the checkpoint directory. Each batch re-ranks only the
    partitions with windows that contain its trades; ``period`` is the time range covered by one partition.
    """
    leaderboard_table = Table(
        spark, target, replace(LEADERBOARD_TABLE, period=period)
    ).create()
    slot_table = Table(spark, f"{progress}/slots", replace(_SLOT_TABLE, period=period))

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(leaderboard_table):
            return
        batch.merge(slot_table, batch.rows, _sum_slot_volumes)
        window_ends = (
            col("slot") + lit(SLIDE_DURATION * step)
            for step in range(1, HOUR // SLIDE_DURATION + 1)
        )
        affected_spans = leaderboard_table.periods(
            batch.rows.select("slot").distinct(), *window_ends
        )
        slots_df = slot_table.scan(
            slot_table.folders(span.reaching_back(HOUR) for span in affected_spans)
        )
        ranked_df = _rank_symbols_per_window(slots_df, places).filter(
            in_any_span(affected_spans, "window_end")
        )
        leaderboard_table.commit(
            ranked_df, leaderboard_table.folders(affected_spans), batch.receipt
        )

    return start_batches(
        read_parquet_stream(spark, source, TRADE_SCHEMA),
        write_batch,
        progress,
        interval,
        prepare=_aggregate_trades_by_slot,
    )
