"""Capture a raw feed as a directory of typed ticks, with sequence numbers assigned from 0 in arrival order.

The file stream source reads the oldest files first, so a batch's files must be published and timestamped in tick
order. Each batch is therefore written to a hidden staging directory, committed to a ledger with the next sequence
number, and only then published one file at a time. A replayed batch only publishes the remaining staged files.
"""

import time

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed import capture_quotes, capture_trades
from tickloom.plans.ordered import Ordering, row_count
from tickloom.sources.feeds import read_message_stream
from tickloom.sources.files import Draft, Location
from tickloom.sources.store import TableLayout, Table, Transform
from tickloom.streaming.batches import (
    CONTINUOUSLY,
    MicroBatch,
    Interval,
    start_feed_batches,
)


def _append_batch(batch: MicroBatch, ledger: Table, target: Location) -> None:
    first_seq = ledger.note("next_seq") or 0
    numbered_df = Ordering(batch.rows, ["seq", "pos"], size=batch.row_count).running(
        place=row_count()
    )
    staging_dir = Draft(ledger.spark, target.path, "_batch")
    numbered_df.withColumn("seq", col("place") + (first_seq - 1)).drop(
        "pos", "place"
    ).write.parquet(staging_dir.path)
    file_names = sorted(staging_dir.names(), key=lambda name: int(name.split("-")[1]))
    next_ms = max(time.time_ns() // 10**6, ledger.note("next_ms") or 0) + len(
        file_names
    )
    metadata = {
        "draft": staging_dir.name,
        "files": file_names,
        "next_seq": first_seq + batch.row_count,
        "next_ms": next_ms,
    }
    ledger.commit(None, notes={**batch.receipt, **metadata})
    _publish_committed_files(ledger, target)
    staging_dir.discard()


def _publish_committed_files(ledger: Table, target: Location) -> None:
    metadata = ledger.version().notes
    staging_dir = target / metadata["draft"]
    file_names = metadata["files"]
    pending_files = set(staging_dir.names())
    for modified_ms, name in enumerate(
        file_names, start=metadata["next_ms"] - len(file_names)
    ):
        if name in pending_files:
            (staging_dir / name).move(
                target / f"ticks-{modified_ms:015d}.parquet", modified_ms
            )


def _start_capture(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval,
    parse_ticks: Transform,
) -> StreamingQuery:
    target_dir = Location(spark, target)
    ledger = Table(spark, f"{target}/_ledger", TableLayout("seq bigint")).create()

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(ledger):
            _append_batch(batch, ledger, target_dir)
        else:
            _publish_committed_files(ledger, target_dir)

    return start_feed_batches(
        read_message_stream(spark, source), parse_ticks, write_batch, progress, interval
    )


def start_trade_capture(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
) -> StreamingQuery:
    """Write a trade feed to a tick directory, which is read by the tick streams and market queries."""
    return _start_capture(spark, source, target, progress, interval, capture_trades)


def start_quote_capture(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
) -> StreamingQuery:
    """Write a quote feed to a tick directory, which is read by the tick streams and market queries."""
    return _start_capture(spark, source, target, progress, interval, capture_quotes)
