"""Stream raw quote messages into the current price table, and audit that stream's input."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed import (
    QUOTE_BATCH_INTERVAL,
    normalize_quotes,
    quote_batch_counts,
)
from tickloom.operators.prices import latest_prices
from tickloom.sources.feeds import read_message_stream
from tickloom.sources.store import PRICE_TABLE, TableLayout, Table
from tickloom.streaming.batches import MicroBatch, Interval, start_feed_batches

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 5

AUDIT_TABLE = TableLayout(
    "batch_start timestamp_ntz, messages bigint, forwarded bigint, row_count bigint, written boolean",
    "batch_start",
)


def start_price_updates(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = QUOTE_BATCH_INTERVAL,
    whole_millis: bool = True,
) -> StreamingQuery:
    """Upsert the latest quote for each symbol into the table at ``target``.

    Quotes are compared by event time rather than write order, so batches can be safely replayed or reordered. With
    ``whole_millis``, timestamps are first truncated to milliseconds, and ties go to the later arrival.
    """
    price_table = Table(spark, target, PRICE_TABLE).create()

    def write_batch(batch: MicroBatch) -> None:
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "batch %d, %d quotes, such as %s",
                batch.number,
                batch.row_count,
                batch.rows.take(SAMPLE_ROWS),
            )
        price_table.upsert(batch.rows, "symbol", latest_prices)

    parse = partial(normalize_quotes, whole_millis=whole_millis)
    return start_feed_batches(
        read_message_stream(spark, source), parse, write_batch, progress, interval
    )


def _sum_audit_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("messages", "forwarded", "row_count")
    )
    totals_df = counts.groupBy("batch_start").agg(*sum_exprs)
    return totals_df.withColumn("written", col("row_count") > 0)


def start_quote_audit(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = QUOTE_BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of message and quote counts per ten-second window, flagging windows with rows to write."""
    audit_table = Table(spark, target, AUDIT_TABLE).create()

    def write_batch(batch: MicroBatch) -> None:
        batch.merge(audit_table, batch.rows, _sum_audit_counts)

    return start_feed_batches(
        read_message_stream(spark, source),
        quote_batch_counts,
        write_batch,
        progress,
        interval,
    )
