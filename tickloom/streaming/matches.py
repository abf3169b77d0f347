"""Join the trade stream to the quote stream, tolerating late data on either side."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, in_any_span
from tickloom.jobs.maintenance import compact
from tickloom.operators.matching import (
    QUOTE_COLUMNS,
    TRADE_COLUMNS,
    MATCH_WINDOW,
    match_quotes,
    flag_affected_trades,
)
from tickloom.operators.ticks import filter_tradable_quotes
from tickloom.plans.scratch import cached
from tickloom.sources.feeds import read_parquet_stream
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import TableLayout, Table, source_folder
from tickloom.streaming.batches import CONTINUOUSLY, MicroBatch, Interval, start_batches
from tickloom.streaming.deliveries import read_marked_deliveries, new_trades

# Short partition periods keep live batches cheap. Longer ones are better for processing a large backlog.
LIVE_PERIOD = 5 * MINUTE

# Each batch adds a folder. A period is compacted once its folder count exceeds this limit.
_FOLDERS_PER_PERIOD = 32

MATCH_TABLE = TableLayout(
    "trade_id string, symbol string, trade_time timestamp_ntz, received_at timestamp_ntz, "
    "quote_count bigint, quote_time timestamp_ntz, bid_price double, ask_price double",
    "trade_time",
)

_QUOTE_TABLE = TableLayout(
    "seq bigint, symbol string, quote_time timestamp_ntz, received_at timestamp_ntz, "
    "bid_price double, ask_price double",
    "quote_time",
)


def _find_affected_partitions(
    match_table: Table, quotes_df: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the partition folders with trades that new quotes may affect, and all rows in those folders.

    The ``has_news`` column flags the affected trades.
    """
    spans = (
        match_table.periods(
            quotes_df, "quote_time", col("quote_time") + lit(MATCH_WINDOW)
        )
        if match_table.folders()
        else []
    )
    candidate_folders = match_table.folders(spans)
    if not candidate_folders:
        return [], match_table.scan([]).withColumn("has_news", lit(False))
    flagged_df = flag_affected_trades(
        match_table.scan(candidate_folders).withColumn("folder", source_folder()),
        quotes_df,
    )
    affected_folders = [
        row.folder
        for row in flagged_df.filter("has_news").select("folder").distinct().collect()
    ]
    return affected_folders, flagged_df.filter(
        col("folder").isin(affected_folders)
    ).drop("folder")


def start_quote_matching(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
    *,
    quote_source: str,
    period: timedelta = LIVE_PERIOD,
) -> StreamingQuery:
    """Maintain a table at ``target`` of trade ticks from ``source`` matched to quotes from ``quote_source``.

    Each trade is written immediately with the quotes available so far and is updated if a matching quote arrives
    later, so no watermark delays output or drops late data. Quotes are stored in the checkpoint directory. Each batch
    matches only its own trades and the stored trades just after its quotes; ``period`` is the time range covered by
    one partition.
    """
    match_table = Table(spark, target, replace(MATCH_TABLE, period=period)).create()
    quote_table = Table(
        spark, f"{progress}/quotes", replace(_QUOTE_TABLE, period=period)
    )
    is_quote = col("trade_id").isNull()

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(match_table):
            return
        quotes_df = batch.rows.filter(is_quote).select(*QUOTE_COLUMNS)
        quote_table.append_missing(quotes_df.distinct(), quotes_df.select("seq"))
        affected_folders, existing_df = _find_affected_partitions(
            match_table, quotes_df
        )
        new_trades_df = new_trades(
            batch.rows.filter(~is_quote).select("seq", "seen", *TRADE_COLUMNS)
        )
        with cached(
            new_trades_df.select(*TRADE_COLUMNS).union(
                existing_df.filter("has_news").select(*TRADE_COLUMNS)
            )
        ) as trades_df:
            spans = [
                span.reaching_back(MATCH_WINDOW)
                for span in match_table.periods(trades_df, "trade_time")
            ]
            matched_df = match_quotes(
                trades_df,
                quote_table.scan(quote_table.folders(spans)).filter(
                    in_any_span(spans, "quote_time")
                ),
            )
            match_table.commit(
                matched_df.unionByName(
                    existing_df.filter("NOT has_news").drop("has_news")
                ),
                affected_folders,
                batch.receipt,
            )
        for table in (match_table, quote_table):
            compact(table, tolerated=_FOLDERS_PER_PERIOD)

    trade_stream = read_marked_deliveries(
        spark, source, "symbol", "trade_time", "received_at"
    )
    quote_stream = filter_tradable_quotes(
        read_parquet_stream(spark, quote_source, SCHEMAS["quote_ticks"])
    ).select(*QUOTE_COLUMNS)
    return start_batches(
        trade_stream.unionByName(quote_stream, allowMissingColumns=True),
        write_batch,
        progress,
        interval,
    )
