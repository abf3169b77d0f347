"""Deduplicate a stream of captured ticks, keeping the first delivery of each trade.

Spark's state store counts deliveries per trade ID, so the cost of a batch does not grow with the stream's history.
An ID is new if all of its deliveries so far are in the current batch, in which case the earliest one is kept.
``dropDuplicates`` would instead keep an arbitrary row and shuffle every duplicate of a hot key to the same task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import to_stored_time
from tickloom.operators.ticks import filter_complete_deliveries
from tickloom.sources.feeds import read_parquet_stream
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import TableLayout, Table
from tickloom.streaming.batches import CONTINUOUSLY, Interval, start_batches

DELIVERY_LOG = TableLayout(
    "trade_id string, seq bigint, symbol string, trade_volume double, currenttimestamp timestamp_ntz",
    "currenttimestamp",
)


def read_marked_deliveries(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Stream the given columns of complete deliveries, plus one marker row per trade ID and batch.

    A marker's ``seen`` column holds the cumulative delivery count for its ID.
    """
    ticks_df = filter_complete_deliveries(
        read_parquet_stream(spark, source, SCHEMAS["trade_ticks"])
    )
    markers_df = ticks_df.groupBy("trade_id").agg(count("*").alias("seen"))
    return ticks_df.select("trade_id", "seq", *columns).unionByName(
        markers_df, allowMissingColumns=True
    )


def new_trades(marked: DataFrame, arrival: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the first delivery of each new trade from a batch of deliveries and marker rows."""
    delivery = struct(
        *(name for name in marked.columns if name not in ("trade_id", "seen"))
    )
    sort_key = when(col("seen").isNull(), struct(*arrival))
    return (
        marked.groupBy("trade_id")
        .agg(
            (F.max("seen") == count(sort_key)).alias("is_new"),
            min_by(delivery, sort_key).alias("first"),
        )
        .filter("is_new")
        .select("trade_id", "first.*")
    )


def with_trade_log_columns(trades_df: DataFrame) -> DataFrame:
    """Derive the trade log's volume and timestamp columns from captured trades."""
    renamed_df = trades_df.withColumnRenamed("foreign_notional", "trade_volume")
    return renamed_df.withColumn("currenttimestamp", to_stored_time("trade_time"))


def start_unique_trades(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
) -> StreamingQuery:
    """Append the first delivery of each trade in a tick stream to the table at ``target``."""
    log_table = Table(spark, target, DELIVERY_LOG).create()
    return start_batches(
        read_marked_deliveries(
            spark, source, "symbol", "trade_time", "foreign_notional"
        ),
        lambda batch: batch.append(log_table, with_trade_log_columns(batch.rows)),
        progress,
        interval,
        prepare=new_trades,
    )
