"""Streaming alerts for trades whose volume is a high outlier relative to the symbol's trade history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.quantiles import volume_fences
from tickloom.plans.joins import lookup_join
from tickloom.sources.store import TableLayout, Table
from tickloom.streaming.batches import CONTINUOUSLY, MicroBatch, Interval, start_batches
from tickloom.streaming.deliveries import read_marked_deliveries, new_trades

ALERT_TABLE = TableLayout(
    "trade_id string, symbol string, trade_time timestamp_ntz, trade_volume double, fence double",
    "trade_time",
)

_FENCE_TABLE = TableLayout("symbol string, fence double")


def start_whale_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    interval: Interval = CONTINUOUSLY,
    *,
    history: DataFrame,
) -> StreamingQuery:
    """Append an alert for each new trade whose volume exceeds its symbol's upper Tukey fence in ``history``.

    The fences are computed on the first run and stored with the checkpoint, so they stay fixed across restarts.
    """
    alert_table = Table(spark, target, ALERT_TABLE).create()
    fence_table = Table(spark, f"{progress}/fences", _FENCE_TABLE)
    if not fence_table.exists():
        fence_table.commit(
            volume_fences(history).withColumnRenamed("fence_hi", "fence")
        )

    def write_batch(batch: MicroBatch) -> None:
        trades = batch.rows.withColumnRenamed("foreign_notional", "trade_volume")
        trades_with_fences = lookup_join(
            trades, fence_table.read(), ["symbol"], "trade_id"
        )
        batch.append(
            alert_table, trades_with_fences.filter(col("trade_volume") > col("fence"))
        )

    stream = read_marked_deliveries(
        spark, source, "symbol", "trade_time", "foreign_notional"
    )
    return start_batches(stream, write_batch, progress, interval, prepare=new_trades)
