"""Shared micro-batch processing for all streams: triggers, logging, and exactly-once writes."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.plans.passes import repartition_to_all_cores
from tickloom.plans.scratch import cached, is_local, temporary_tables
from tickloom.sources.schemas import create_empty_df
from tickloom.sources.store import CommitMetadata, Table, Transform

logger = logging.getLogger(__name__)

# Trigger values for ``interval``: run batches back to back, or process all available data and stop.
CONTINUOUSLY = timedelta(0)
CATCH_UP = None

Interval = timedelta | None

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200
_query_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch. Spark may replay the last batch after a restart.

    To make writes idempotent, a table records the batch ID in the same commit as the rows, and replays are skipped.
    """

    rows: DataFrame
    row_count: int
    stream_id: str
    number: int

    @property
    def receipt(self) -> CommitMetadata:
        """The metadata that identifies this batch, to be committed with its rows."""
        return {"stream": {"id": self.stream_id, "batch": self.number}}

    def was_last_in(self, table: Table) -> bool:
        """Return whether this is the last batch committed to the table."""
        return table.note("stream") == self.receipt["stream"]

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch is not yet committed to the table. No other stream may write to the table."""
        last_commit = table.note("stream")
        if last_commit and last_commit["id"] != self.stream_id:
            raise RuntimeError(
                f"{table.root.path} was filled from another progress folder and would count rows twice"
            )
        return not last_commit or last_commit["batch"] < self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table unless this batch is already committed."""
        if self.is_new_to(table):
            table.commit(df, notes=self.receipt)

    def merge(self, table: Table, df: DataFrame, merge_fn: Transform) -> None:
        """Merge rows into the table unless this batch is already committed."""
        if self.is_new_to(table):
            table.merge(df, merge_fn, self.receipt)


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this context to RocksDB state, with at least one state partition per core.

    Explicit session settings take precedence.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_STATE_PARTITIONS)
    )
    with _query_start_lock, ExitStack() as stack:
        for key, value in {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: Interval
) -> StreamingQuery:
    """Start a streaming query that checkpoints to, and resumes from, ``checkpoint_dir``."""
    if interval is CATCH_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    interval: Interval,
    prepare: Transform | None = None,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch, cache the result, and pass it to ``write_batch`` if it is non-empty.

    An error in ``write_batch`` is logged and fails the query; the batch is retried on restart.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Adaptive query execution is disabled in a stateful query's session, so rebind the batch to the caller's.
        batch_df = create_empty_df(spark, batch_df.schema).union(batch_df)
        try:
            with temporary_tables(), cached(
                prepare(batch_df) if prepare else batch_df
            ) as prepared_df:
                row_count = prepared_df.count()
                logger.info(
                    "batch %d of %s has %d rows", batch_id, checkpoint_dir, row_count
                )
                if row_count:
                    write_batch(MicroBatch(prepared_df, row_count, stream_id, batch_id))
        except Exception:
            logger.exception(
                "batch %d of %s could not be stored", batch_id, checkpoint_dir
            )
            raise

    with _configure_state_store(spark):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint_dir,
            interval,
        )


def start_feed_batches(
    messages_df: DataFrame,
    parse: Transform,
    write_batch: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    interval: Interval,
) -> StreamingQuery:
    """Run :func:`start_batches` on a raw feed, repartitioning it first so that ``parse`` runs on all cores."""
    return start_batches(
        messages_df,
        write_batch,
        checkpoint_dir,
        interval,
        lambda df: parse(repartition_to_all_cores(df, "seq")),
    )
