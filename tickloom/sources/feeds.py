"""Streaming sources and sinks, identified by an address.

An address is either ``kafka://host:port[,host:port]/topic`` or a Parquet directory. A source address may include
Spark reader options as a query string, such as ``?maxFilesPerTrigger=100`` or ``?maxOffsetsPerTrigger=50000``.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    raise_error,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import EPOCH, MICROSECOND, timestamp_ntz_literal
from tickloom.sources.files import Location
from tickloom.sources.schemas import MESSAGE_SCHEMA

SEQ_HEADER = "tickloom-seq"


def parse_kafka_address(address: str) -> tuple[str, str] | None:
    """Return ``(brokers, topic)`` for a Kafka address, or ``None`` for a file system path."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return None
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return parts.netloc, parts.path.strip("/")


def kafka_read_options(brokers: str, topic: str) -> dict[str, str]:
    """Return Kafka reader options that start at the earliest offset and tolerate the loss of unread messages."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }


def from_kafka_records(records: DataFrame, partitions: int = 4096) -> DataFrame:
    """Convert Kafka records to the message schema, ignoring record keys.

    Relayed records carry their original ``seq`` in ``SEQ_HEADER``. Otherwise it is ``offset * partitions + partition``,
    and a partition ID of ``partitions`` or higher raises an error because sequence numbers would not be unique.
    """
    seq_header = get(
        F.filter("headers", lambda header: header["key"] == SEQ_HEADER), 0
    )["value"]
    partition_error = raise_error(
        f"the topic has over {partitions} partitions; add ?partitions=N to its address"
    )
    offset_seq = when(
        col("partition") < partitions, col("offset") * partitions + col("partition")
    )
    return records.select(
        coalesce(
            seq_header.cast("string").try_cast("bigint"),
            offset_seq.otherwise(partition_error),
        ).alias("seq"),
        (
            timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros("timestamp")
        ).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ``seq`` in a header so consumers can order and deduplicate them.

    All records share one key, which keeps the feed in a single partition and preserves ordering across batches.
    """
    seq_header = struct(
        lit(SEQ_HEADER).alias("key"),
        col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select(lit("feed"), "payload", array(seq_header)).toDF(
        "key", "value", "headers"
    )


def _split_options(address: str) -> tuple[str, dict[str, str]]:
    base_address, _, query_string = str(address).partition("?")
    return base_address, dict(parse_qsl(query_string))


def read_parquet_stream(spark: SparkSession, address: str, schema: str) -> DataFrame:
    """Stream a single Parquet file or a directory, oldest file first. Missing files are ignored."""
    path, options = _split_options(address)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("ignoreMissingFiles", "true")
        .options(**options)
        .parquet(path)
    )


def read_message_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream feed messages from Kafka or Parquet, starting at the earliest message."""
    base_address, options = _split_options(address)
    kafka_address = parse_kafka_address(base_address)
    if kafka_address is None:
        return read_parquet_stream(spark, address, MESSAGE_SCHEMA)
    seq_options = (
        {"partitions": int(options.pop("partitions"))}
        if "partitions" in options
        else {}
    )
    records = (
        spark.readStream.format("kafka")
        .options(**kafka_read_options(*kafka_address) | options)
        .load()
    )
    return from_kafka_records(records, **seq_options)


def build_parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet stream writer with exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def build_message_sink(messages: DataFrame, address: str) -> DataStreamWriter:
    """Build a message stream writer: exactly-once for Parquet, at-least-once for Kafka."""
    kafka_address = parse_kafka_address(address)
    if kafka_address is None:
        return build_parquet_sink(messages, address)
    brokers, topic = kafka_address
    options = {"kafka.bootstrap.servers": brokers, "topic": topic}
    return to_kafka_records(messages).writeStream.format("kafka").options(**options)
