"""Schemas and readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import ArrayType, StructType

MESSAGE_SCHEMA = "seq bigint, received_at timestamp_ntz, payload string"
TRADE_SCHEMA = "trade_id string, symbol string, trade_volume double, currenttimestamp timestamp_ntz"
ROLLUP_SCHEMA = "symbol string, hour_start timestamp_ntz, transaction_count bigint, total_trade_volume double"
PRICE_SCHEMA = (
    "symbol string, sellprice double, buyprice double, currenttimestamp timestamp_ntz"
)

SCHEMAS = {
    "historical_trades": TRADE_SCHEMA,
    "symbol_stats_last_hour": (
        "id bigint, symbol string, transaction_count bigint, total_trade_volume double, hour_start timestamp_ntz"
    ),
    "current_price": PRICE_SCHEMA,
    "trade_feed": MESSAGE_SCHEMA,
    "quote_feed": MESSAGE_SCHEMA,
    "trade_ticks": (
        "seq bigint, received_at timestamp_ntz, trade_time timestamp_ntz, symbol string, side string, "
        "trade_size bigint, price double, tick_direction string, trade_id string, gross_value bigint, "
        "home_notional double, foreign_notional double, trade_type string"
    ),
    "quote_ticks": (
        "seq bigint, received_at timestamp_ntz, quote_time timestamp_ntz, symbol string, "
        "bid_size bigint, bid_price double, ask_price double, ask_size bigint"
    ),
    "trade_csv_lines": "line_id bigint, file_name string, csv_line string",
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, symbol string, "
        "n_minutes int, n_hours int, top_n int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(inline(array().cast(ArrayType(struct_type))))
        .filter("false")
    )
