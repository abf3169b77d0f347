"""Filtering and deduplication for the typed captures of the trade and quote feeds.

A capture has one row per delivery. Rows with the same ``seq`` are exact duplicates, and a trade may be redelivered
under a new ``seq``, possibly with different values. All columns except ``seq`` and ``received_at`` are nullable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tickloom.functions.columns import ColumnOrName


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, which reduces skew from hot keys."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_complete_deliveries(trade_ticks: DataFrame) -> DataFrame:
    """Keep the deliveries with a non-null trade id, symbol, time and volume."""
    return filter_not_null(
        trade_ticks, "trade_id", "symbol", "trade_time", "foreign_notional"
    )


def filter_priced_deliveries(trade_ticks: DataFrame) -> DataFrame:
    """Keep the complete deliveries that also have a positive price."""
    return filter_complete_deliveries(trade_ticks).filter(col("price") > 0)


def deduplicate_trades(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``trade_id``, keeping the first delivery."""
    return deduplicate_by_key(deliveries, ["trade_id"], ["seq"])


def filter_two_sided_quotes(quote_ticks: DataFrame) -> DataFrame:
    """Keep the quotes with a non-null symbol, time, bid and ask. Duplicates are not removed."""
    return filter_not_null(
        quote_ticks, "symbol", "quote_time", "bid_price", "ask_price"
    )


def filter_tradable_quotes(quote_ticks: DataFrame) -> DataFrame:
    """Keep the two-sided quotes with a positive bid and ask. Duplicates are not removed."""
    return filter_two_sided_quotes(quote_ticks).filter(
        (col("bid_price") > 0) & (col("ask_price") > 0)
    )


def deduplicate_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq`` and the given columns, and drop duplicate deliveries."""
    return ticks.select("seq", *columns).distinct()
