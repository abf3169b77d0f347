"""Market analytics queries: intraday activity, prices, spreads and the price impact of large trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market, prevailing, rhythm
from tickloom.sources.schemas import read_table


def _read_ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trade_ticks"), read_table(
        spark, data_dir, "quote_ticks"
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each symbol's trading activity by hour of day."""
    return rhythm.intraday_profile(read_table(spark, data_dir, "historical_trades"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes per symbol relative to its previous 24 hours."""
    return rhythm.volume_spikes(read_table(spark, data_dir, "historical_trades"))


def trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of trades less than a second apart, which indicate automated trading."""
    return rhythm.trade_bursts(read_table(spark, data_dir, "historical_trades"))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars per symbol."""
    return market.price_bars(read_table(spark, data_dir, "trade_ticks"))


def hourly_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's hourly liquidity using its time-weighted spread."""
    return market.hourly_spread_stats(read_table(spark, data_dir, "quote_ticks"))


def volume_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly volume with trade count and price for each symbol."""
    return market.volume_correlations(read_table(spark, data_dir, "trade_ticks"))


def spread_volume_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each symbol's spreads are narrower in high-volume hours than in low-volume hours."""
    return market.spread_volume_relation(*_read_ticks(spark, data_dir))


def symbol_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly returns of the 50 most traded symbols."""
    return market.symbol_comovement(read_table(spark, data_dir, "trade_ticks"))


def trades_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its prevailing quote and compute slippage."""
    return prevailing.trades_with_prevailing_quote(*_read_ticks(spark, data_dir))


def whale_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-minute price impact of unusually large trades with that of ordinary trades."""
    return prevailing.whale_price_impact(*_read_ticks(spark, data_dir))
