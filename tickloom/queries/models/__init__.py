"""Queries that fit models to historical trades and captured ticks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import clusters, direction, forecast, normal_range, size_tiers
from tickloom.sources.schemas import read_table

FORECAST_DAY = date(2024, 10, 27)
DIRECTION_CUTOFF = datetime(2024, 10, 28)


def trade_size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trades into small, medium and whale tiers by log-transformed volume."""
    return size_tiers.trade_size_tiers(read_table(spark, data_dir, "historical_trades"))


def normal_volume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's normal volume range by iteratively removing outliers."""
    return normal_range.normal_volume_range(
        read_table(spark, data_dir, "historical_trades")
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's daily seasonality and forecast its hourly volume for the next day."""
    return forecast.hourly_volume_forecast(
        read_table(spark, data_dir, "historical_trades"), FORECAST_DAY
    )


def symbol_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by their intraday activity profiles."""
    return clusters.symbol_activity_clusters(
        read_table(spark, data_dir, "historical_trades")
    )


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to test whether bid/ask size imbalance predicts the direction of the next price move."""
    return direction.price_direction_model(
        read_table(spark, data_dir, "quote_ticks"), DIRECTION_CUTOFF
    )
