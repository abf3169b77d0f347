"""Export CSV reports and JSON records for users and downstream systems."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.operators.feed import to_price_rows
from tickloom.operators.reports import activity_report, hourly_report
from tickloom.operators.rollups import METRIC_COLUMNS
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.plans.passes import run_concurrently
from tickloom.plans.scratch import materialize
from tickloom.sources.exports import export_csv, write_json_records

HEADERS = {
    "symbol": "Symbol",
    "hour_label": "Hour",
    "transaction_count": "Transactions",
    "total_trade_volume": "Volume",
}


def report_name(kind: str, hours: int, as_of: datetime) -> str:
    """Build a report file name, e.g. ``stats_12h_20241028_143045.csv``."""
    return f"{kind}_{hours}h_{as_of:%Y%m%d_%H%M%S}.csv"


def _export_report(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    sorted_df = df.orderBy("place").drop("place")
    export_csv(sorted_df, path, [headers[name] for name in sorted_df.columns])


def export_activity_reports(
    rollups: DataFrame,
    output: str,
    as_of: datetime,
    hours: int = 6,
    headers: Mapping[str, str] = HEADERS,
) -> DataFrame:
    """Write the trade count and volume rankings as two CSV files under ``output`` and return both in one DataFrame."""
    report = materialize(activity_report(rollups, as_of, hours))

    def export_ranking(kind: str, metric_name: str, metric_type: str) -> None:
        metric = col("amount").cast(metric_type).alias(metric_name)
        ranking = report.filter(col("kind") == kind).select("place", "symbol", metric)
        _export_report(ranking, f"{output}/{report_name(kind, hours, as_of)}", headers)

    run_concurrently(
        rollups.sparkSession,
        partial(export_ranking, "transactions", "transaction_count", "bigint"),
        partial(export_ranking, "volume", "total_trade_volume", "double"),
    )
    return report


def export_hourly_report(
    rollups: DataFrame,
    output: str,
    as_of: datetime,
    hours: int = 12,
    headers: Mapping[str, str] = HEADERS,
) -> DataFrame:
    """Write the hourly report as a CSV file under ``output`` and return it."""
    report = materialize(hourly_report(rollups, as_of, hours))
    export_df = report.select("place", "symbol", "hour_label", *METRIC_COLUMNS)
    _export_report(export_df, f"{output}/{report_name('stats', hours, as_of)}", headers)
    return report


def export_quotes(quote_ticks: DataFrame, output: str) -> DataFrame:
    """Deduplicate captured quotes, write them as JSON records in the price table format, and read them back."""
    quotes = deduplicate_ticks(
        quote_ticks, "symbol", "quote_time", "bid_price", "ask_price"
    )
    return write_json_records(to_price_rows(quotes, "seq"), output)
