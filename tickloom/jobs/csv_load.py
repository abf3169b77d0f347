"""Load CSV trade exports into a typed table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tickloom.plans.passes import run_concurrently
from tickloom.plans.scratch import materialize, temporary_tables
from tickloom.sources.csv_trades import (
    filter_accepted_trades,
    parse_csv_lines,
    read_csv_lines,
    filter_rejected_lines,
)
from tickloom.sources.exports import write_parquet

logger = logging.getLogger(__name__)


class CsvLoadResult(NamedTuple):
    """The two output tables and the line count per parse outcome. The counts sum to the number of input lines."""

    trades: DataFrame
    rejects: DataFrame
    lines: dict[str, int]


def load_csv_lines(lines: DataFrame, output: str) -> CsvLoadResult:
    """Write valid trades to ``<output>/trades``, sorted by timestamp, and rejected lines to ``<output>/rejects``."""
    with temporary_tables():
        # The row ID breaks ties between duplicate lines, so the sort can spread them across tasks and avoid skew.
        parsed = materialize(
            parse_csv_lines(lines).withColumn("row_id", monotonically_increasing_id())
        )
        sorted_trades = filter_accepted_trades(
            parsed.orderBy("currenttimestamp", "trade_id", "row_id")
        )
        result = CsvLoadResult(
            *run_concurrently(
                lines.sparkSession,
                lambda: write_parquet(sorted_trades, f"{output}/trades"),
                lambda: write_parquet(
                    filter_rejected_lines(parsed).drop("row_id"), f"{output}/rejects"
                ),
                lambda: dict(parsed.groupBy("outcome").count().collect()),
            )
        )
    logger.info("loaded %s into %s", result.lines, output)
    return result


def load_csv_folder(spark: SparkSession, source: str, output: str) -> CsvLoadResult:
    """Run :func:`load_csv_lines` on a CSV file or a directory of CSV files."""
    return load_csv_lines(read_csv_lines(spark, source), output)
