"""Parse trades from CSV exports with mixed timestamp formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, lit, nullif, regexp_replace, when

from tickloom.functions.columns import evaluate_once

FIELDS = ("trade_id", "symbol", "trade_volume", "currenttimestamp")
HEADER = ",".join(FIELDS)

ACCEPTED, SKIPPED = "accepted", "skipped"

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in (*FIELDS, "misshapen"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'
_FOUR_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?\z"
_SUB_MICROSECOND_PATTERN = r"\.\d{7}"
_US_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as raw lines, with columns ``file_name`` and ``csv_line``.

    Spark's CSV source silently drops blank lines and discards the raw text of parsed lines. Reading as text
    first accounts for every line and preserves rejected lines verbatim.
    """
    return spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("csv_line")
    )


def _parse_volume(text: Column) -> Column:
    volume = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(volume) < float("inf")), volume)


def _time(text: Column, exact_times: bool) -> Column:
    us_as_iso = regexp_replace(text, _US_TIME_PATTERN, "$3-$1-$2 $4")
    iso_text = when(text.rlike(_ISO_TIME_PATTERN), text).when(
        text.rlike(_US_TIME_PATTERN), us_as_iso
    )
    timestamp = iso_text.try_cast("timestamp_ntz")
    return (
        when(~text.rlike(_SUB_MICROSECOND_PATTERN), timestamp)
        if exact_times
        else timestamp
    )


def parse_csv_lines(lines_df: DataFrame, exact_times: bool = True) -> DataFrame:
    """Parse each line, adding the four typed fields and an ``outcome`` column.

    The outcome is ``accepted``, ``skipped`` for a header or an empty line, or a rejection reason:
    ``field_count``, ``trade_volume`` or ``currenttimestamp``. Empty fields are valid and become null.
    Timestamps with over six fractional digits are rejected if ``exact_times`` is set, else truncated to microseconds.
    """
    # Check the field count first: a line with many thousands of fields would make the parser fail the whole job.
    fields = when(
        col("csv_line").rlike(_FOUR_FIELDS_PATTERN),
        from_csv("csv_line", _TEXT_SCHEMA, _CSV_OPTIONS),
    )
    split_df = lines_df.withColumn("text", evaluate_once(fields))
    raw_cols = {name: nullif(col("text")[name], lit("")) for name in FIELDS}
    timestamp = _time(raw_cols["currenttimestamp"], exact_times)
    typed_df = split_df.withColumns(
        {
            **raw_cols,
            "trade_volume": _parse_volume(raw_cols["trade_volume"]),
            "currenttimestamp": timestamp,
        }
    )
    outcome = when(col("csv_line").isin("", HEADER), SKIPPED)
    outcome = outcome.when(
        col("text").isNull() | col("text.misshapen").isNotNull(), "field_count"
    )
    for name in ("trade_volume", "currenttimestamp"):
        outcome = outcome.when(raw_cols[name].isNotNull() & col(name).isNull(), name)
    return typed_df.withColumn("outcome", outcome.otherwise(ACCEPTED)).drop("text")


def filter_accepted_trades(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted trades, without deduplicating lines or trade IDs."""
    return parsed_df.filter(col("outcome") == ACCEPTED).select(*FIELDS)


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its rejection ``reason``."""
    rejected_df = parsed_df.filter(~col("outcome").isin(ACCEPTED, SKIPPED))
    return rejected_df.drop(*FIELDS).withColumnRenamed("outcome", "reason")
