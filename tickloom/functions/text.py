"""Display formatting for numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, substring, translate, when

from tickloom.functions.columns import ColumnOrName, to_column

_INT64_LIMIT = float(2**63)


def format_amount(value: ColumnOrName, decimals: int = 2) -> Column:
    """Format a number with thousands separators and at least one decimal place, e.g. ``1,234.50``.

    The exact binary value is rounded half to even, and a negative value keeps its sign even when it rounds
    to zero. ``format_number`` alone pads large values with zeros instead of their exact digits and rounds down a
    value just above half a unit in the last place, so the integer and fractional parts are formatted separately.
    """
    value = to_column(value).cast("double")
    abs_value = F.abs(value)
    half_unit = float(f"5e-{decimals + 1}")
    fraction = when(abs_value == half_unit, f"{half_unit:.{decimals}f}").otherwise(
        format_number(abs_value % 1, decimals)
    )
    integer_part = abs_value.cast("bigint") + substring(fraction, 1, 1).cast("bigint")
    formatted = concat(
        when(value < 0, "-").otherwise(""),
        format_number(integer_part, 0),
        substring(fraction, 2, decimals + 1),
    )
    return when(abs_value < _INT64_LIMIT, formatted).otherwise(
        format_number(value, decimals)
    )


def format_percent(value: ColumnOrName) -> Column:
    """Format a percentage with four decimal places and no thousands separators, e.g. ``0.1250%``."""
    return concat(translate(format_amount(value, 4), ",", ""), lit("%"))


def _format_to_seconds(timestamp: ColumnOrName) -> Column:
    return substring(to_column(timestamp).cast("string"), 1, 19)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``2024-10-28T09:05:07``, truncating fractional seconds."""
    return translate(_format_to_seconds(timestamp), " ", "T")


def format_hour_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``2024-10-28 09:00``, truncating to the hour."""
    return concat(substring(_format_to_seconds(timestamp), 1, 13), lit(":00"))


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``09:05:07``, truncating fractional seconds."""
    return substring(_format_to_seconds(timestamp), 12, 8)
