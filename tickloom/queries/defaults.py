"""The default as-of timestamp for the built-in queries."""

from datetime import datetime

from tickloom.functions.times import STORED_OFFSET

CLOCK = datetime(2024, 10, 28, 14, 30, 45)
UTC_CLOCK = CLOCK - STORED_OFFSET
