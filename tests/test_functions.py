"""Tests for timestamp arithmetic and display formatting."""

from bisect import bisect_right
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, from_json, lit

from tests.support import at, frame, physical_plan
from tickloom.functions import text, times
from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND, Span
from tickloom.plans.slices import bisect

# This falls in a DST gap in the test session's time zone, so converting through that zone would shift it by an hour.
DST_GAP_TIME = at("2024-09-29 02:59:58.123456")


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "value", [DST_GAP_TIME, at("1969-12-31 23:59:59.999999"), at("2024-10-28 13:00:00")]
)
def test_floor_timestamp_matches_python_regardless_of_session_time_zone(spark, value):
    intervals = (SECOND, 10 * SECOND, MINUTE, HOUR, DAY)
    floored = evaluate(
        spark,
        *(
            times.floor_timestamp(times.timestamp_ntz_literal(value), interval)
            for interval in intervals
        ),
    )
    assert floored == tuple(
        times.floor_datetime(value, interval) for interval in intervals
    )
    assert floored[3] == value.replace(minute=0, second=0, microsecond=0)


def test_timestamp_formatting_and_truncation(spark):
    value = times.timestamp_ntz_literal(DST_GAP_TIME)
    assert evaluate(
        spark,
        text.format_iso_timestamp(value),
        text.format_hour_label(value),
        text.format_time_of_day(value),
    ) == (
        "2024-09-29T02:59:58",
        "2024-09-29 02:00",
        "02:59:58",
    )
    assert evaluate(spark, times.truncate_to_millis(value)) == (
        at("2024-09-29 02:59:58.123"),
    )


def test_stored_time_is_one_hour_behind_local_time_during_dst(spark):
    utc_time = times.timestamp_ntz_literal(at("2024-07-01 10:00:00"))
    assert evaluate(
        spark, times.to_stored_time(utc_time), times.to_local_time(utc_time)
    ) == (
        at("2024-07-01 12:00:00"),
        at("2024-07-01 13:00:00"),
    )


def test_complete_interval_and_trailing_window_bounds():
    now = at("12:30:45")
    assert times.last_complete_intervals(6, HOUR, now) == (at("06:00"), at("12:00"))
    assert times.last_complete_intervals(5, MINUTE, now) == (at("12:25"), at("12:30"))
    assert times.trailing(HOUR, now) == (at("11:30:45"), None)


def test_window_length_has_no_upper_limit_but_cannot_be_negative():
    assert (
        times.last_complete_intervals(10**12, HOUR, at("12:30")).start == datetime.min
    )
    with pytest.raises(ValueError, match="negative"):
        times.last_complete_intervals(-1, HOUR, at("12:30"))


def test_timestamp_ntz_literal_rejects_time_zone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_literal(datetime.now(UTC))


def test_adjacent_spans_do_not_overlap_and_are_merged():
    early = Span(at("01:00"), at("02:00"))
    middle = Span(at("02:00"), at("03:00"))
    late = Span(at("04:00"), None)
    assert not early.overlaps(middle) and late.overlaps(times.ALL_TIME)
    assert times.merge_adjacent_spans([early, middle, late]) == [
        Span(at("01:00"), at("03:00")),
        late,
    ]


def test_amount_and_percent_formatting_matches_python(spark):
    rng = Random(1)
    values = [
        0.0,
        0.005,
        0.125,
        0.375,
        2.675,
        -0.001,
        0.995,
        999.999,
        5e-05,
        -5e-05,
        1e15 + 0.125,
        1.234567890123e18,
    ]
    for limit in (10**3, 10**8, 10**17):
        values += [rng.randrange(-limit, limit) / 10**scale for scale in (3, 5) * 300]
    formatted_df = frame(spark, "x double", zip(values)).select(
        "x", text.format_amount("x"), text.format_percent("x")
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        (value, f"{value:,.2f}", f"{value:.4f}%") for value in values
    ]


@pytest.mark.parametrize("size", [0, 1, 7, 64, 1023])
def test_bisect_counts_bounds_at_or_below_value(spark, size):
    bounds = sorted(Random(size).choices(range(1, 99), k=size))
    result_df = bisect(
        spark.range(100),
        "passed",
        from_json(lit(str(bounds)), "array<bigint>"),
        size,
        col("id"),
    )
    assert [row.passed for row in result_df.collect()] == [
        bisect_right(bounds, value) for value in range(100)
    ]
    assert all(
        line.lstrip(" +-").startswith("*")
        for line in physical_plan(result_df).splitlines()
    )
