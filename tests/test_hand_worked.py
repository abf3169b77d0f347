"""Operator tests using ten trades on window boundaries, with hand-calculated expected results."""

import pytest

from tests.support import assert_rows_equal, at, frame
from tickloom.operators import (
    activity,
    concentration,
    distributions,
    profiles,
    quantiles,
    rhythm,
    rollups,
    timeline,
)
from tickloom.sources.schemas import TRADE_SCHEMA

CLOCK = at("12:30:45")
TRADE_ROWS = [
    ("t01", "AAA", 100.0, at("05:59:59.999")),
    ("t02", "AAA", 10.0, at("06:00:00")),
    ("t03", "BBB", 40.0, at("06:30:00")),
    ("t04", "AAA", 20.0, at("11:30:44.999")),
    ("t05", "AAA", 30.0, at("11:30:45")),
    ("t06", "BBB", 50.0, at("11:59:59.999")),
    ("t07", "AAA", 5.0, at("12:00:00")),
    ("t08", "AAA", 15.0, at("12:29:59.999")),
    ("t09", "AAA", 25.0, at("12:30:00")),
    ("t10", "CCC", 705.0, at("12:45:00")),
]


@pytest.fixture(scope="module")
def trades(spark):
    return frame(spark, TRADE_SCHEMA, TRADE_ROWS)


def collect_column_by_id(df, column_name):
    return [row[column_name] for row in sorted(df.collect())]


def test_last_hour_rollup_covers_last_complete_hour(trades):
    assert_rows_equal(
        rollups.last_hour_rollup(trades, CLOCK),
        [("AAA", at("11:00"), 2, 50.0), ("BBB", at("11:00"), 1, 50.0)],
    )


def test_six_hour_totals_exclude_current_partial_hour(trades):
    assert_rows_equal(
        rollups.recent_totals(rollups.hourly_rollup(trades), CLOCK),
        [("AAA", 3, 60.0), ("BBB", 2, 90.0)],
    )


def test_flatten_series_restores_hourly_rollups(trades):
    hourly_df = rollups.hourly_rollup(trades)
    assert_rows_equal(
        rollups.flatten_series(rollups.hourly_series(hourly_df, CLOCK, 6)),
        rollups.filter_recent_hours(hourly_df, CLOCK, 6),
    )


def test_unknown_symbol_has_zero_trades(trades):
    assert_rows_equal(
        activity.count_recent_trades(trades, ["AAA", "aaa"], CLOCK, 30),
        [("AAA", 2), ("aaa", 0)],
    )


def test_trailing_hour_includes_start_boundary_and_future_trades(trades):
    assert_rows_equal(
        activity.top_volumes(trades, CLOCK, 10**10),
        [(1, "CCC", 705.0), (2, "AAA", 75.0), (3, "BBB", 50.0)],
    )


def test_summary_statistics(trades):
    volume_stats_df = profiles.describe_trades(trades).filter(
        "column_name = 'trade_volume'"
    )
    assert_rows_equal(
        volume_stats_df,
        [("trade_volume", 10, 100.0, 214.320632, 5.0, 16.25, 27.5, 47.5, 705.0)],
        tolerance=1e-8,
    )


def test_histogram_includes_upper_bound_and_empty_bins(trades):
    assert_rows_equal(
        distributions.histogram(trades, "trade_volume", bins=5),
        [
            (0, 5, 145, 9),
            (1, 145, 285, 0),
            (2, 285, 425, 0),
            (3, 425, 565, 0),
            (4, 565, 705, 1),
        ],
    )


def test_single_distinct_value_has_histogram_but_no_density(trades):
    single_trade_df = trades.filter("symbol = 'CCC'")
    assert_rows_equal(
        distributions.histogram(single_trade_df, "trade_volume", bins=2),
        [(0, 704.5, 705, 0), (1, 705, 705.5, 1)],
    )
    assert distributions.density(single_trade_df, "trade_volume").isEmpty()


def test_density_at_minimum_volume(trades):
    first_point = (
        distributions.density(trades, "trade_volume").filter("grid_index = 0").first()
    )
    assert (first_point.x, first_point.density) == pytest.approx((5, 0.002554001))


def test_box_plot_whiskers_end_at_trades_within_iqr_fences(trades):
    assert_rows_equal(
        quantiles.volume_box_stats(trades).filter("symbol = 'AAA'"),
        [("AAA", 12.5, 20, 27.5, 5, 30)],
    )
    assert collect_column_by_id(quantiles.volume_outliers(trades), "trade_id") == [
        "t01"
    ]


def test_resample_volume_includes_minutes_without_trades(trades):
    volume_by_minute = dict(timeline.resample_volume(trades).collect())
    assert (
        len(volume_by_minute),
        sum(map(bool, volume_by_minute.values())),
        volume_by_minute[at("11:30")],
    ) == (407, 9, 50)


def test_interarrival_times_are_computed_across_symbols(trades):
    expected_gaps = [
        None,
        0.001,
        1800,
        18044.999,
        0.001,
        1754.999,
        0.001,
        1799.999,
        0.001,
        900,
    ]
    assert (
        collect_column_by_id(timeline.with_interarrival(trades), "time_diff")
        == expected_gaps
    )


def test_rolling_mean_spans_slices_smaller_than_window(trades):
    means = collect_column_by_id(timeline.with_rolling_mean(trades, 3), "rolling_mean")
    assert means == [
        None,
        None,
        *(volume / 3 for volume in (150, 70, 90, 100, 85, 70, 45, 745)),
    ]


def test_pareto_cutoff_is_first_index_strictly_above_share(trades):
    assert_rows_equal(concentration.pareto_cutoff(trades), [(10, 1, 10.0, 2)])
    assert_rows_equal(
        concentration.pareto_cutoff(trades, share=0.805), [(10, 2, 20.0, 3)]
    )


def test_volume_shares_are_null_when_total_is_zero(spark):
    zero_total_df = frame(
        spark, TRADE_SCHEMA, [("a", "AAA", -1.0, CLOCK), ("b", "AAA", 1.0, CLOCK)]
    )
    assert_rows_equal(
        concentration.lorenz_curve(zero_total_df),
        [("AAA", 1, 0.5, None), ("AAA", 2, 1.0, None)],
    )
    assert_rows_equal(
        concentration.pareto_cutoff(zero_total_df), [(2, None, None, None)]
    )


def test_burst_spans_multiple_hours_and_ends_at_one_second_gap(spark):
    start = at("09:59:59.5")
    step = at("00:00:00.999999") - at("00:00")
    timestamps = [start + step * i for i in range(7300)]
    timestamps.append(timestamps[-1] + (at("00:00:01") - at("00:00")))
    bursts_df = rhythm.trade_bursts(
        frame(spark, TRADE_SCHEMA, [(str(ts), "AAA", 1.0, ts) for ts in timestamps])
    )
    assert_rows_equal(bursts_df, [("AAA", start, timestamps[-2], 7300, 7300.0)])
