"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import sample_data_dir
from tickloom.queries import exploration, feeds
from tickloom.sources.schemas import table_path


@pytest.fixture(params=["sf0.1", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("_folder")
        else sample_data_dir(request.param)
    )


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def assert_quantile(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_volume_quantiles(spark, folder):
    trades = read_pandas_table(folder, "historical_trades")
    volumes = {
        symbol: group.to_numpy()
        for symbol, group in trades.groupby("symbol").trade_volume
    }
    actual = exploration.approx_volume_quantiles(spark, folder).collect()
    assert sorted(row.symbol for row in actual) == sorted(volumes)
    for row in actual:
        values = volumes[row.symbol]
        assert (row.n, row.min_volume, row.max_volume) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (25, 50, 75, 99):
            assert_quantile(values, row[f"p{percentile}"], percentile / 100)


def test_lorenz_curves(spark, folder):
    trades = read_pandas_table(folder, "historical_trades").query("trade_volume >= 0")
    volumes = {
        symbol: np.sort(group)
        for symbol, group in trades.groupby("symbol").trade_volume
        if group.sum() > 0
    }
    curves = (
        exploration.approx_lorenz_curve(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("trade_percent")
    )
    assert set(curves.symbol) == set(volumes)
    for symbol, curve in curves.groupby("symbol"):
        values = volumes[symbol]
        shares = curve.volume_share.to_numpy()
        exact = np.interp(
            np.arange(1, 101) * len(values) / 100,
            np.arange(len(values) + 1),
            np.r_[0, values.cumsum()],
        )
        assert list(curve.trade_percent) == list(range(1, 101)) and set(
            curve.trades
        ) == {len(values)}
        assert np.abs(shares - exact / values.sum()).max() <= 0.0055
        assert shares[0] >= 0 and (np.diff(shares) >= 0).all() and shares[-1] == 1


def test_feed_latency(spark, folder):
    hourly_latencies = {}
    for feed in ("trade", "quote"):
        ticks = (
            read_pandas_table(folder, f"{feed}_ticks")
            .drop_duplicates("seq")
            .dropna(subset=f"{feed}_time")
        )
        latencies = (
            (ticks.received_at - ticks[f"{feed}_time"])
            / pd.Timedelta(microseconds=1)
            / 1000
        )
        hourly_latencies |= {
            (feed, hour): group.to_numpy()
            for hour, group in latencies.groupby(ticks.received_at.dt.floor("h"))
        }
    actual = feeds.approx_feed_latency(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(hourly_latencies)
    for row in actual:
        latencies, target_ms = (
            hourly_latencies[row[:2]],
            {"trade": 100, "quote": 50}[row.feed],
        )
        assert (row.n, row.slow_count, row.max_ms) == (
            len(latencies),
            (latencies >= target_ms).sum(),
            latencies.max(),
        )
        assert_quantile(latencies, row.p50_ms, 0.5)
        assert_quantile(latencies, row.p99_ms, 0.99)


def test_distinct_trades(spark, folder):
    ticks = read_pandas_table(folder, "trade_ticks").dropna(subset="trade_time")
    ticks_by_period = {
        (grain, start): group
        for grain, freq in (("hour", "h"), ("day", "D"))
        for start, group in ticks.groupby(ticks.trade_time.dt.floor(freq))
    }
    if len(ticks):
        ticks_by_period["all", ticks.trade_time.min().floor("D")] = ticks
    actual = feeds.approx_distinct_trades(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(ticks_by_period)
    for row in actual:
        group = ticks_by_period[row[:2]]
        assert row.deliveries == len(group)
        assert row.distinct_trades == pytest.approx(
            group.trade_id.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_symbols == pytest.approx(
            group.symbol.nunique(), rel=0.05, abs=2
        )
