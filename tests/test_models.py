"""Tests that validate fitted models against single-machine reference fits and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal, at, sample_data_dir, frame
from tickloom.functions.times import HOUR
from tickloom.models import clusters, direction, forecast, normal_range, size_tiers
from tickloom.queries import models
from tickloom.sources.schemas import TRADE_SCHEMA, read_table, table_path


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table_name))


def fit_tiers_locally(volumes: np.ndarray) -> list[tuple]:
    x = np.log(volumes)[:, None]
    weights, means, variances = (
        np.full(3, 1 / 3),
        np.log([100.0, 3000.0, 100000.0]),
        np.ones(3),
    )

    def compute_log_scores() -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (
                np.log(weights)
                - np.log(variances) / 2
                - (x - means) ** 2 / (2 * variances)
            )

    for _ in range(20):
        responsibilities = np.exp(
            compute_log_scores() - compute_log_scores().max(axis=1, keepdims=True)
        )
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        for tier in np.flatnonzero(weights):
            means[tier] = np.average(x[:, 0], weights=responsibilities[:, tier])
            variances[tier] = max(
                np.average(
                    (x[:, 0] - means[tier]) ** 2, weights=responsibilities[:, tier]
                ),
                1e-6,
            )
    assigned_tiers = compute_log_scores().argmax(axis=1)
    return [
        (
            tier + 1,
            weights[tier],
            means[tier],
            variances[tier] ** 0.5,
            int(tier_mask.sum()),
            volumes[tier_mask].sum(),
        )
        for tier in range(3)
        for tier_mask in [assigned_tiers == tier]
    ]


def test_size_tiers_match_local_fit(spark, awkward_folder):
    volumes = (
        read_pandas_table(awkward_folder, "historical_trades")
        .query("trade_volume > 0")
        .trade_volume.to_numpy()
    )
    assert_rows_equal(
        models.trade_size_tiers(spark, awkward_folder),
        fit_tiers_locally(volumes),
        tolerance=1e-7,
    )


def test_empty_size_tiers_are_retained(spark):
    trades_df = frame(
        spark,
        TRADE_SCHEMA,
        [(trade_id, "AAA", 1e-250, at("10:00")) for trade_id in "abc"],
    )
    assert_rows_equal(
        size_tiers.trade_size_tiers(trades_df), fit_tiers_locally(np.full(3, 1e-250))
    )


@pytest.mark.parametrize("size", [19, 250_003])
@pytest.mark.parametrize(("mean", "reach"), [(250, 6), (0.7, 0.3)])
def test_volumes_at_exactly_three_sigma_are_retained_for_any_row_count(
    spark, size, mean, reach
):
    volume = when(
        col("id") < size // 9, mean + reach * (col("id") % 2 * 2 - 1)
    ).otherwise(mean)
    trades_df = spark.range(size).select(
        "id", lit("AAA").alias("symbol"), volume.cast("double").alias("trade_volume")
    )
    assert_rows_equal(
        normal_range.normal_volume_range(trades_df),
        [("AAA", 0, size, 0, mean - reach, mean, mean + reach)],
    )


def test_sigma_clipping_recomputes_bounds_from_remaining_trades(spark):
    volumes = [1.0] * 20 + [100.0, 10_000.0]
    trades_df = frame(
        spark,
        TRADE_SCHEMA,
        [(str(i), "AAA", volume, at("10:00")) for i, volume in enumerate(volumes)],
    )
    assert_rows_equal(
        normal_range.normal_volume_range(trades_df), [("AAA", 2, 20, 2, 1.0, 1.0, 1.0)]
    )


@pytest.mark.parametrize(("name", "allowed_error"), [("sf0.001", 1.1), ("sf0.1", 0.97)])
def test_forecast_holdout_error_is_within_allowed_ratio_of_mean_baseline(
    spark, name, allowed_error
):
    trades_pdf = read_pandas_table(sample_data_dir(name), "historical_trades")
    volumes = (
        trades_pdf.groupby([trades_pdf.currenttimestamp.dt.floor("h"), "symbol"])
        .trade_volume.sum()
        .unstack()
    )
    log_volumes = np.log1p(volumes.asfreq("h").fillna(0).clip(lower=0))
    train_symbols = volumes[:"2024-10-26"].dropna(axis=1, how="all").columns
    forecast_rows = models.hourly_volume_forecast(
        spark, sample_data_dir(name)
    ).collect()
    baselines = log_volumes[:"2024-10-26"].mean()
    expected = [
        (symbol, hour.to_pydatetime(), actual, baselines[symbol])
        for (hour, symbol), actual in log_volumes.loc["2024-10-27", train_symbols]
        .stack()
        .items()
    ]
    assert_rows_equal([row[:4] for row in forecast_rows], expected)
    actual, baseline, predicted = np.array([row[2:] for row in forecast_rows]).T
    assert predicted.min() >= 0
    assert np.linalg.norm(predicted - actual) <= allowed_error * np.linalg.norm(
        baseline - actual
    )


def test_forecast_has_no_data_leakage_from_forecast_day(spark):
    trades_df = read_table(spark, sample_data_dir("sf0.001"), "historical_trades")
    history_df = trades_df.where(
        col("currenttimestamp").cast("date") < models.FORECAST_DAY
    )
    full_forecast_df, history_forecast_df = (
        forecast.hourly_volume_forecast(df, models.FORECAST_DAY)
        for df in (trades_df, history_df)
    )
    assert_rows_equal(
        full_forecast_df.drop("actual"), history_forecast_df.drop("actual")
    )


def test_forecast_falls_back_to_mean_with_less_than_one_day_of_history(spark):
    trades_df = frame(
        spark,
        TRADE_SCHEMA,
        [
            ("a", "AAA", np.e - 1, at("20:30")),
            ("b", "NEW", 1.0, at("2024-01-02 01:00")),
        ],
    )
    result_df = forecast.hourly_volume_forecast(trades_df, date(2024, 1, 2))
    assert_rows_equal(
        result_df.select("symbol", "baseline", "predicted"), [("AAA", 0.25, 0.25)] * 24
    )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1"])
def test_clusters_converge_and_explain_profile_variance(spark, name):
    trades_pdf = read_pandas_table(sample_data_dir(name), "historical_trades")
    counts = pd.crosstab(trades_pdf.symbol, trades_pdf.currenttimestamp.dt.hour).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result_pdf = (
        models.symbol_activity_clusters(spark, sample_data_dir(name))
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert result_pdf.trades.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result_pdf.cluster_id.unique()) == [1, 2, 3, 4]

    centroids = profiles.groupby(result_pdf.cluster_id).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert result_pdf.squared_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result_pdf)), result_pdf.cluster_id - 1]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_id - 1).mean() >= 0.99
    assert (
        result_pdf.squared_distance.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("hours", "groups"), [([0] * 5, [1] * 5), ([3, 0, 3, 0, 0], [1, 2, 1, 2, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, hours, groups):
    rows = [
        (symbol, symbol, 1.0, at("00:00") + hour * HOUR)
        for symbol, hour in zip("ABCDE", hours)
    ]
    trades_df = frame(spark, TRADE_SCHEMA, rows)
    result_df = clusters.symbol_activity_clusters(trades_df, min_trades=1)
    assert_rows_equal(
        result_df,
        [(symbol, 1, cluster_id, 0.0) for symbol, cluster_id in zip("ABCDE", groups)],
    )


@pytest.mark.parametrize("name", ["sf0.01", "awkward"])
def test_direction_probabilities_match_local_fit(spark, awkward_folder, name):
    data_dir = awkward_folder if name == "awkward" else sample_data_dir(name)
    quotes_pdf = (
        read_pandas_table(data_dir, "quote_ticks")
        .drop_duplicates("seq")
        .dropna(subset=["symbol", "quote_time"])
        .query("bid_price > 0 and ask_price > 0 and bid_size > 0 and ask_size > 0")
        .sort_values(["quote_time", "seq"])
        .eval("mid = (bid_price + ask_price) / 2")
        .eval("imbalance = (bid_size - ask_size) / (bid_size + ask_size)")
    )
    next_quotes_pdf = (
        quotes_pdf.groupby("symbol")[["mid", "quote_time"]]
        .shift(-1)
        .add_prefix("next_")
    )
    moves_pdf = (
        quotes_pdf.join(next_quotes_pdf)
        .query("abs(next_mid - mid) > 1e-9 * mid")
        .eval("went_up = next_mid > mid")
    )
    train_pdf = moves_pdf[moves_pdf.next_quote_time < "2024-10-28"]
    holdout_pdf = moves_pdf[moves_pdf.quote_time >= "2024-10-28"]

    design_matrix = np.c_[np.ones(len(train_pdf)), train_pdf.imbalance]
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        weights += np.linalg.solve(
            design_matrix.T * (p * (1 - p)) @ design_matrix,
            design_matrix.T @ (train_pdf.went_up - p),
        )
    expected_pdf = holdout_pdf.assign(
        p_up=1 / (1 + np.exp(-weights[0] - weights[1] * holdout_pdf.imbalance))
    )
    result_df = models.price_direction_model(spark, data_dir)
    assert_rows_equal(
        result_df, expected_pdf[result_df.columns].itertuples(index=False)
    )


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(0.1, True), (0.2, True)],
        [(0.1, False), (0.2, False), (0.2, True), (0.3, True)],
        [(0.5, True), (0.5, False)],
    ],
    ids=["none", "one label", "separable", "constant"],
)
def test_logistic_regression_returns_null_without_unique_finite_fit(spark, examples):
    log_odds = direction.fit_logistic_regression(
        frame(spark, "x double, y boolean", examples), "x", "y"
    )
    assert spark.range(1).select(log_odds).first()[0] is None


@pytest.mark.parametrize(
    "query",
    [
        models.trade_size_tiers,
        models.hourly_volume_forecast,
        models.symbol_activity_clusters,
        models.price_direction_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
