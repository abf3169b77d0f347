"""Predict the direction of the next price move from the imbalance between bid and ask sizes."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from tickloom.functions.prices import mid_price
from tickloom.functions.times import timestamp_ntz_literal
from tickloom.operators.market import with_previous_quote
from tickloom.operators.ticks import filter_tradable_quotes
from tickloom.plans.passes import with_parameters
from tickloom.plans.scratch import materialize

# The relative change in mid price must exceed this threshold to count as a move.
MIN_PRICE_MOVE = 1e-9

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so after a step this small the remaining error is lost in rounding.
_CONVERGENCE_TOLERANCE = 1e-7


def extract_price_moves(quote_ticks: DataFrame) -> DataFrame:
    """Return one row per quote followed by a move in its symbol's mid price, with size ``imbalance`` and direction."""
    quotes = filter_tradable_quotes(quote_ticks).filter(
        (col("bid_size") > 0) & (col("ask_size") > 0)
    )
    imbalance = (col("bid_size") - col("ask_size")) / (
        col("bid_size").cast("double") + col("ask_size")
    )
    features = quotes.withColumns(
        {"mid": mid_price("bid_price", "ask_price"), "imbalance": imbalance}
    )
    change = col("mid") - col("previous.mid")
    return (
        with_previous_quote(features, "mid", "imbalance")
        .filter(F.abs(change) > MIN_PRICE_MOVE * col("previous.mid"))
        .select(
            "previous.seq",
            "symbol",
            "previous.imbalance",
            (change > 0).alias("went_up"),
            "previous.quote_time",
            col("quote_time").alias("moved_at"),
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _compute_loss_and_newton_step(
    train_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood of ``y`` given ``x`` and the Newton step at ``weights``, in one pass."""
    x, y, log_odds, p = map(col, ("x", "y", "log_odds", "p"))
    curvature = p * (1 - p)
    loss = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds))) - y * log_odds
    total_loss, g0, g1, h00, h01, h11 = (
        with_parameters(train_df, intercept=float(weights[0]), slope=float(weights[1]))
        .withColumn("log_odds", col("intercept") + col("slope") * x)
        .withColumn("p", _sigmoid(log_odds))
        .agg(
            *map(
                F.sum,
                (loss, y - p, (y - p) * x, curvature, curvature * x, curvature * x * x),
            )
        )
        .first()
    )
    return (
        total_loss,
        np.linalg.lstsq([[h00, h01], [h01, h11]], [g0, g1], rcond=None)[0],
    )


def fit_logistic_regression(df: DataFrame, feature_col: str, label_col: str) -> Column:
    """Fit an unregularized logistic regression with an intercept, and return its log odds as a column expression.

    The expression is null if there is no unique finite fit, that is, if the two classes' feature ranges do not overlap.
    """
    ranges = (
        df.groupBy(label_col)
        .agg(F.min(feature_col).alias("low"), F.max(feature_col).alias("high"))
        .collect()
    )
    lows = [row.low for row in ranges]
    highs = [row.high for row in ranges]
    if len(ranges) < 2 or lows[0] >= highs[1] or lows[1] >= highs[0]:
        return lit(None).cast("double")
    x = (col(feature_col) - (max(highs) + min(lows)) / 2) / (max(highs) - min(lows))
    train_df = df.select(x.alias("x"), col(label_col).cast("double").alias("y"))

    weights = np.zeros(2)
    loss, step = _compute_loss_and_newton_step(train_df, weights)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE * (1 + np.abs(weights).max()):
            intercept, slope = map(float, weights + step)
            return intercept + slope * x
        next_loss, next_step = _compute_loss_and_newton_step(train_df, weights + step)
        if next_loss > loss * (1 + 1e-9):
            step = step / 2
        else:
            weights = weights + step
            loss = next_loss
            step = next_step
    raise ArithmeticError(
        f"the logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )


def price_direction_model(quote_ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on moves before the UTC ``cutoff``, and predict ``p_up`` for each later quote followed by a move."""
    moves = materialize(extract_price_moves(quote_ticks))
    log_odds = fit_logistic_regression(
        moves.filter(col("moved_at") < timestamp_ntz_literal(cutoff)),
        "imbalance",
        "went_up",
    )
    held_out = moves.filter(col("quote_time") >= timestamp_ntz_literal(cutoff))
    return held_out.select(
        "seq", "symbol", "imbalance", "went_up", _sigmoid(log_odds).alias("p_up")
    )
