"""Classify trades as small, medium or whale using a Gaussian mixture model over log volume."""

from collections.abc import Sequence
from math import inf, log, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
)

from tickloom.functions.columns import sum_or_zero
from tickloom.plans.passes import with_parameters
from tickloom.plans.scratch import materialize

MIN_VARIANCE = 1e-6


class Tier(NamedTuple):
    """One component of the Gaussian mixture."""

    weight: float
    mean: float
    variance: float


INITIAL_TIERS = tuple(Tier(1 / 3, log(volume), 1.0) for volume in (100, 3000, 100_000))


def _with_tier_scores(volume_counts: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """For each tier ``k``, add ``offset<k>`` (deviation from the tier mean) and ``score<k>`` (log joint density)."""
    parameters = {}
    for k, tier in enumerate(tiers):
        log_peak = log(tier.weight) - log(tier.variance) / 2 if tier.weight else -inf
        parameters |= {
            f"height{k}": log_peak,
            f"mean{k}": tier.mean,
            f"variance{k}": tier.variance,
        }
    offsets = (f"x - mean{k} AS offset{k}" for k in range(len(tiers)))
    scores = (
        f"height{k} - offset{k} * offset{k} / (2 * variance{k}) AS score{k}"
        for k in range(len(tiers))
    )
    return (
        with_parameters(volume_counts, **parameters)
        .selectExpr("*", *offsets)
        .selectExpr("*", *scores)
    )


def _run_em_step(volume_counts: DataFrame, tiers: Sequence[Tier]) -> list[Tier]:
    """Run one expectation-maximisation step in a single pass. Moments are centred on the old means for precision."""
    tier_indices = range(len(tiers))
    moment_sums = (
        _with_tier_scores(volume_counts, tiers)
        .withColumn("top", greatest(*(f"score{k}" for k in tier_indices)))
        .selectExpr("*", *(f"exp(score{k} - top) AS odds{k}" for k in tier_indices))
        .selectExpr(
            "*", f"trades / ({' + '.join(f'odds{k}' for k in tier_indices)}) AS scale"
        )
        .selectExpr(
            *(
                f"array(sum(odds{k} * scale), sum(odds{k} * scale * offset{k}),"
                f" sum(odds{k} * scale * offset{k} * offset{k}))"
                for k in tier_indices
            )
        )
        .first()
    )
    total_count = sum(soft_count for soft_count, _, _ in moment_sums)

    def update_tier(
        tier: Tier, soft_count: float, offset_sum: float, square_sum: float
    ) -> Tier:
        if not soft_count:
            return tier._replace(weight=0.0)
        shift = offset_sum / soft_count
        return Tier(
            soft_count / total_count,
            tier.mean + shift,
            max(square_sum / soft_count - shift**2, MIN_VARIANCE),
        )

    return [update_tier(tier, *moments) for tier, moments in zip(tiers, moment_sums)]


def trade_size_tiers(
    trades: DataFrame,
    initial_tiers: Sequence[Tier] = INITIAL_TIERS,
    iterations: int = 20,
) -> DataFrame:
    """Fit the mixture to all positive volumes and aggregate trades by their most probable tier.

    Trades are pre-aggregated by volume so that each pass reads every distinct volume only once.
    """
    volume_counts = materialize(
        trades.filter(col("trade_volume") > 0)
        .groupBy("trade_volume")
        .agg(count("*").alias("trades"), F.log("trade_volume").alias("x"))
    )
    has_volumes = not volume_counts.isEmpty()
    tiers = initial_tiers
    for _ in range(iterations if has_volumes else 0):
        tiers = _run_em_step(volume_counts, tiers)

    scores = array(*(f"score{k}" for k in range(len(tiers))))
    summaries = [
        struct(
            lit(tier_id).alias("tier"),
            lit(tier.weight).alias("weight"),
            lit(tier.mean).alias("mean_log"),
            lit(sqrt(tier.variance)).alias("std_log"),
            sum_or_zero("trades", col("likeliest") == tier_id).alias("trade_count"),
            sum_or_zero(
                col("trades") * col("trade_volume"), col("likeliest") == tier_id
            ).alias("total_volume"),
        )
        for tier_id, tier in enumerate(tiers, start=1)
    ]
    return (
        _with_tier_scores(volume_counts, tiers)
        .withColumn("likeliest", array_position(scores, array_max(scores)))
        .agg(array(*summaries).alias("tiers"))
        .select(inline("tiers"))
        .filter(lit(has_volumes))
    )
