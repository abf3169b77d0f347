"""K-means clustering of symbols by their daily profiles, to find those that trade at similar hours of the day."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, zip_with

from tickloom.functions.columns import array_sum
from tickloom.operators.rhythm import HOURS_PER_DAY
from tickloom.plans.ordered import take_top_n
from tickloom.plans.passes import run_concurrently
from tickloom.plans.scratch import materialize


def compute_daily_profiles(trades: DataFrame, min_trades: int) -> DataFrame:
    """Compute the fraction of trades in each hour of the day (``profile``) for symbols with at least ``min_trades``."""
    fractions_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(HOURS_PER_DAY)
    )
    return (
        trades.select("symbol", F.hour("currenttimestamp").alias("hour"))
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"), expr(f"array({fractions_sql})").alias("profile")
        )
        .filter(col("trades") >= min_trades)
    )


def _assign_clusters(profiles: DataFrame, k: int, n_init: int) -> DataFrame:
    """Add a ``group`` from the best of ``n_init`` k-means runs, as one run can leave a cluster empty or fit poorly."""
    k = len(profiles.select("profile").distinct().take(k))
    if k < 2:
        return profiles.withColumn("group", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=k + 1,
            maxIter=200,
            tol=1e-5,
            predictionCol="group",
        )
        model = kmeans.fit(vectors)
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
            seed,
            model,
        )

    *_, best_model = min(
        run_concurrently(
            profiles.sparkSession, *(partial(fit, seed) for seed in range(n_init))
        )
    )
    return best_model.transform(vectors).drop("features")


def symbol_activity_clusters(
    trades: DataFrame, k: int = 4, min_trades: int = 20, n_init: int = 3
) -> DataFrame:
    """Return each symbol's ``cluster_id``, ordered by each cluster's first symbol, and squared distance to centroid."""
    assignments = _assign_clusters(
        materialize(compute_daily_profiles(trades, min_trades)), k, n_init
    )
    means = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    centroids = assignments.groupBy("group").agg(
        F.min("symbol").alias("first"), expr(f"array({means})").alias("centre")
    )
    ranked_centroids = take_top_n(centroids, ["first"], k)
    squared_diffs = zip_with(
        "profile", "centre", lambda fraction, mean: (fraction - mean) ** 2
    )
    return assignments.join(broadcast(ranked_centroids), "group").select(
        "symbol",
        "trades",
        col("place").alias("cluster_id"),
        array_sum(squared_diffs).alias("squared_distance"),
    )
