"""Improve core utilization through concurrent actions, repartitioning and reuse of generated code."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that small stages do not leave cores idle.

    Waits for all actions and raises the first error in argument order. Each inherits the caller's job group.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_to_all_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition input with few partitions, such as one file or topic partition, before expensive processing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def with_parameters(rows: DataFrame, **values: float) -> DataFrame:
    """Add constant columns for parameters that change between iterations of a model fit.

    A plain literal is inlined into the generated code, forcing recompilation and JIT warm-up on every iteration.
    Values read from a constant array are passed as data, so the compiled code is reused.
    """
    fields = ", ".join(
        f"CAST('{value!r}' AS DOUBLE) AS {name}" for name, value in values.items()
    )
    return rows.select("*", expr(f"inline(array(struct({fields})))"))
