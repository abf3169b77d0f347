"""Joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.plans.ordered import Ordering, running_max, row_tiebreaker
from tickloom.plans.slices import Slices

_BYTES_PER_FIELD = 16


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def _estimate_field_bytes(name: str, dtype: str) -> Column:
    if dtype in ("string", "binary"):
        return _BYTES_PER_FIELD + zeroifnull(octet_length(name))
    return _BYTES_PER_FIELD * (
        1 + zeroifnull(array_size(name)) if dtype.startswith("array") else lit(1)
    )


def _estimate_file_bytes(df: DataFrame) -> float:
    """Return the larger of the source file size and the plan's estimate, or infinity if not a single file scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    if sources.size() != 1 or sources.head().nodeName() != "LogicalRelation":
        return inf
    return max(int(node.stats().sizeInBytes()) for node in (plan, sources.head()))


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size of ``df`` is at most ``max_bytes`` (default: the broadcast threshold).

    Columns must be flat or numeric arrays. Skips scanning the data if the total source file size is within both
    ``max_bytes`` and the session's broadcast threshold.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    limit = threshold if max_bytes is None else max_bytes
    if limit <= 0:
        return False
    if _estimate_file_bytes(df) <= min(limit, threshold):
        return True
    row_bytes = sum(
        (_estimate_field_bytes(name, dtype) for name, dtype in df.dtypes),
        lit(0).cast("long"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str,
) -> DataFrame:
    """Equi-join with salting, splitting each key's rows in ``df`` across tasks in proportion to their count.

    ``salt_by`` distinguishes rows with the same join key. Each lookup row is replicated to every slice its key
    spans, normally just one unless the key is hot. ``how`` must be ``inner`` or one of the left join types.
    """
    if how in ("left_semi", "left_anti"):
        # Spark would push semi and anti joins below the repartition, causing a second shuffle.
        flagged = salted_join(
            df,
            lookup_df.select(*keys, lit(True).alias("_found")).distinct(),
            keys,
            salt_by,
            "left",
        )
        return flagged.filter(col("_found").isNull() == (how == "left_anti")).drop(
            "_found"
        )
    salted_key = [*keys, xxhash64(salt_by)]
    slices = Slices.over(df, salted_key, df.count())
    left = slices.assign(df, "_salt", salted_key).repartitionById(slices.count, "_salt")
    salt_ranges = slices.assign(lookup_df, "_first", [*keys, lit(-(2**63))])
    salt_ranges = slices.assign(salt_ranges, "_last", [*keys, lit(2**63 - 1)])
    replicated = salt_ranges.withColumn(
        "_salt", explode(sequence("_first", "_last"))
    ).drop("_first", "_last")
    right = replicated.repartitionById(slices.count, "_salt")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` passes :func:`fits_broadcast`, otherwise :func:`salted_join`.

    ``lookup_df`` is read twice, so it should be materialized or cached.
    """
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    *,
    probe_time: ColumnOrName,
    event_time: ColumnOrName,
    best: Column,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the maximum ``best`` over same-key events at or before each probe's time.

    Both sides are unioned into one timeline, which avoids a many-to-many join and splits hot keys by time. Probes
    must be distinct; events may contain duplicates. ``like`` is a cheaper DataFrame to sample in place of ``probes``.
    """
    event_rows = events.select(
        *by,
        to_column(event_time).alias("_at"),
        lit(False).alias("_probe"),
        best.alias("_event"),
    )

    def build_timeline(probe_df: DataFrame) -> DataFrame:
        probe_rows = probe_df.withColumns(
            {"_at": to_column(probe_time), "_probe": lit(True)}
        )
        return probe_rows.unionByName(event_rows, allowMissingColumns=True)

    timeline = build_timeline(probes)
    ordering = Ordering(
        timeline,
        ["_at", "_probe"],
        by,
        spread=[row_tiebreaker(timeline)],
        merge_copies=True,
        like=None if like is None else build_timeline(like),
    )
    return (
        ordering.running(**{name: running_max("_event")})
        .filter("_probe")
        .select(*probes.columns, name)
    )
