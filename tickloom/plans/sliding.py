"""Sliding window sums that shuffle each row once, not once per window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence


def explode_sliding_windows(
    buckets: DataFrame, key: str, min_offset: int, max_offset: int
) -> DataFrame:
    """Replicate each row for every window offset (``ahead``) from ``min_offset`` to ``max_offset``, inclusive.

    ``buckets`` must have at most one row per key and time bucket, so the time range bounds even a hot key's size.
    Rows are repartitioned by key first, so aggregating by key and window needs no further shuffle.
    """
    return buckets.repartition(key).withColumn(
        "ahead", explode(sequence(lit(min_offset), lit(max_offset)))
    )
