"""Range-partition rows into slices of roughly equal size with fixed boundaries.

``repartitionByRange`` resamples on every evaluation, so two branches of a plan can assign the same row to
different partitions. Here the boundaries are sampled once and embedded as constants. The sample affects only
partition balance, never the results.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, sort_array, struct, when
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import ColumnOrName, to_column, evaluate_once

ROWS_PER_SLICE = 2_000_000
# The boundaries are sent to every task, so past this limit the slices grow instead and their sorts spill to disk.
MAX_SLICES = 32_768
SAMPLE_PER_SLICE = 128
MAX_SAMPLE_SIZE = 1_000_000


def _key(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(to_column(column).alias(f"k{i}") for i, column in enumerate(columns))
    )


def bisect(
    rows: DataFrame, name: str, bounds: Column, size: int, value: Column
) -> DataFrame:
    """Add column ``name`` with the number of ``bounds`` less than or equal to ``value``, using binary search.

    ``bounds`` must be a constant array of ``size`` ascending values. Each search step is a separate projection:
    a loop would fall back to interpreted execution, and a single expression would grow with the number of bounds.
    """
    search_df = rows.withColumns({"_sought": value, name: lit(0)})
    for stride in (1 << bit for bit in reversed(range(max(size, 1).bit_length()))):
        should_advance = get(bounds, col(name) + (stride - 1)) <= col("_sought")
        next_index = col(name) + when(should_advance, stride).otherwise(0)
        search_df = search_df.withColumn(
            name, next_index if stride > 1 else evaluate_once(next_index)
        )
    return search_df.drop("_sought")


@dataclass(frozen=True)
class Slices:
    """``count`` consecutive range partitions of a sort key, defined by a constant array of boundaries.

    ``crowded`` indicates skew: a single key value fills at least one slice, so more key columns are needed to
    split it.
    """

    bounds: Column
    count: int
    crowded: bool

    @classmethod
    def over(
        cls, rows: DataFrame, key: Sequence[ColumnOrName], row_count: int
    ) -> "Slices":
        """Compute the boundaries by sampling up to roughly ``MAX_SAMPLE_SIZE`` of the ``row_count`` rows."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        target_slices = min(max(cores, ceil(row_count / ROWS_PER_SLICE)), MAX_SLICES)
        fraction = min(
            target_slices * SAMPLE_PER_SLICE, MAX_SAMPLE_SIZE, row_count
        ) / max(row_count, 1)
        keys = rows.select(_key(key).alias("key")).select("key.*")
        sample = keys.sample(fraction, seed=0).toArrow()
        sample = sample.sort_by(
            [(name, "ascending") for name in keys.columns], null_placement="at_start"
        )

        num_slices = max(min(target_slices, len(sample)), 1)
        split_points = sample.take(
            np.arange(1, num_slices) * len(sample) // num_slices
        ).to_pylist()
        bounds = from_json(
            lit(json.dumps(split_points, default=str)), ArrayType(keys.schema)
        )
        return cls(
            sort_array(bounds),
            num_slices,
            any(left == right for left, right in pairwise(split_points)),
        )

    def assign(
        self, rows: DataFrame, name: str, key: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add column ``name`` with the 0-based index of the slice that contains each row's key."""
        return bisect(rows, name, self.bounds, self.count - 1, _key(key))

    def group_at_end(self, index: Column, names: Sequence[str]) -> Column:
        """Return the leading fields of the upper boundary of slice ``index``, aliased to ``names``."""
        return struct(
            *(
                get(self.bounds, index)[f"k{i}"].alias(name)
                for i, name in enumerate(names)
            )
        )
