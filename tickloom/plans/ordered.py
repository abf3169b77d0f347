"""Running totals, ranks and previous values over groups of any size, up to a whole table.

A standard window processes each group in one task. Here the rows are range-partitioned into balanced slices, so
a large group spans many tasks while small groups share one. Each task evaluates the window locally and merges in
an offset: the same group's aggregate over earlier slices. Only groups at a slice boundary need an offset, so the
offset table has at most two rows for each of at most ``MAX_SLICES`` slices, and is safe to aggregate in one task
and to broadcast. The rows themselves are shuffled once.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    from_json,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.plans.scratch import materialize
from tickloom.plans.slices import Slices

_SLICE = "_slice"
_GROUP = "_group"
_MAX_SINGLE_TASK_ROWS = 10_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window aggregate over a group, by default up to and including the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _CUMULATIVE_FRAME

    def before(self) -> "Measure":
        """Return the same aggregate over the preceding rows only."""
        return replace(self, frame=_PRECEDING_FRAME)

    def overall(self) -> "Measure":
        """Return the same aggregate over all rows of the group."""
        return replace(self, frame=_UNBOUNDED_FRAME)


class PartialSum(NamedTuple):
    """A group's sum in one slice (``own``) and over earlier slices, or all slices if overall (``outside``)."""

    outside: Column
    own: Column


def running_sum(value: ColumnOrName) -> Measure:
    """Return a running sum that is 0 until the first non-null value."""
    return Measure(
        to_column(value),
        F.sum,
        lambda offset, local_sum: zeroifnull(offset) + zeroifnull(local_sum),
    )


def row_count() -> Measure:
    """Return a running row count, which is the 1-based row number within the group."""
    return running_sum(lit(1))


def running_count_if(condition: Column) -> Measure:
    """Return a running count of the rows that match ``condition``."""
    return running_sum(when(condition, 1))


def running_max(value: ColumnOrName) -> Measure:
    """Return a running maximum. For a struct that starts with the sort key, this is the latest non-null value."""
    return Measure(to_column(value), F.max, greatest)


def row_tiebreaker(rows: DataFrame) -> Column:
    """Hash all columns so that rows with the same sort key can be split across partitions."""
    return xxhash64(*rows.columns)


class Ordering:
    """Distributed window operations over groups in ascending ``order``. Negate a number to sort it descending.

    The constructor runs two small jobs to sample the sort key. ``rows`` is evaluated more than once, so
    materialize it first if the key is a floating-point sum, whose last digit may differ between evaluations.

    Args:
        by: Grouping columns. If empty, the whole table is one group.
        spread: Tiebreaker columns that allow rows with equal ``order`` values to be split across tasks.
        merge_copies: Whether identical rows may be deduplicated when there are too many for one task.
        like: A cheaper DataFrame to sample in place of ``rows``, such as the same rows before deduplication.
        size: Approximate row count, if known. Avoids a count job.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        by: Sequence[str] = (),
        *,
        spread: Sequence[ColumnOrName] = (),
        merge_copies: bool = False,
        like: DataFrame | None = None,
        size: int | None = None,
    ):
        sample_source = rows if like is None else like
        size = sample_source.count() if size is None else size
        # The key prefix is usually enough, and avoids reading the tiebreaker columns to assign a slice.
        key = [*by, order[0]]
        full_key = [*by, *order, *spread]
        slices = Slices.over(sample_source, key, size)
        if slices.crowded and len(full_key) > len(key):
            key = full_key
            slices = Slices.over(sample_source, full_key, size)
        if slices.crowded and merge_copies:
            rows = rows.distinct()
        self._columns = rows.columns
        self._rows = slices.assign(rows, _SLICE, key)
        self._order = list(order)
        self._by = list(by)
        self._slices = slices

    def running(self, **measures: Measure) -> DataFrame:
        """Add one column per measure, named after its keyword argument.

        The partitions of the result follow the sort order.
        """
        return self._scan(self._rows, measures, self._remainders(measures))

    def trailing(self, window_size: int, **aggregates: Column) -> DataFrame:
        """Add rolling aggregates over the last ``window_size`` rows of each group, including the current row.

        The last rows of each slice are replicated to later slices whose windows overlap them. No other row is
        shuffled twice.
        """
        reverse_window = Window.partitionBy(_SLICE).orderBy(
            *(to_column(key).desc() for key in (*self._by, *self._order))
        )
        tail_rows = self._rows.withColumn(
            "_back", row_number().over(reverse_window)
        ).filter(col("_back") < window_size)
        tail_rows = materialize(tail_rows.drop("_back"))
        num_slices = self._slices.count
        tail_counts = dict(tail_rows.groupBy(_SLICE).count().collect())
        cumulative_counts = list(
            accumulate(tail_counts.get(slice_id, 0) for slice_id in range(num_slices))
        )
        # If the next slice has too few rows to fill a window, the overlap extends into the slices after it.
        last_targets = [
            min(bisect_left(cumulative_counts, total + window_size - 1), num_slices - 1)
            for total in cumulative_counts
        ]
        target_slices = sequence(
            col(_SLICE) + 1,
            from_json(lit(str(last_targets)), "array<int>")[col(_SLICE)],
        )
        overlap_rows = tail_rows.filter(col(_SLICE) < num_slices - 1).withColumn(
            _SLICE, explode(target_slices)
        )
        rows = self._rows.unionByName(
            overlap_rows.withColumn("_lent", lit(True)), allowMissingColumns=True
        )
        window = (
            Window.partitionBy(_SLICE, *self._by)
            .orderBy(*self._order)
            .rowsBetween(1 - window_size, 0)
        )
        windowed = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return (
            rows.repartitionById(num_slices, _SLICE)
            .withColumns(windowed)
            .filter("_lent IS NULL")
            .drop(_SLICE, "_lent")
        )

    def search(
        self, slice_predicate: Callable[..., Column], **measures: Measure
    ) -> DataFrame:
        """Like :meth:`running`, but prune slices before the shuffle and sort when only a few rows are needed.

        For each slice of a large group, ``slice_predicate`` receives one :class:`PartialSum` per measure, by keyword,
        and returns whether the slice could contain a target row. The result has at least the rows of those slices.
        """
        offsets = self._remainders(measures)
        partial_sums = {
            name: PartialSum(zeroifnull(f"_outside_{name}"), col(f"_piece_{name}"))
            for name in measures
        }
        excluded_slices = offsets.filter(~slice_predicate(**partial_sums))
        return self._scan(
            self._join(self._rows, excluded_slices, "left_anti"), measures, offsets
        )

    def at_places(self, target_ranks: Callable[[Column], Column]) -> DataFrame:
        """Return rows whose 1-based ``place`` is in the array ``target_ranks(n)``, where ``n`` is the group size."""

        def contains_target_rank(place: PartialSum, n: PartialSum) -> Column:
            return exists(
                target_ranks(n.outside),
                lambda rank: (rank - place.outside).between(1, place.own),
            )

        candidates = self.search(
            contains_target_rank, place=row_count(), n=row_count().overall()
        )
        return candidates.filter(array_contains(target_ranks(col("n")), col("place")))

    def _group(self) -> Column:
        """Return the grouping key. Without ``by``, this is an expression that is true for every row."""
        return struct(*self._by) if self._by else col(_SLICE) >= 0

    def _remainders(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Compute per-slice partial aggregates and offsets for each group at a slice boundary."""
        rows = self._rows.filter(
            reduce(or_, (measure.value.isNotNull() for measure in measures.values()))
        )
        # A slice whose values are all null still needs its offset, so enumerate every slice.
        slice_ids = rows.sparkSession.range(self._slices.count, numPartitions=1)
        all_slices = slice_ids.select(col("id").cast("int").alias(_SLICE))
        group = placeholder_group = self._group()
        if self._by:
            boundary_groups = array(
                *(
                    self._slices.group_at_end(col(_SLICE) - lag, self._by)
                    for lag in (0, 1)
                )
            )
            rows = rows.filter(array_contains(boundary_groups, group))
            placeholder_group = explode(boundary_groups)
        values = (measure.value.alias(name) for name, measure in measures.items())
        partials = (
            rows.select(_SLICE, group.alias(_GROUP), *values)
            .unionByName(
                all_slices.select(_SLICE, placeholder_group.alias(_GROUP)),
                allowMissingColumns=True,
            )
            .groupBy(col(_SLICE).alias("_piece"), _GROUP)
            .agg(
                *(
                    measure.aggregate(col(name)).alias(f"_piece_{name}")
                    for name, measure in measures.items()
                )
            )
        )
        group_window = Window.partitionBy(_GROUP).orderBy("_piece")

        def compute_offset(name: str, measure: Measure) -> Column:
            offset_window = group_window.rowsBetween(
                *(
                    _UNBOUNDED_FRAME
                    if measure.frame == _UNBOUNDED_FRAME
                    else _PRECEDING_FRAME
                )
            )
            return measure.aggregate(col(f"_piece_{name}")).over(offset_window)

        return partials.withColumns(
            {
                f"_outside_{name}": compute_offset(name, measure)
                for name, measure in measures.items()
            }
        )

    def _join(self, rows: DataFrame, offsets: DataFrame, how: str) -> DataFrame:
        join_condition = (col(_SLICE) == col("_piece")) & (self._group() == col(_GROUP))
        return rows.join(broadcast(offsets), join_condition, how)

    def _scan(
        self, rows: DataFrame, measures: Mapping[str, Measure], offsets: DataFrame
    ) -> DataFrame:
        slice_window = Window.partitionBy(_SLICE, *self._by).orderBy(*self._order)
        local_aggregates = rows.repartitionById(self._slices.count, _SLICE).withColumns(
            {
                f"_own_{name}": measure.aggregate(measure.value).over(
                    slice_window.rowsBetween(*measure.frame)
                )
                for name, measure in measures.items()
            }
        )

        def merge_offset(name: str, measure: Measure) -> Column:
            offset = col(f"_outside_{name}")
            local_value = col(f"_own_{name}")
            # The offset of an overall measure already includes the current slice.
            return measure.merge(
                offset,
                (
                    when(offset.isNull(), local_value)
                    if measure.frame == _UNBOUNDED_FRAME
                    else local_value
                ),
            ).alias(name)

        return self._join(local_aggregates, offsets, "left").select(
            *self._columns,
            *(merge_offset(name, measure) for name, measure in measures.items()),
        )


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number in ascending ``order``, to a table of any size."""
    return Ordering(rows, order, by).running(place=row_count())


def take_top_n(rows: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with their rank as a leading ``place`` column.

    Rows are collected into a single task only when ``n`` is small.
    """
    if n < 0:
        raise ValueError(f"the number of places cannot be negative, got {n}")
    if n > _MAX_SINGLE_TASK_ROWS:
        ranked = with_row_number(materialize(rows), order).filter(col("place") <= n)
        return ranked.select(col("place").cast("int"), *rows.columns)
    entry = struct(struct(*order).alias("key"), struct(*rows.columns).alias("row"))
    return (
        rows.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
    )
