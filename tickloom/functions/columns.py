"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    transform,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53 bits of precision."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally only for rows matching ``condition``, returning 0 instead of null."""
    return zeroifnull(
        F.sum(value if condition is None else when(condition, to_column(value)))
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant or has under three rows."""
    is_defined = (
        (count(left) >= 3) & (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    )
    # The built-in corr() raises on a constant series in ANSI mode.
    return when(
        is_defined,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a ``select`` so that it is evaluated once per row.

    Predicate pushdown inlines a plain expression into every downstream filter that references it, but Spark never
    pushes those filters past a generator.
    """
    return explode(array(value))


def let_bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` references it.

    Unlike :func:`evaluate_once`, this can be nested in any expression.
    """
    return transform(array(value), lambda bound: use(bound))[0]
