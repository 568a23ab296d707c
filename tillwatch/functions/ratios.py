"""Arithmetic helpers that safely handle nulls and division by zero."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Dollar sums below this magnitude are floating-point rounding error from offsetting entries.
MONEY_EPSILON = 1e-6


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the fractional quotient, or ``default`` if the denominator is zero or either operand is null."""
    ratio = F.try_divide(numerator, denominator)
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def relative_change(
    new: ColumnOrName, old: ColumnOrName, *, unchanged_is_zero: bool = False
) -> Column:
    """Return ``(new - old) / old``. If both are 0, the result is null unless ``unchanged_is_zero`` is set."""
    change = as_column(new) - as_column(old)
    ratio = safe_ratio(change, old)
    return F.when(change == 0, 0.0).otherwise(ratio) if unchanged_is_zero else ratio


def signed_total(
    *, minus: Iterable[ColumnOrName] = (), plus: Iterable[ColumnOrName] = ()
) -> Column:
    """Add the ``plus`` amounts and subtract the ``minus`` amounts; the result is null if any amount is null."""
    return reduce(
        add, [*(F.negative(amount) for amount in minus), *map(as_column, plus)]
    )


def snap_to_zero(dollars: ColumnOrName) -> Column:
    """Replace amounts within ``MONEY_EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(dollars) < MONEY_EPSILON, 0.0).otherwise(as_column(dollars))


def money_sum(dollars: ColumnOrName) -> Column:
    """Sum a group's non-null amounts, returning exactly 0 if they cancel out and null if there are none."""
    return snap_to_zero(F.sum(dollars))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Aggregate to the ratio of two monetary sums, which weights large entries more than a mean of ratios does."""
    return safe_ratio(money_sum(numerator), money_sum(denominator))


def to_cents(dollars: ColumnOrName) -> Column:
    """Convert dollars to integer cents, rounding the decimal representation half away from zero."""
    return (as_column(dollars).cast("decimal(18, 2)") * 100).cast("long")
