"""Fixed-point encoding of doubles as 64-bit integers, so that running sums can be subtracted exactly.

Subtracting floating-point running sums loses precision and depends on partitioning, and one very large value
corrupts every later result. Integer sums avoid these problems. Each value is scaled to units of 1e-12 and split
into as many integer parts as needed to keep their sums from overflowing, usually one or two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

SCALE_FACTOR = 1e12

# A long has 63 magnitude bits. Two are reserved as headroom for carries and for subtracting two sums.
_USABLE_BITS = 61
# Magnitudes are scaled by this factor before summing so that a sum of finite doubles cannot overflow.
_MAGNITUDE_SCALE = 1e-30


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true unless the value is null, NaN or infinite."""
    return f"abs(DOUBLE({value})) < DOUBLE('Infinity')"


def magnitude_sql(value: str) -> str:
    """Return SQL for a value's scaled magnitude, whose sum is the ``size`` argument of :meth:`FixedPoint.fitting`."""
    return f"IF({is_finite_sql(value)}, abs(DOUBLE({value})) * {_MAGNITUDE_SCALE}D, 0D)"


@dataclass(frozen=True)
class FixedPoint:
    """A fixed-point encoding as integer parts, most significant first. Part ``i`` has weight ``2 ** shifts[i]``."""

    shifts: tuple[int, ...]

    @classmethod
    def fitting(cls, num_rows: int, size: float | None) -> FixedPoint:
        """Choose the fewest parts that can sum ``num_rows`` values of total magnitude ``size`` without overflow."""
        required_bits = (
            math.ceil(math.log2(size) + math.log2(SCALE_FACTOR / _MAGNITUDE_SCALE))
            if size
            else 0
        )
        bits_per_part = _USABLE_BITS - num_rows.bit_length()
        return cls((*range(required_bits - _USABLE_BITS, 0, -bits_per_part), 0))

    def split_sql(self, value: str) -> list[str]:
        """Return a SQL expression for each integer part of ``value``; all parts are 0 if it is null or non-finite.

        Each lower part is the value rounded to that part's precision, minus the higher parts. Scaling by powers of
        two is exact, so the parts recombine to the same fixed-point value regardless of the split.
        """
        finite_value = f"coalesce(IF({is_finite_sql(value)}, {value}, NULL), 0D)"
        scaled = {
            shift: f"rint({finite_value} * {math.ldexp(SCALE_FACTOR, -shift)!r}D)"
            for shift in self.shifts
        }
        lower_parts = (
            f"{scaled[shift]} - {scaled[prev_shift]} * {2.0 ** (prev_shift - shift)!r}D"
            for prev_shift, shift in pairwise(self.shifts)
        )
        # On whole numbers, floor casts to BIGINT without an overflow check, which the split makes unnecessary.
        return [f"floor({part})" for part in (scaled[self.shifts[0]], *lower_parts)]

    def join_sql(self, part_sums: Sequence[str], divisor: str = "1") -> str:
        """Return SQL that decodes the per-part sums to a double and divides by ``divisor``; null if the divisor is 0."""
        max_shift = self.shifts[0]
        lower_terms = (
            f" + {part} * {2.0 ** (shift - max_shift)!r}D"
            for part, shift in zip(part_sums[1:], self.shifts[1:])
        )
        return f"try_divide({part_sums[0]}{''.join(lower_terms)}, {divisor} * {math.ldexp(SCALE_FACTOR, -max_shift)!r}D)"
