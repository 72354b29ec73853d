"""Exact arithmetic on monetary amounts stored as doubles.

A floating-point sum depends on row order, so on a cluster it is nondeterministic and can round
to a different cent. This module treats amounts as decimals with 22 integer digits and 15
fractional digits, and rounds results once, half away from zero.

Unrepresentable values (NaN, infinity, or a magnitude of 1e22 or more) never fail a job and are never
clamped. Only the sums that include them become undefined: null as decimals, NaN after rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    rint,
    try_multiply,
    try_sum,
    when,
)

# One digit below Spark's maximum precision, so adding two values does not reduce the scale.
EXACT_DECIMAL_TYPE = "decimal(37,15)"
_DIGIT_GROUP_UNITS = (
    Decimal(10**12),
    Decimal(10**5),
    Decimal("0.01"),
    Decimal("1e-9"),
    Decimal("1e-15"),
)


def to_decimal(amount: Column) -> Column:
    """Cast an amount to `EXACT_DECIMAL_TYPE`, returning null if it cannot be represented."""
    return amount.try_cast(EXACT_DECIMAL_TYPE)


def exact_sum(amount: Column) -> Column:
    """Aggregate double amounts into an exact decimal sum, treating null as 0."""
    return from_digit_groups([F.sum(group) for group in to_digit_groups(amount)])


def to_digit_groups(amount: Column) -> list[Column]:
    """Split an amount into multiples of `_DIGIT_GROUP_UNITS`, which sum several times faster than wide decimals.

    Whole-cent amounts below 1e12 in magnitude skip the decimal cast. The most significant group is a
    double so it can propagate NaN; the others can be summed over half a trillion rows without overflow.
    """
    amount = coalesce(amount, lit(0.0))
    cents = rint(amount * 100)
    use_fast_path = (F.abs(amount) < 1e12) & (cents / 100 == amount)
    fast_groups = [0, (cents / 1e7).cast("long"), cents.cast("long") % 10**7, 0, 0]
    remainders = [
        to_decimal(amount),
        *(to_decimal(amount) % unit for unit in _DIGIT_GROUP_UNITS[:-1]),
    ]
    fallback_groups = [
        call_function("div", remainder, lit(unit))
        for remainder, unit in zip(remainders, _DIGIT_GROUP_UNITS)
    ]
    fallback_groups[0] = coalesce(fallback_groups[0], lit(float("nan")))
    return [
        when(use_fast_path, fast).otherwise(fallback)
        for fast, fallback in zip(fast_groups, fallback_groups)
    ]


def from_digit_groups(group_sums: Sequence[Column]) -> Column:
    """Reconstruct a decimal total from the per-group sums of `to_digit_groups`."""
    top, high, low, fine, finest = (
        to_decimal(coalesce(total, lit(0)).try_cast("long") * unit)
        for total, unit in zip(group_sums, _DIGIT_GROUP_UNITS)
    )
    use_fast_path = (group_sums[0] == 0) & (group_sums[3] == 0) & (group_sums[4] == 0)
    residual = when(use_fast_path, 0).otherwise(
        to_decimal(top + to_decimal(fine + finest))
    )
    return to_decimal(to_decimal(high + low) + residual)


def added(total: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum decimal totals, as an aggregate or over a `window`. Unlike `sum`, this propagates nulls."""
    aggregates = [F.count("*"), F.count(total), try_sum(total)]
    row_count, non_null_count, result = (
        aggregates if window is None else (agg.over(window) for agg in aggregates)
    )
    return to_decimal(when(row_count == 0, 0).when(non_null_count == row_count, result))


def multiply_exact(amount: Column, count: Column) -> Column:
    """Multiply a decimal amount by an integer exactly. Direct multiplication would reduce the scale to six."""
    fraction = amount % 1
    return to_decimal(
        to_decimal(try_multiply((amount - fraction).cast("decimal(22,0)"), count))
        + to_decimal(fraction * count)
    )


def round_to_cents(value: Column | str) -> Column:
    """Round a decimal to cents and cast it to double. Null becomes NaN."""
    return coalesce(F.round(value, 2).cast("double"), lit(float("nan")))


def rounded_sum(amount: Column) -> Column:
    """Aggregate amounts into an exact sum rounded to cents, or 0.0 if there are none."""
    return round_to_cents(exact_sum(amount))


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide a decimal `total` by `count` and round to cents. Truncating to half cents first makes the division exact."""
    return round_to_cents((total - total % (count * Decimal("0.005"))) / count)
