"""Column expressions for counts, ratios and deterministic pseudorandom numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero; ``/`` would cast to double."""
    return F.call_function("div", _to_column(dividend), F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. The divisor must be positive."""
    return integer_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def choose_two(count: Column | str, result_type: str = "long") -> Column:
    """Compute ``n(n-1)/2``, halving the even factor first to avoid intermediate overflow."""
    n = _to_column(count).cast("long")
    return F.shiftright(n, 1).cast(result_type) * (n - 1).bitwiseOR(1)


def choose_three(count: Column | str) -> Column:
    """Compute ``n(n-1)(n-2)/6`` as a 38-digit integer, avoiding inexact decimal division."""
    n = _to_column(count).cast("long")
    product = F.lit(1).cast(WIDE_INTEGER_TYPE)
    for factor in (F.shiftright(n, 1), (n - 1).bitwiseOR(1), n - 2):
        product = product * F.when(
            factor % 3 == 0, integer_divide(factor, 3)
        ).otherwise(factor)
    return product


def powers_of_two_up_to(limit: Column) -> Column:
    """Return an array of the powers of two (1, 2, 4, ...) that do not exceed ``limit``."""
    powers = F.expr("transform(sequence(0, 62), bits -> shiftleft(1L, bits))")
    return F.filter(powers, lambda power: power <= limit)


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform pseudorandom number in [0, 1).

    Unlike ``rand``, the result is independent of row order, partitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
