"""Column expressions shared across the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores and distances to nine decimal places: floating-point error in a distributed sum
# depends on summation order and must not affect tie-breaking.
COMPARISON_SCALE = 1e9


def round_for_comparison(value: Column | str) -> Column:
    """Return a sort key that compares values rounded to nine decimal places."""
    return F.rint(
        (F.col(value) if isinstance(value, str) else value) * COMPARISON_SCALE
    )


def at_least(value: Column | str, threshold: float) -> Column:
    """Check ``value >= threshold`` after rounding both to nine decimal places."""
    return round_for_comparison(value) >= round(threshold * COMPARISON_SCALE)


def once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated only once per row. The result must be used as a top-level column.

    Spark inlines a plain projection into every filter that references it, but does not inline generators.
    """
    return F.explode(F.array(value))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent 128-bit hash. The rows must be distinct."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), *columns)) for salt in range(2))
    )
