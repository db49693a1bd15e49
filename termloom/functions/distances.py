"""Distances between sparse vectors, computed from their dot product and squared norms.

With these three sums, only the terms common to both vectors need to be joined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.weights import normalize_weight

# Metric names as they appear in results and snapshot file names.
COSINE = "Cosine_Similarity"
EUCLIDEAN = "Euclidean"
METRICS = (COSINE, EUCLIDEAN)

NOISE_FLOOR = 1e-6


def cosine_distance(
    dot: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Return 1 minus the cosine similarity, or 1 if either vector is all zeros."""
    return 1 - normalize_weight(
        dot, F.sqrt(left_squared_norm) * F.sqrt(right_squared_norm)
    )


def squared_distance(
    dot: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Return the squared Euclidean distance."""
    return F.greatest(left_squared_norm + right_squared_norm - 2 * dot, F.lit(0.0))


def euclidean_distance(
    dot: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(squared_distance(dot, left_squared_norm, right_squared_norm))


def zero_if_negligible(distance: Column) -> Column:
    """Zero out distances below ``NOISE_FLOOR``, so identical vectors report exactly 0 despite rounding error."""
    return F.when(distance < NOISE_FLOOR, 0.0).otherwise(distance)


def cost_to_distance() -> Column:
    """Convert a row's ``cost`` to a distance according to its ``metric``."""
    return zero_if_negligible(F.expr(f"IF(metric = '{COSINE}', cost, sqrt(cost))"))
