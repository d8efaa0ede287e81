"""Banding and ratio expressions used by the feature-derivation steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed temperature bands in degrees Celsius: (0,15] (15,25] (25,35] (35,50].
TEMPERATURE_BANDS = [(0, 15, "Cold"), (15, 25, "Moderate"), (25, 35, "Warm"), (35, 50, "Hot")]
# Right-closed rainfall bands in millimetres: (0,50] (50,100] (100,200] (200,500].
RAINFALL_BANDS = [(0, 50, "Low"), (50, 100, "Medium"), (100, 200, "High"), (200, 500, "Very High")]
# Left-closed temperature bands with an open top band: <15, <25, <35, anything else.
OPEN_TEMPERATURE_BANDS = [(15, "Cold"), (25, "Moderate"), (35, "Warm")]
OPEN_TEMPERATURE_TOP = "Hot"


def right_closed_band(c: Column, bands: list[tuple[float, float, str]]) -> Column:
    """Label of the (low, high] interval holding c; null outside all of them or for null."""
    expr = None
    for low, high, label in bands:
        cond = (c > F.lit(low)) & (c <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def left_closed_open_band(c: Column, bands: list[tuple[float, str]], top: str) -> Column:
    """Label of the first band with c < bound; ``top`` otherwise, null included."""
    expr = None
    for bound, label in bands:
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
