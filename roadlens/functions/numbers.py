"""Exact decimal rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up on the exact fraction.

    The result is ``floor((2 * 10^places * n + d) / (2 * d)) / 10^places``:
    29/200 gives 0.15, where rounding the binary double 0.145 gives 0.14.
    The floor is exact because a non-integer quotient is at least ``1/(2d)``
    away from the next integer, far more than a double's error for any count
    below 10^12. Inputs are non-negative counts with ``d > 0``.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d))
    return (scaled / F.lit(scale)).cast("double")
