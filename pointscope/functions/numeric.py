"""Numeric column expressions: finiteness, scaling, squared distance and bin indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite; never null itself.

    Spark orders NaN above every number, so ``abs(v) < inf`` rejects NaN and both
    infinities in one comparison; a null comparison becomes false.
    """
    return F.coalesce(F.abs(_col(c)) < F.lit(_INF), F.lit(False))


def normalize_zero(c: Column | str) -> Column:
    """Map -0.0 to 0.0 so that both zeros count as one value in distinct counts and sketches."""
    c = _col(c)
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def scaled(c: Column | str, lo: Column | float, hi: Column | float) -> Column:
    """Min-max scale: ``(v - lo) / (hi - lo)``, and 0.0 when the range is zero.

    Branching on ``hi = lo`` keeps a constant column finite (0.0) instead of dividing by zero,
    which raises under ANSI mode.
    """
    c = _col(c)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(hi == lo, F.lit(0.0)).otherwise((c - lo) / (hi - lo))


def unscaled(c: Column | str, lo: Column | float, hi: Column | float) -> Column:
    """Inverse of :func:`scaled` with saved bounds: ``v * (hi - lo) + lo``."""
    c = _col(c)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return c * (hi - lo) + lo


def squared_distance(a: Sequence[Column | str], b: Sequence[Column | str]) -> Column:
    """Sum over coordinates of ``(a_i - b_i)^2``; the square root is never taken."""
    if len(a) != len(b):
        raise ValueError("coordinate lists differ in length")
    total = None
    for ai, bi in zip(a, b):
        d = _col(ai) - _col(bi)
        term = d * d
        total = term if total is None else total + term
    return total


def bin_index(v: Column | str, lo: Column | float, hi: Column | float, bins: int) -> Column:
    """Equal-width bin of ``v`` over ``[lo, hi]`` in ``0 .. bins-1``.

    ``least(floor((v - lo) / (hi - lo) * bins), bins - 1)`` puts the maximum in the last bin
    (``width_bucket`` would put it in an overflow bin); a zero range gives bin 0.
    """
    v = _col(v)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(bins)))
    return (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(raw, F.lit(bins - 1)).cast("int"))
        .cast("int")
    )
