"""The typed feed of readings (``points``): one row per delivery of a reading.

A reading can be delivered more than once with the same ``point_id`` and the same values but
a later ``arrived_at``, and a few rows are exact copies. Jobs that measure positions use
*readings*: rows whose coordinates are non-null and finite, each ``point_id`` once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscope.functions.numeric import is_finite


def readings(
    points: DataFrame,
    coords: Sequence[str] = ("x", "y"),
    keep: Sequence[str] = ("source_id",),
    id_col: str = "point_id",
    extra: Sequence[Column] = (),
    time_col: str = "arrived_at",
) -> DataFrame:
    """Usable readings: each ``id_col`` once, as its first delivery, kept when ``coords`` are
    non-null and finite.

    Repeats of a reading normally carry the same values; taking the earliest delivery makes
    the choice deterministic even when they do not. The de-duplication is a hash aggregation
    on the id with partial aggregation first, which spreads evenly whatever the source skew;
    only the needed columns are read from the scan. ``extra`` adds aggregates over a
    reading's deliveries, such as its first arrival.
    """
    values = [*keep, *coords]
    cols = list(dict.fromkeys([id_col, time_col, *values]))
    if extra:
        cols = list(points.columns)
    one = points.select(*cols).groupBy(id_col).agg(*_first_values(values, time_col), *extra)
    cond = None
    for c in coords:
        cond = is_finite(c) if cond is None else cond & is_finite(c)
    return one.where(cond)


def _first_values(cols: Sequence[str], time_col: str) -> list[Column]:
    """``min_by(c, time)`` per column: each column's value on the earliest row.

    Separate fixed-width aggregates (rather than one over a struct) let Spark use a hash
    aggregation instead of sorting every row by id. Rows tied on the time are exact copies,
    so the columns come from one delivery.
    """
    return [F.min_by(F.col(c), F.col(time_col)).alias(c) for c in cols]


def first_deliveries(points: DataFrame, id_col: str = "point_id", time_col: str = "arrived_at") -> DataFrame:
    """One row per id: the delivery with the earliest ``time_col`` (all columns kept).

    A hash aggregation with partial aggregation in every task, so no reading's rows have to
    be sorted or gathered into one place.
    """
    others = [c for c in points.columns if c not in (id_col, time_col)]
    agg = points.groupBy(id_col).agg(F.min(time_col).alias(time_col), *_first_values(others, time_col))
    return agg.select(*points.columns)
