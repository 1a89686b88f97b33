"""Min-max scaling with saved bounds, globally, within groups, and per array position.

Global bounds are a one-row aggregate, computed in one pass (all columns together) and kept
on the driver as plain floats, so the scaling itself is a projection with literals that Spark
compiles into the scan's pipeline. Per-group bounds are a per-group aggregate joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pointscope.functions.numeric import is_finite, scaled, unscaled
from pointscope.runtime import join_summary


@dataclass(frozen=True)
class Bounds:
    """Saved per-column ``(lo, hi)`` bounds; ``None`` bounds mean the column had no value."""

    values: Mapping[str, tuple[float | None, float | None]]

    def lo(self, c: str) -> float | None:
        return self.values[c][0]

    def hi(self, c: str) -> float | None:
        return self.values[c][1]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Long form, one row per column: ``(column, lo, hi)`` — the table that is saved."""
        schema = StructType(
            [StructField("column", StringType(), False), StructField("lo", DoubleType()), StructField("hi", DoubleType())]
        )
        return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in self.values.items()], schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Bounds:
        return cls({r["column"]: (r["lo"], r["hi"]) for r in df.collect()})


def column_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of ``<col>_min`` and ``<col>_max`` over each column's finite values.

    NaN and infinities are ignored; a column without a finite value gives null bounds. All
    columns are aggregated in a single pass with partial aggregation per task.
    """
    aggs = []
    for c in cols:
        v = F.when(is_finite(c), F.col(c))
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    return df.agg(*aggs)


def fit_bounds(df: DataFrame, cols: Sequence[str]) -> Bounds:
    """Compute :func:`column_bounds` and bring its single row to the driver."""
    row = column_bounds(df, cols).first()
    return Bounds({c: (row[f"{c}_min"], row[f"{c}_max"]) for c in cols})


def min_max_scale(
    df: DataFrame,
    cols: Sequence[str],
    bounds: Bounds | None = None,
    suffix: str = "",
) -> tuple[DataFrame, Bounds]:
    """Scale ``cols`` into ``[0, 1]``: ``(v - lo) / (hi - lo)``, 0.0 where ``hi = lo``.

    With ``suffix`` empty the columns are replaced in place; otherwise ``<col><suffix>`` is
    added. Pass saved ``bounds`` to scale new data the same way (values may then leave
    ``[0, 1]``). Returns the frame and the bounds needed to undo the scaling.
    """
    if bounds is None:
        bounds = fit_bounds(df, cols)
    new = {f"{c}{suffix}": scaled(c, bounds.lo(c), bounds.hi(c)) for c in cols}
    return df.withColumns(new), bounds


def min_max_unscale(df: DataFrame, cols: Sequence[str], bounds: Bounds, suffix: str = "") -> DataFrame:
    """Restore scaled columns with the saved bounds (never the bounds of ``df`` itself).

    ``<col><suffix>`` is read and ``<col>`` is written; a zero-range column restores to its
    lower bound. Other columns, such as flags, are left alone.
    """
    return df.withColumns({c: unscaled(f"{c}{suffix}", bounds.lo(c), bounds.hi(c)) for c in cols})


def group_bounds(df: DataFrame, cols: Sequence[str], by: Sequence[str], extra: Sequence = ()) -> DataFrame:
    """Per group: ``<col>_min`` and ``<col>_max`` (partial aggregation, so hot groups are cheap).

    ``extra`` adds more aggregate columns to the same pass.
    """
    aggs = list(extra)
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(*by).agg(*aggs)


def scale_within_groups(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], suffix: str = "_scaled"
) -> DataFrame:
    """Min-max scale each column within each group of ``by`` (a null key is its own group)."""
    b = group_bounds(df, cols, by)
    joined = join_summary(df, b, list(by))
    new = {f"{c}{suffix}": scaled(c, F.col(f"{c}_min"), F.col(f"{c}_max")) for c in cols}
    return joined.withColumns(new).drop(*[f"{c}_{s}" for c in cols for s in ("min", "max")])


def array_bounds(df: DataFrame, col: str, dims: int) -> tuple[list[float], list[float]]:
    """Per-position minimum and maximum of a fixed-length array column, in one pass."""
    aggs = []
    for i in range(dims):
        aggs += [F.min(F.col(col)[i]).alias(f"lo{i}"), F.max(F.col(col)[i]).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [row[f"lo{i}"] for i in range(dims)], [row[f"hi{i}"] for i in range(dims)]


def scale_array(df: DataFrame, col: str, lo: Sequence[float], hi: Sequence[float], out: str | None = None) -> DataFrame:
    """Min-max scale every position of an array column with per-position bounds."""
    out = out or col
    items = [scaled(F.col(col)[i], float(lo[i]), float(hi[i])) for i in range(len(lo))]
    return df.withColumn(out, F.array(*items))
