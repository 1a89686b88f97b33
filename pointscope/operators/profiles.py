"""Profiles: equal-width histograms and grid counts (the data behind distance and scatter plots).

Both return counts, never points, so their size does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.functions.numeric import bin_index
from pointscope.runtime import Summary, join_summary


def equal_width_histogram(
    df: DataFrame, value: str, bins: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Equal-width histogram of ``value`` over ``[min, max]`` (per group of ``by``, if given).

    One row per group and bin ``0 .. bins-1``, empty bins included: ``bin``, ``lower``,
    ``upper`` and ``count``. The maximum lands in the last bin; a zero range puts every value
    in bin 0. The counting is one aggregation by ``(group, bin)``; the full set of bins is
    generated from the per-group bounds (one row per group, each expanded into ``bins`` rows),
    so no join against the points is needed beyond the size-checked bounds lookup.
    """
    by = list(by)
    if by:
        rng = Summary(df.groupBy(*by).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi")))
        binned = rng.join_to(df.select(*by, value), by)
        bounds, groups = rng.df, rng.rows
    else:
        row = df.agg(F.min(value).alias("__lo"), F.max(value).alias("__hi")).first()
        binned = df.select(value, F.lit(row["__lo"]).cast("double").alias("__lo"), F.lit(row["__hi"]).cast("double").alias("__hi"))
        bounds = df.sparkSession.createDataFrame([(row["__lo"], row["__hi"])], "__lo double, __hi double")
        groups = 1
    counts = binned.groupBy(*by, bin_index(value, F.col("__lo"), F.col("__hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    grid = bounds.select(*by, "__lo", "__hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).select(
        *by,
        "bin",
        (F.col("__lo") + F.col("bin") * width).alias("lower"),
        (F.col("__lo") + (F.col("bin") + 1) * width).alias("upper"),
    )
    keys = [*by, "bin"]
    out = join_summary(grid, counts, keys, how="left", rows=groups * bins)
    return out.select(*by, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def scatter_grid(
    df: DataFrame, x: str, y: str, labels: Sequence[str] = (), bins: int = 20, count_col: str = "points"
) -> DataFrame:
    """Counts per occupied cell of a ``bins x bins`` grid over scaled ``x`` and ``y`` in [0, 1].

    ``x_bin = min(floor(x * bins), bins - 1)``, likewise ``y_bin``; one row per occupied
    ``(x_bin, y_bin, *labels)``. Empty cells do not appear.
    """
    return df.groupBy(
        bin_index(x, 0.0, 1.0, bins).alias("x_bin"), bin_index(y, 0.0, 1.0, bins).alias("y_bin"), *labels
    ).agg(F.count(F.lit(1)).alias(count_col))


def residual_histogram(df: DataFrame, cols: Sequence[str], by: Sequence[str], bins: int = 100) -> DataFrame:
    """Equal-width histogram of squared distances to cluster centroids (the distance plot's data)."""
    from pointscope.operators.outliers import centroid_residuals

    return equal_width_histogram(centroid_residuals(df, cols, by), "d2", bins)
