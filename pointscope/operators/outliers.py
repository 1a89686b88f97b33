"""Centroids, squared residuals and the outlier rule.

For a point ``p`` in a cluster of ``s`` points with centroid ``c``::

    d2(p)     = sum over coordinates of (p - c)^2        (squared, never rooted)
    m, sd     = mean and population std of d2 over the cluster (the point counts itself)
    threshold = m + n_stdev * sd
    outlier   = 1 if d2(p) > threshold and sd > 1e-9 * m else 0

The second condition guards clusters whose points are all equal: ``stddev_pop`` is then
exactly 0 while the mean can round just below the common value, which would flag every
point. No z-score in a cluster of ``s`` points exceeds ``sqrt(s - 1)``, so at 5 deviations a
cluster needs at least 27 points to flag anything.

Every stage is a per-cluster aggregate (partial aggregation in each task, so a cluster holding
a third of the rows costs no more than any other) joined back to the points through a
size-checked broadcast. No per-point Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscope.functions.numeric import squared_distance
from pointscope.runtime import Summary, join_summary

#: Relative spread below which a cluster is treated as having no spread at all.
MIN_RELATIVE_SPREAD = 1e-9


def cluster_centroids(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], count_col: str | None = "readings", suffix: str = "_mean"
) -> DataFrame:
    """Per cluster: the mean of each coordinate (``<col><suffix>``) and optionally the count."""
    aggs = [F.avg(c).alias(f"{c}{suffix}") for c in cols]
    if count_col:
        aggs = [F.count(F.lit(1)).alias(count_col), *aggs]
    return df.groupBy(*by).agg(*aggs)


def centroid_residuals(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    d2_col: str = "d2",
    keep_centroid: bool = False,
    centroids: Summary | None = None,
) -> DataFrame:
    """Add ``d2``: squared distance from each row to the mean of its cluster (itself included).

    The centroids are computed once, materialised, counted and joined back (broadcast when
    within the row limit). A null cluster key is a cluster of its own. ``centroids`` reuses
    means already computed over the same rows (columns ``by`` and ``cols``).
    """
    if centroids is None:
        cent = Summary(cluster_centroids(df, cols, by, count_col=None, suffix="__c"))
        joined = cent.join_to(df, list(by))
    else:
        means = centroids.df.select(*by, *[F.col(c).alias(f"{c}__c") for c in cols])
        joined = join_summary(df, means, list(by), rows=centroids.rows)
    out = joined.withColumn(d2_col, squared_distance(list(cols), [f"{c}__c" for c in cols]))
    if not keep_centroid:
        out = out.drop(*[f"{c}__c" for c in cols])
    return out


def residual_stats(residuals: DataFrame, by: Sequence[str], d2_col: str = "d2") -> DataFrame:
    """Per cluster: ``readings``, ``mean_d2`` and population ``std_d2`` of the squared residuals."""
    return residuals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(d2_col).alias("mean_d2"),
        F.stddev_pop(d2_col).alias("std_d2"),
    )


def outlier_flag(d2: Column, mean: Column, std: Column, n_stdev: float) -> Column:
    """The strict one-sided rule, as an int 0/1, with the zero-spread guard."""
    threshold = mean + F.lit(float(n_stdev)) * std
    return F.when((d2 > threshold) & (std > F.lit(MIN_RELATIVE_SPREAD) * mean), F.lit(1)).otherwise(F.lit(0))


def with_residual_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], d2_col: str = "d2", centroids: Summary | None = None
) -> DataFrame:
    """Rows with ``d2`` plus their cluster's ``readings``, ``mean_d2`` and ``std_d2``."""
    res = centroid_residuals(df, cols, by, d2_col, centroids=centroids)
    stats = Summary(residual_stats(res, by, d2_col))
    return stats.join_to(res, list(by))


def flag_outliers(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    n_stdev: float = 5.0,
    d2_col: str = "d2",
    centroids: Summary | None = None,
) -> DataFrame:
    """Add ``d2``, ``threshold`` and ``outlier`` to every row; all rows are kept.

    ``centroids`` reuses per-cluster means already computed over the same rows.
    """
    st = with_residual_stats(df, cols, by, d2_col, centroids=centroids)
    return st.withColumns(
        {
            "threshold": F.col("mean_d2") + F.lit(float(n_stdev)) * F.col("std_d2"),
            "outlier": outlier_flag(F.col(d2_col), F.col("mean_d2"), F.col("std_d2"), n_stdev),
        }
    ).drop("readings", "mean_d2", "std_d2")


def flag_outliers_at(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], levels: Sequence[float], d2_col: str = "d2"
) -> DataFrame:
    """Flags at several thresholds from one set of statistics: ``outlier_<n>`` per level."""
    st = with_residual_stats(df, cols, by, d2_col)
    flags = {
        f"outlier_{_level_name(n)}": outlier_flag(F.col(d2_col), F.col("mean_d2"), F.col("std_d2"), n) for n in levels
    }
    return st.withColumns(flags)


def zscores(df: DataFrame, cols: Sequence[str], by: Sequence[str], d2_col: str = "d2") -> DataFrame:
    """Add ``z = (d2 - mean) / std``, defined only where the cluster has spread."""
    st = with_residual_stats(df, cols, by, d2_col)
    has_spread = F.col("std_d2") > F.lit(MIN_RELATIVE_SPREAD) * F.col("mean_d2")
    return st.withColumn("z", F.when(has_spread, (F.col(d2_col) - F.col("mean_d2")) / F.col("std_d2")))


def _level_name(n: float) -> str:
    return str(int(n)) if float(n).is_integer() else str(n).replace(".", "_")
