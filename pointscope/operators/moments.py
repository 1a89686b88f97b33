"""Centroid and spread of squared distances, kept up to date without rereading old rows.

The spread of squared distances is taken around the centroid, and the centroid moves with every new
row. So each part of the data keeps its central moments: with ``u`` and ``v`` the distances to the
part's own mean in each coordinate and ``q = u^2 + v^2``, these are the sums of ``u^2``, ``v^2``,
``uv``, ``qu`` and ``qv``, the mean of ``q`` and the sum of its squared deviations. Moving a part to
another centre is then a polynomial in the shift, so parts of any size merge exactly, in any order.
All terms are central, which keeps their digits however far the readings lie from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.runtime import join_summary

#: Columns of a part beside its key.
MOMENTS = ["readings", "x_mean", "y_mean", "uu", "vv", "uv", "qu", "qv", "q_mean", "q_dev"]


def central_moments(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """The moments of every group of ``by`` (a null key is a group of its own)."""
    means = df.groupBy(*by).agg(F.count(F.lit(1)).alias("readings"), F.avg(x).alias("x_mean"), F.avg(y).alias("y_mean"))
    u, v = F.col(x) - F.col("x_mean"), F.col(y) - F.col("y_mean")
    apart = join_summary(df, means, list(by)).select(*by, u.alias("u"), v.alias("v"), (u * u + v * v).alias("q"))
    products = {"uu": "u * u", "vv": "v * v", "uv": "u * v", "qu": "q * u", "qv": "q * v"}
    sums = [F.sum(F.expr(product)).alias(name) for name, product in products.items()]
    moments = apart.groupBy(*by).agg(*sums, F.avg("q").alias("q_mean"), (F.var_pop("q") * F.count("q")).alias("q_dev"))
    return join_summary(moments, means, list(by)).select(*by, *MOMENTS)


def merge_moments(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group from any number of parts with the columns :data:`MOMENTS`."""
    n = F.col("readings")
    whole = parts.groupBy(*by).agg(
        F.sum(n).alias("n_all"), (F.sum(n * F.col("x_mean")) / F.sum(n)).alias("x_all"), (F.sum(n * F.col("y_mean")) / F.sum(n)).alias("y_all")
    )
    # a and b: how far the part's mean lies from the common one; r: the square of that distance.
    moved = join_summary(parts, whole, list(by)).withColumns({"a": F.col("x_mean") - F.col("x_all"), "b": F.col("y_mean") - F.col("y_all")})
    moved = moved.withColumn("r", F.expr("a * a + b * b"))
    shifted = {
        "uu": "uu + readings * a * a",
        "vv": "vv + readings * b * b",
        "uv": "uv + readings * a * b",
        "qu": "qu + readings * a * (q_mean + r) + 2 * (a * uu + b * uv)",
        "qv": "qv + readings * b * (q_mean + r) + 2 * (a * uv + b * vv)",
        "q_part": "q_mean + r",
        "q_dev": "q_dev + 4 * (a * qu + b * qv) + 4 * (a * a * uu + 2 * a * b * uv + b * b * vv)",
    }
    moved = moved.select(*by, "readings", "n_all", "x_all", "y_all", *[F.expr(e).alias(name) for name, e in shifted.items()])
    level = moved.groupBy(*by).agg((F.sum(n * F.col("q_part")) / F.sum(n)).alias("q_all"))
    both = join_summary(moved, level, list(by)).withColumn("q_dev", F.expr("q_dev + readings * (q_part - q_all) * (q_part - q_all)"))
    firsts = {"n_all": "readings", "x_all": "x_mean", "y_all": "y_mean", "q_all": "q_mean"}
    merged = both.groupBy(*by).agg(
        *[F.first(c).alias(name) for c, name in firsts.items()], *[F.sum(c).alias(c) for c in ("uu", "vv", "uv", "qu", "qv", "q_dev")]
    )
    return merged.select(*by, *MOMENTS)


def spread_from_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """``readings``, the centroid, and mean and population deviation of squared distances to it."""
    deviation = F.sqrt(F.greatest(F.col("q_dev"), F.lit(0.0)) / F.col("readings"))
    return moments.select(*by, "readings", "x_mean", "y_mean", F.col("q_mean").alias("mean_d2"), deviation.alias("std_d2"))
