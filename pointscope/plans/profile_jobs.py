"""Profiles of the source-cluster residuals and of scaled positions (histograms and grids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import profiles
from pointscope.operators.profiles import equal_width_histogram
from pointscope.plans.common import GRID_BINS, HISTOGRAM_BINS, scaled_readings
from pointscope.plans.outlier_jobs import source_flags, source_residuals


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 equal-width bins of squared residuals to source centroids, empty bins included."""
    return equal_width_histogram(source_residuals(spark, data_dir), "d2", HISTOGRAM_BINS)


def histogram_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-bin histogram of squared residuals per source, over that source's own range."""
    h = equal_width_histogram(source_residuals(spark, data_dir), "d2", HISTOGRAM_BINS, by=["source_id"])
    return h.select("source_id", "bin", "lower", "upper", "count")


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per cell of a 20 x 20 grid over scaled x and y, per source."""
    s, _ = scaled_readings(spark, data_dir)
    return profiles.scatter_grid(s, "x_s", "y_s", ["source_id"], GRID_BINS)


def grid_by_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per 20 x 20 cell, split by the 5-deviation source flag."""
    f = source_flags(spark, data_dir)
    return profiles.scatter_grid(f, "x_s", "y_s", ["outlier"], GRID_BINS)
