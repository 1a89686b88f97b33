"""Bounds and scaling of readings: global, per source, and the inverse with saved bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.functions.numeric import normalize_zero
from pointscope.operators.outliers import cluster_centroids
from pointscope.operators.scaling import column_bounds as bounds_of
from pointscope.operators import scaling as scaling_ops
from pointscope.operators.scaling import group_bounds, scale_within_groups
from pointscope.plans.common import load_readings, points_table, scaled_readings


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global finite minimum and maximum of x, y and z over all rows (one row)."""
    return bounds_of(points_table(spark, data_dir, ["x", "y", "z"]), ["x", "y", "z"])


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings' x and y scaled into [0, 1], with the four bounds that undo it on every row."""
    s, b = scaled_readings(spark, data_dir, keep=(), suffix="_scaled")
    return s.select(
        "point_id",
        "x_scaled",
        "y_scaled",
        F.lit(b.lo("x")).cast("double").alias("x_min"),
        F.lit(b.hi("x")).cast("double").alias("x_max"),
        F.lit(b.lo("y")).cast("double").alias("y_min"),
        F.lit(b.hi("y")).cast("double").alias("y_max"),
    )


def min_max_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale readings, then restore x and y from the scaled values with the saved bounds."""
    s, b = scaled_readings(spark, data_dir, keep=(), suffix="_s")
    restored = scaling_ops.min_max_unscale(s.select("point_id", "x_s", "y_s"), ["x", "y"], b, suffix="_s")
    return restored.select("point_id", "x", "y")


def per_source_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings and the minimum and maximum of x and y (one partial aggregation)."""
    r = load_readings(spark, data_dir, persist=False)
    counts = F.count(F.lit(1)).alias("readings")
    return group_bounds(r, ["x", "y"], ["source_id"], extra=[counts]).select(
        "source_id", "readings", "x_min", "x_max", "y_min", "y_max"
    )


def source_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings and mean x and y in original units."""
    r = load_readings(spark, data_dir, persist=False)
    return cluster_centroids(r, ["x", "y"], ["source_id"], count_col="readings")


def scale_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """x and y min-max scaled within each source (a null source is its own group)."""
    r = load_readings(spark, data_dir)
    return scale_within_groups(r, ["x", "y"], ["source_id"]).select("point_id", "source_id", "x_scaled", "y_scaled")


def constant_range_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose readings hold one value in x or in y (zero range when scaling per source)."""
    r = load_readings(spark, data_dir, persist=False)
    per = r.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
    )
    coords = F.explode(
        F.array(
            F.struct(F.lit("x").alias("coord"), (F.col("x_lo") == F.col("x_hi")).alias("flat"), F.col("x_lo").alias("value")),
            F.struct(F.lit("y").alias("coord"), (F.col("y_lo") == F.col("y_hi")).alias("flat"), F.col("y_lo").alias("value")),
        )
    ).alias("c")
    return (
        per.select("source_id", "readings", coords)
        .where(F.col("c.flat"))
        .select("source_id", "c.coord", normalize_zero(F.col("c.value")).alias("value"), "readings")
    )
