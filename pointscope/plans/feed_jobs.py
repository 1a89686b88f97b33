"""Jobs over the typed feed itself: cleaning, packing, ids, audits and the clean landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.operators.audits import late_arrivals, nonfinite_counts, quarantine_reason, redelivered, shared_coordinates
from pointscope.operators.cleaning import assemble_features, drop_incomplete, with_row_id
from pointscope.plans.common import POINT_COLUMNS, load_readings, points_table
from pointscope.runtime import work_path
from pointscope.sources.points import first_deliveries
from pointscope.sources.tables import read_table, write_table


def drop_incomplete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All points rows without a null in any column or a NaN coordinate (a pure filter)."""
    return drop_incomplete(points_table(spark, data_dir, POINT_COLUMNS))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's ``[x, y, z]`` as one array, skipping readings with a null or NaN value."""
    one = first_deliveries(points_table(spark, data_dir, ["point_id", "arrived_at", "x", "y", "z"]))
    return assemble_features(one, ["x", "y", "z"], keep=["point_id"])


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed CSV line with a unique 64-bit ``row_id``."""
    lines = read_table(spark, data_dir, "point_lines", ["file_name", "line_no", "received_at", "line"])
    return with_row_id(lines)


def nonfinite_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings and, per coordinate, readings with null, NaN or infinite values."""
    pts = points_table(spark, data_dir, ["point_id", "source_id", "arrived_at", "x", "y", "z"])
    return nonfinite_counts(pts, ["x", "y", "z"], ["source_id"])


def late_points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day taken: readings, late readings (over an hour) and the largest delay."""
    pts = points_table(spark, data_dir, ["point_id", "source_id", "recorded_at", "arrived_at"])
    return late_arrivals(pts)


def redelivered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once, with first and last arrival and value agreement."""
    return redelivered(points_table(spark, data_dir, POINT_COLUMNS))


def duplicate_coordinates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate pairs held by two or more readings (stuck values, markers)."""
    return shared_coordinates(load_readings(spark, data_dir, persist=False))


def points_ingest_clean(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Land the feed: first delivery of each reading, unusable ones quarantined with a reason.

    Writes new versions of ``<out>/clean`` (returned) and ``<out>/quarantine`` (``point_id``,
    ``reason``); a rerun's versions replace the earlier ones for readers and hold the same
    rows.
    """
    out = out_path or work_path(spark, "points_ingest_clean")
    first = first_deliveries(points_table(spark, data_dir, POINT_COLUMNS)).withColumn("__reason", quarantine_reason())
    landed = write_table(first, f"{out}/staged")
    write_table(landed.where(F.col("__reason").isNotNull()).select("point_id", F.col("__reason").alias("reason")), f"{out}/quarantine")
    return write_table(landed.where(F.col("__reason").isNull()).select(*POINT_COLUMNS), f"{out}/clean")
