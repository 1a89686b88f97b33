"""Inputs shared by the jobs: usable readings, scaled readings and the parameters of the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pointscope.operators.scaling import Bounds, min_max_scale
from pointscope.sources.points import readings
from pointscope.sources.tables import read_table

#: Parameters of the project's job: fine clusters, merged groups, outlier threshold.
FINE_CLUSTERS = 150
MERGED_GROUPS = 5
OUTLIER_STDEV = 5.0
KMEANS_SEED = 42

#: Grid and histogram resolutions of the profile reports.
GRID_BINS = 20
HISTOGRAM_BINS = 100

POINT_COLUMNS = ["point_id", "source_id", "recorded_at", "arrived_at", "x", "y", "z"]


def points_table(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "points", columns)


def load_readings(
    spark: SparkSession,
    data_dir: str,
    coords: Sequence[str] = ("x", "y"),
    keep: Sequence[str] = ("source_id",),
    persist: bool = True,
) -> DataFrame:
    """Usable readings (finite ``coords``, each ``point_id`` once), kept for several passes.

    Scaling, centroids, statistics and flags each read the readings again, so they are
    persisted (memory first, then local disk; lost blocks are recomputed from the scan).
    """
    cols = ["point_id", "arrived_at", *keep, *coords]
    r = readings(points_table(spark, data_dir, list(dict.fromkeys(cols))), coords=coords, keep=keep)
    return r.persist(StorageLevel.MEMORY_AND_DISK) if persist else r


def scaled_readings(
    spark: SparkSession,
    data_dir: str,
    coords: Sequence[str] = ("x", "y"),
    keep: Sequence[str] = ("source_id",),
    suffix: str = "_s",
) -> tuple[DataFrame, Bounds]:
    """Readings with ``<coord><suffix>`` min-max scaled over all readings, and the bounds."""
    r = load_readings(spark, data_dir, coords, keep)
    return min_max_scale(r, coords, suffix=suffix)
