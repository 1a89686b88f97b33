"""The whole job: scale, cluster finely, merge clusters into groups, flag far points.

Input is a frame of clean points (finite coordinates). The output keeps every input row and
column and adds the scaled coordinates, the fine ``cluster``, its single-linkage ``group_id``,
and ``d2``, ``threshold`` and ``outlier`` from the rule in :mod:`pointscope.operators.outliers`,
applied within fine clusters on scaled values. Only per-cluster summaries (at most ``k`` rows)
are ever gathered; every per-point step is a distributed projection or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from pointscope.operators.kmeans import kmeans_cluster
from pointscope.operators.linkage import relabel_clusters, single_link
from pointscope.operators.outliers import cluster_centroids, flag_outliers
from pointscope.operators.scaling import Bounds, min_max_scale
from pointscope.runtime import Summary


@dataclass
class ClusteredPoints:
    points: DataFrame  # input + scaled columns + cluster (+ group_id)
    bounds: Bounds
    scaled_cols: list[str]
    clusters: int
    means: Summary | None = None  # per-cluster means of the scaled columns, once computed


def cluster_points(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 150,
    method: str = "mllib",
    id_col: str = "point_id",
    seed: int = 42,
    lloyd_steps: int = 5,
    suffix: str = "_s",
) -> ClusteredPoints:
    """Scale ``cols`` and label each row with a fine k-means cluster (persisted for reuse)."""
    scaled_df, bounds = min_max_scale(df, cols, suffix=suffix)
    scols = [f"{c}{suffix}" for c in cols]
    labelled, _ = kmeans_cluster(scaled_df, scols, k, seed, method=method, id_col=id_col, steps=lloyd_steps)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    return ClusteredPoints(labelled, bounds, scols, k)


def link_clusters(cp: ClusteredPoints, n_groups: int = 5) -> ClusteredPoints:
    """Add ``group_id``: single linkage of the clusters' means into ``min(n_groups, m)`` groups.

    The linkage runs once, here: the points are joined to its result of at most ``k`` rows.
    """
    means = Summary(cluster_centroids(cp.points, cp.scaled_cols, ["cluster"], count_col=None, suffix=""))
    groups = single_link(means.df, "cluster", cp.scaled_cols, n_groups).collect()
    mapping = cp.points.sparkSession.createDataFrame([(int(g.cluster), g.group_id) for g in groups], "cluster int, group_id int")
    grouped = relabel_clusters(cp.points, mapping, "cluster", rows=cp.clusters)
    return ClusteredPoints(grouped, cp.bounds, cp.scaled_cols, cp.clusters, means)


def outlier_report(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 150,
    n_groups: int = 5,
    n_stdev: float = 5.0,
    method: str = "mllib",
    id_col: str = "point_id",
    seed: int = 42,
) -> tuple[DataFrame, Bounds]:
    """Every row with ``cluster``, ``group_id``, ``d2``, ``threshold`` and ``outlier``.

    Flags use the fine clusters and scaled values; the groups are reported beside them.
    Returns the scaling bounds too, so callers can restore units of scaled columns.
    """
    cp = link_clusters(cluster_points(df, cols, k, method, id_col, seed), n_groups)
    flagged = flag_outliers(cp.points, cp.scaled_cols, ["cluster"], n_stdev, centroids=cp.means)
    return flagged, cp.bounds
