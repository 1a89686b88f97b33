"""Single linkage and bisecting reduction with sources as the units being merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.operators.kmeans import bisect_centroids as bisect
from pointscope.operators.linkage import centroid_distances, cut_groups, merge_sequence, minimum_spanning_forest, relabel_clusters
from pointscope.operators.outliers import cluster_centroids
from pointscope.plans.common import KMEANS_SEED, MERGED_GROUPS, scaled_readings
from pointscope.runtime import Summary

SCALED = ["x_s", "y_s"]


def _source_centroids(spark: SparkSession, data_dir: str, include_null: bool = False) -> tuple[DataFrame, Summary]:
    s, _ = scaled_readings(spark, data_dir)
    c = cluster_centroids(s, SCALED, ["source_id"], count_col=None, suffix="")
    if not include_null:
        c = c.where(F.col("source_id").isNotNull())
    return s, Summary(c)


def _source_tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Summary, DataFrame]:
    s, cent = _source_centroids(spark, data_dir)
    tree = minimum_spanning_forest(centroid_distances(cent.df, "source_id", SCALED))
    return s, cent, tree


def centroid_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance between every pair of source centroids (the linkage edge list)."""
    _, cent = _source_centroids(spark, data_dir)
    return centroid_distances(cent.df, "source_id", SCALED)


def single_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources merged bottom-up by single linkage into 5 groups."""
    _, cent, tree = _source_tree(spark, data_dir)
    g = cut_groups(tree, cent.df, "source_id", [MERGED_GROUPS])
    return g.select(F.col("id").alias("source_id"), "group_id")


def relabel_points_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its source's single-linkage group (null for a null source)."""
    s, cent, tree = _source_tree(spark, data_dir)
    g = cut_groups(tree, cent.df, "source_id", [MERGED_GROUPS]).select(F.col("id").alias("source_id"), "group_id")
    return relabel_clusters(s.select("point_id", "source_id"), g, "source_id", rows=cent.rows).select(
        "point_id", "source_id", "group_id"
    )


def linkage_merge_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full single-linkage merge order of source centroids (the dendrogram's data)."""
    _, _, tree = _source_tree(spark, data_dir)
    return merge_sequence(tree)


def linkage_nested_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-linkage tree of sources cut at 1 to 10 groups."""
    _, cent, tree = _source_tree(spark, data_dir)
    g = cut_groups(tree, cent.df, "source_id", list(range(1, 11)))
    return g.select(F.col("id").alias("source_id"), "n", "group_id")


def bisect_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source centroids split top-down by bisecting k-means into at most 5 groups."""
    _, cent = _source_centroids(spark, data_dir, include_null=True)
    b = bisect(cent.df, SCALED, MERGED_GROUPS, seed=KMEANS_SEED)
    return b.select("source_id", F.col("x_s").alias("x"), F.col("y_s").alias("y"), "group_id")
