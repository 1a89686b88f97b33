"""Fine k-means clustering jobs and the whole project job over the typed feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.operators.audits import outlier_rates
from pointscope.operators.consensus import outlier_votes
from pointscope.operators.kmeans import (
    assign_nearest,
    bisect_centroids,
    centres_frame,
    centres_from_frame,
    fit_kmeans,
    kmeans_cluster,
    lloyd_kmeans,
    model_centres,
)
from pointscope.operators.outliers import cluster_centroids
from pointscope.operators.pipeline import cluster_points, link_clusters, outlier_report
from pointscope.operators import profiles
from pointscope.operators.scaling import Bounds, min_max_scale
from pointscope.operators.silhouette import silhouette
from pointscope.plans.common import (
    FINE_CLUSTERS,
    GRID_BINS,
    KMEANS_SEED,
    MERGED_GROUPS,
    OUTLIER_STDEV,
    load_readings,
    scaled_readings,
)
from pointscope.runtime import work_path
from pointscope.sources.points import readings
from pointscope.sources.tables import read_table, write_table

SCALED = ["x_s", "y_s"]

#: Numbers of fine clusters that vote on outliers.
VOTING_CLUSTERS = (50, 100, 150, 200, 250)


def kmeans_fine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled readings over-clustered into at most 150 clusters with MLlib k-means."""
    s, _ = scaled_readings(spark, data_dir, keep=())
    labelled, _ = kmeans_cluster(s, SCALED, FINE_CLUSTERS, KMEANS_SEED)
    return labelled.select("point_id", F.col("x_s").alias("x"), F.col("y_s").alias("y"), "cluster")


def kmeans_lloyd_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible clusters: MD5-seeded centres and five Lloyd updates."""
    s, _ = scaled_readings(spark, data_dir, keep=())
    labelled, _ = lloyd_kmeans(s, SCALED, FINE_CLUSTERS, steps=5)
    return labelled.select("point_id", "cluster")


def outlier_report_points(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    k: int = FINE_CLUSTERS,
    n_groups: int = MERGED_GROUPS,
    n_stdev: float = OUTLIER_STDEV,
) -> DataFrame:
    """The whole job over the feed: ``k`` clusters, ``n_groups`` linked groups, ``n_stdev``
    deviation flags.

    x and y are the readings' original values (carried beside the scaled ones, so exact);
    the result is written as a table, replacing an earlier run.
    """
    f, _ = outlier_report(load_readings(spark, data_dir), ["x", "y"], k, n_groups, n_stdev, seed=KMEANS_SEED)
    result = f.select("point_id", "source_id", "x", "y", "cluster", "group_id", "d2", "threshold", "outlier")
    return write_table(result, out_path or work_path(spark, "outlier_report_points"))


def outlier_report_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with the reproducible Lloyd k-means."""
    f, _ = outlier_report(load_readings(spark, data_dir), ["x", "y"], FINE_CLUSTERS, MERGED_GROUPS, OUTLIER_STDEV, "lloyd", seed=KMEANS_SEED)
    return f.select("point_id", "x", "y", "cluster", "group_id", "outlier")


def outlier_consensus(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = VOTING_CLUSTERS, n_stdev: float = OUTLIER_STDEV
) -> DataFrame:
    """How many of several runs, each with another number of fine clusters, flag each reading, so
    that no flag hangs on one choice of ``k``."""
    s, _ = scaled_readings(spark, data_dir)
    return outlier_votes(s, SCALED, ks, n_stdev).select("point_id", "source_id", "x", "y", "votes")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well separated the reproducible job's fine clusters and linked groups are, on scaled
    values: a mean score from -1 to 1 per cluster, per group and over all readings."""
    r = load_readings(spark, data_dir, keep=())
    cp = link_clusters(cluster_points(r, ["x", "y"], FINE_CLUSTERS, "lloyd"), MERGED_GROUPS)
    levels = [silhouette(cp.points, SCALED, label).select(F.lit(level).alias("level"), "*") for level, label in (("cluster", "cluster"), ("group", "group_id"))]
    return levels[0].unionByName(levels[1])


def outlier_rates_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of device, and which sites, produce the reproducible job's outliers."""
    f, _ = outlier_report(load_readings(spark, data_dir), ["x", "y"], FINE_CLUSTERS, MERGED_GROUPS, OUTLIER_STDEV, "lloyd")
    return outlier_rates(f.select("source_id", "outlier"), read_table(spark, data_dir, "sources", ["source_id", "kind", "site"]))


def cluster_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its fine cluster and single-linkage group, scaled x and y."""
    r = load_readings(spark, data_dir, keep=())
    cp = link_clusters(cluster_points(r, ["x", "y"], FINE_CLUSTERS, "mllib", seed=KMEANS_SEED), MERGED_GROUPS)
    return cp.points.select("point_id", F.col("x_s").alias("x"), F.col("y_s").alias("y"), "cluster", "group_id")


def cluster_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre of each fine cluster, and whether 5 deviations can flag anything in it."""
    c = cluster_centroids(kmeans_fine_clusters(spark, data_dir), ["x", "y"], ["cluster"])
    return c.select(
        "cluster", "readings", F.col("x_mean"), F.col("y_mean"), (F.col("readings") >= 27).alias("can_flag")
    )


def source_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per source and fine cluster."""
    s, _ = scaled_readings(spark, data_dir)
    labelled, _ = kmeans_cluster(s, SCALED, FINE_CLUSTERS, KMEANS_SEED)
    return labelled.groupBy("source_id", "cluster").agg(F.count(F.lit(1)).alias("readings"))


def group_centroids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group of the whole job: clusters, readings, outliers and mean position."""
    f, _ = outlier_report(load_readings(spark, data_dir), ["x", "y"], FINE_CLUSTERS, MERGED_GROUPS, OUTLIER_STDEV, seed=KMEANS_SEED)
    return f.groupBy("group_id").agg(
        F.count_distinct("cluster").alias("clusters"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("outlier").cast("long").alias("outliers"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
    )


def grid_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per 20 x 20 cell and single-linkage group."""
    g = cluster_groups_report(spark, data_dir)
    return profiles.scatter_grid(g, "x", "y", ["group_id"], GRID_BINS)


def bisect_reduce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """150 k-means clusters whose means are grouped top-down by bisecting k-means."""
    fine = kmeans_fine_clusters(spark, data_dir)
    means = cluster_centroids(fine, ["x", "y"], ["cluster"], count_col=None, suffix="")
    return bisect_centroids(means, ["x", "y"], MERGED_GROUPS, seed=KMEANS_SEED).select("cluster", "x", "y", "group_id")


def kmeans_3d_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine clusters over scaled x, y and z for readings with three finite coordinates."""
    s, _ = scaled_readings(spark, data_dir, coords=("x", "y", "z"), keep=())
    labelled, _ = kmeans_cluster(s, ["x_s", "y_s", "z_s"], FINE_CLUSTERS, KMEANS_SEED)
    return labelled.select("point_id", "cluster")


def kmeans_score_new_points(
    spark: SparkSession, data_dir: str, split: str = "2026-04-01 00:00:00", model_path: str | None = None
) -> DataFrame:
    """Fit 150 centres on readings before ``split``, save them with the scaling bounds, then
    score later readings against the saved model (nearest centre, its position and d2)."""
    pts = read_table(spark, data_dir, "points", ["point_id", "recorded_at", "arrived_at", "x", "y"])
    r = readings(pts, keep=("recorded_at",)).persist()
    cut = F.to_timestamp_ntz(F.lit(split))
    train, train_bounds = min_max_scale(r.where(F.col("recorded_at") < cut), ["x", "y"], suffix="_s")
    model = fit_kmeans(train, SCALED, FINE_CLUSTERS, KMEANS_SEED)
    path = model_path or work_path(spark, "kmeans_score_new_points")
    saved_centres = centres_from_frame(write_table(centres_frame(spark, model_centres(model), SCALED), f"{path}/centres"), SCALED)
    saved_bounds = Bounds.from_frame(write_table(train_bounds.to_frame(spark), f"{path}/bounds"))
    later, _ = min_max_scale(r.where(F.col("recorded_at") >= cut), ["x", "y"], bounds=saved_bounds, suffix="_s")
    scored = assign_nearest(later.select("point_id", *SCALED), SCALED, saved_centres, d2_col="d2", centre_cols=["cx", "cy"])
    return scored.select("point_id", "cluster", "cx", "cy", "d2")
