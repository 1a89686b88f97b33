"""The whole job as a saved model: learn once, then label later points without refitting.

The model is one table with a row per fine cluster: its linked group, the mean position of its
training points on scaled values, the mean and standard deviation of their squared distances to it,
and the scaling bounds, which are the same on every row. Later points are scaled with those bounds
(and may leave [0, 1]), take the cluster with the nearest mean, and are flagged by its statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscope.functions.numeric import squared_distance
from pointscope.operators.kmeans import assign_nearest
from pointscope.operators.outliers import outlier_flag, residual_stats
from pointscope.operators.pipeline import cluster_points, link_clusters
from pointscope.operators.scaling import Bounds, min_max_scale
from pointscope.runtime import join_summary


def model_schema(cols: Sequence[str]) -> str:
    """Columns of the saved model for points with the coordinates ``cols``."""
    numbers = [f"{c}_{part}" for c in cols for part in ("mean", "lo", "hi")]
    return ", ".join(["cluster int", "group_id int", "mean_d2 double", "std_d2 double", *[f"`{n}` double" for n in numbers]])


def _position(cols: Sequence[str]) -> tuple[list[str], list[str]]:
    return [f"{c}_s" for c in cols], [f"{c}_mean" for c in cols]


def fit_model(
    train: DataFrame, cols: Sequence[str], k: int = 150, n_groups: int = 5, id_col: str = "point_id", steps: int = 5
) -> tuple[DataFrame, DataFrame]:
    """(labelled, model): the training points with their fine ``cluster``, and the table to save.

    The reproducible k-means is used, so the clusters depend on the training points alone and not on
    how the table they were read from is split. ``cols`` are finite; without training points both
    tables are empty.
    """
    spark, (scaled, means) = train.sparkSession, _position(cols)
    if train.isEmpty():
        return train.limit(0).withColumns({"cluster": F.lit(None).cast("int")}), spark.createDataFrame([], model_schema(cols))
    cp = link_clusters(cluster_points(train, cols, k, "lloyd", id_col, lloyd_steps=steps), n_groups)
    centre = cp.means.df.select("cluster", *[F.col(s).alias(m) for s, m in zip(scaled, means)])
    apart = join_summary(cp.points, centre, ["cluster"], rows=k).select("cluster", "group_id", squared_distance(scaled, means).alias("d2"))
    bounds = [F.lit(value).cast("double").alias(f"{c}_{part}") for c in cols for part, value in zip(("lo", "hi"), cp.bounds.values[c])]
    model = join_summary(residual_stats(apart, ["cluster", "group_id"]), centre, ["cluster"], rows=k).select("*", *bounds)
    names = [part.split()[0].strip("`") for part in model_schema(cols).split(", ")]
    return cp.points.select(*train.columns, "cluster"), model.select(*names)


def judge(points: DataFrame, cols: Sequence[str], model: DataFrame, n_stdev: float = 5.0) -> DataFrame:
    """Add ``group_id``, ``d2`` and ``outlier`` to points whose ``cluster`` is known; all null where
    the model lacks the cluster."""
    columns, (scaled, means) = points.columns, _position(cols)
    known = join_summary(points, model.withColumn("_known", F.lit(True)), ["cluster"], how="left")
    known, _ = min_max_scale(known, cols, saved_bounds(model, cols), suffix="_s")
    apart = known.withColumn("d2", squared_distance(scaled, means))
    flag: Column = F.when(F.col("_known"), outlier_flag(F.col("d2"), F.col("mean_d2"), F.col("std_d2"), n_stdev))
    return apart.select(*columns, "group_id", "d2", flag.alias("outlier"))


def saved_bounds(model: DataFrame, cols: Sequence[str]) -> Bounds:
    """The scaling bounds of the training points; null ones if the model is empty."""
    row = model.select(*[f"{c}_{part}" for c in cols for part in ("lo", "hi")]).first()
    return Bounds({c: (row[f"{c}_lo"], row[f"{c}_hi"]) if row else (None, None) for c in cols})


def label_with_model(points: DataFrame, cols: Sequence[str], model: DataFrame, n_stdev: float = 5.0) -> DataFrame:
    """Add ``cluster``, ``group_id``, ``d2`` and ``outlier`` to points that the model has not seen."""
    scaled, means = _position(cols)
    rows = model.select("cluster", *means).orderBy("cluster").collect()  # at most k
    if not rows:
        empty = {"cluster": "int", "group_id": "int", "d2": "double", "outlier": "int"}
        return points.withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()})
    placed, _ = min_max_scale(points, cols, saved_bounds(model, cols), suffix="_s")
    nearest = assign_nearest(placed, scaled, [[r[m] for m in means] for r in rows], out="_nearest")
    cluster = F.element_at(F.array(*[F.lit(r.cluster) for r in rows]), F.col("_nearest") + 1)
    return judge(nearest.select(*points.columns, cluster.alias("cluster")), cols, model, n_stdev)
