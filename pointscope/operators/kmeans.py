"""K-means: MLlib fits, a reproducible Lloyd variant, nearest-centre scoring and bisecting.

* :func:`fit_kmeans` / :func:`kmeans_cluster` use MLlib (``k-means||`` initialisation, 20
  iterations, tolerance 1e-4, Euclidean). Even with a fixed seed MLlib's result depends on
  partitioning, so its labels are not reproducible across engines.
* :func:`lloyd_kmeans` is reproducible: the seeds are the distinct points ordered by the MD5
  of their smallest id, and a fixed number of Lloyd updates follows. Each update is one pass
  over the data (assignment) plus a per-cluster mean aggregate of at most ``k`` rows.
* :func:`assign_nearest` labels rows with their nearest centre. It runs as Arrow batches
  through numpy: a batch is compared with all centres at once. Written as a Spark expression,
  the same arg-min is too large for whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def _features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


#: Distances between rows and centres that a task holds at once.
DISTANCES_AT_ONCE = 4_000_000

#: Rows per partition of a materialised training set (features only).
ROWS_PER_FIT_PARTITION = 1_000_000


def training_set(df: DataFrame) -> DataFrame:
    """Materialise the rows an iterative fit passes over many times, spread over enough tasks.

    After a shuffle, adaptive execution may coalesce a small result into one partition; an
    iterative fit over it would then run on one core. The set is persisted, counted, and
    re-spread (round robin) to at least the cluster's parallelism, or one partition per
    ``ROWS_PER_FIT_PARTITION`` rows, when it has fewer partitions than that.
    """
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = data.count()
    sc = df.sparkSession.sparkContext
    target = max(sc.defaultParallelism, -(-rows // ROWS_PER_FIT_PARTITION))
    if data.rdd.getNumPartitions() < target:
        spread = data.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
        spread.count()
        data.unpersist()
        data = spread
    return data


def fit_kmeans(
    df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, max_iter: int = 20, tol: float = 1e-4
) -> KMeansModel:
    """Fit MLlib k-means on ``cols`` (rows must be finite). Raises on empty input.

    The plain columns are kept, not the vectors: MLlib keeps its own prepared vectors only if those it
    is given are not persisted, and otherwise decodes every row again in every pass.
    """
    if k < 2:
        raise ValueError("k-means needs k >= 2")
    data = training_set(df.select(*cols))
    try:
        if data.isEmpty():
            raise ValueError("k-means needs at least one row")
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(_features(data, cols).select("features"))
    finally:
        data.unpersist()
    return model


def model_centres(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def kmeans_cluster(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    seed: int = 42,
    out: str = "cluster",
    method: str = "mllib",
    id_col: str = "point_id",
    steps: int = 5,
):
    """Fit k-means and add each row's cluster label (``int``); returns the model too.

    ``method="mllib"`` fits MLlib k-means (the model is returned); ``method="lloyd"`` runs the
    reproducible variant, which needs ``id_col``, and returns its list of centres.
    """
    if method == "lloyd":
        return lloyd_kmeans(df, cols, k, steps=steps, id_col=id_col, out=out)
    if method != "mllib":
        raise ValueError(f"unknown k-means method {method!r}")
    model = fit_kmeans(df, cols, k, seed)
    labelled = model.setPredictionCol(out).transform(_features(df, cols))
    return labelled.drop("features").withColumn(out, F.col(out).cast("int")), model


def assign_nearest(
    df: DataFrame,
    cols: Sequence[str],
    centres: Sequence[Sequence[float]],
    out: str = "cluster",
    d2_col: str | None = None,
    centre_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Label each row with its nearest centre (least squared distance, ties to the lower
    number); optionally add the squared distance and the centre's coordinates.

    The other columns pass through untouched. The centres travel as a broadcast variable.
    """
    cols = list(cols)
    if not centres:
        raise ValueError("no centres to assign to")
    sent = df.sparkSession.sparkContext.broadcast(np.asarray(centres, dtype="float64"))
    added = [StructField(out, IntegerType())]
    added += [StructField(c, DoubleType()) for c in [*([d2_col] if d2_col else []), *(centre_cols or [])]]

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, d2 = nearest_centres(_matrix(batch, cols), sent.value)
            new = [pa.array(nearest.astype("int32"))]
            if d2_col:
                new.append(pa.array(d2))
            if centre_cols:
                new += [pa.array(column) for column in sent.value[nearest].T]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *(f.name for f in added)])

    return df.mapInArrow(label, StructType(df.schema.fields + added))


def _matrix(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    """The columns ``cols`` of a batch as a matrix of doubles; null becomes NaN."""
    return np.column_stack([batch.column(c).cast("float64").to_numpy(zero_copy_only=False) for c in cols])


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centre, squared distance to it) for every row of ``points``."""
    nearest, d2 = np.zeros(len(points), dtype="int64"), np.zeros(len(points))
    block = max(1, DISTANCES_AT_ONCE // len(centres))
    for start in range(0, len(points), block):
        part = points[start : start + block]
        distances = np.zeros((len(part), len(centres)))
        for j in range(centres.shape[1]):
            diff = part[:, j : j + 1] - centres[None, :, j]
            distances += diff * diff
        nearest[start : start + block] = distances.argmin(axis=1)
        d2[start : start + block] = distances.min(axis=1)
    return nearest, d2


def centre_means(df: DataFrame, cols: Sequence[str], models: Sequence[Sequence[Sequence[float]]]) -> dict[tuple[int, int], list[float]]:
    """For several sets of centres at once: the mean of the rows nearest to each centre, by
    (number of the set, number of the centre), for centres that have any.

    The rows are read once for all sets. Each task adds up its rows and returns one row per
    centre, so no reading leaves it.
    """
    cols = list(cols)
    sent = df.sparkSession.sparkContext.broadcast([np.asarray(centres, dtype="float64") for centres in models])
    sums = [f"sum_{j}" for j in range(len(cols))]
    names = ["model", "centre", "n", *sums]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(cols) + 1, len(centres))) for centres in sent.value]
        for batch in batches:
            points = _matrix(batch, cols)
            for total, centres in zip(totals, sent.value):
                nearest, _ = nearest_centres(points, centres)
                total += [np.bincount(nearest, weights, len(centres)) for weights in (np.ones(len(points)), *points.T)]
        for number, total in enumerate(totals):
            used = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), number)), pa.array(used), *map(pa.array, total[:, used])], names=names)

    parts = df.select(*cols).mapInArrow(add_up, "model long, centre long, n double, " + ", ".join(f"{s} double" for s in sums))
    means = parts.groupBy("model", "centre").agg(*[(F.sum(s) / F.sum("n")).alias(s) for s in sums])
    return {(r["model"], r["centre"]): [r[s] for s in sums] for r in means.collect()}


def hash_seed_centres(df: DataFrame, cols: Sequence[str], id_col: str, k: int) -> list[list[float]]:
    """The first ``k`` distinct points, each represented by its smallest id, in the order of
    the lowercase hex MD5 of that id's decimal text.

    The distinct points are a hash aggregation with partial aggregation (a value shared by
    many rows costs one row per task); the top ``k`` is a distributed take-ordered.
    """
    distinct = df.groupBy(*cols).agg(F.min(id_col).alias("__id"))
    first = distinct.orderBy(F.md5(F.col("__id").cast("string")), F.col("__id")).limit(k).collect()
    return [[float(r[c]) for c in cols] for r in first]


def lloyd_centres(df: DataFrame, cols: Sequence[str], ks: Sequence[int], steps: int = 5, id_col: str = "point_id") -> list[list[list[float]]]:
    """Centres of one reproducible k-means for each ``k`` in ``ks``, all moved in the same passes.

    The runs share the order of their hash seeds: each starts from the first ``k``.
    """
    data = training_set(df.select(id_col, *cols))
    try:
        seeds = hash_seed_centres(data, cols, id_col, max(ks))
        if not seeds:
            raise ValueError("k-means needs at least one row")
        models = [seeds[:k] for k in ks]
        for _ in range(steps):
            for (model, centre), mean in centre_means(data, cols, models).items():
                models[model][centre] = mean
    finally:
        data.unpersist()
    return models


def lloyd_kmeans(
    df: DataFrame, cols: Sequence[str], k: int, steps: int = 5, id_col: str = "point_id", out: str = "cluster"
) -> tuple[DataFrame, list[list[float]]]:
    """Reproducible k-means: hash-seeded centres, ``steps`` Lloyd updates, final assignment.

    An update moves each centre to the mean of its rows; a centre with no rows stays. The
    result does not depend on partitioning or row order (up to floating-point summation).
    """
    (centres,) = lloyd_centres(df, cols, [k], steps, id_col)
    return assign_nearest(df, cols, centres, out=out), centres


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]], cols: Sequence[str], id_col: str = "cluster") -> DataFrame:
    """Centres as a table: ``cluster`` plus one column per coordinate (what is saved)."""
    schema = StructType([StructField(id_col, IntegerType(), False)] + [StructField(c, DoubleType()) for c in cols])
    return spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centres)], schema)


def centres_from_frame(df: DataFrame, cols: Sequence[str], id_col: str = "cluster") -> list[list[float]]:
    rows = sorted(df.collect(), key=lambda r: r[id_col])
    if [r[id_col] for r in rows] != list(range(len(rows))):
        raise ValueError("saved centres must be numbered 0 .. k-1")
    return [[float(r[c]) for c in cols] for r in rows]


def bisect_centroids(
    centroids: DataFrame, cols: Sequence[str], n: int, seed: int = 42, out: str = "group_id"
) -> DataFrame:
    """Split centroid rows top-down with MLlib bisecting k-means into at most ``n`` groups.

    One row per centroid with all its columns plus ``group_id``; rows are not weighted by
    cluster size. Fewer than ``n`` groups may come out.
    """
    data = _features(centroids, cols)
    model = BisectingKMeans(k=n, seed=seed, featuresCol="features", predictionCol=out).fit(data)
    return model.transform(data).drop("features").withColumn(out, F.col(out).cast("int"))


__all__ = [
    "assign_nearest",
    "bisect_centroids",
    "centres_frame",
    "centres_from_frame",
    "fit_kmeans",
    "hash_seed_centres",
    "kmeans_cluster",
    "lloyd_centres",
    "lloyd_kmeans",
    "model_centres",
]
