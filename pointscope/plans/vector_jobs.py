"""Jobs over the many-dimensional readings (``vectors``): validation, scaling, clustering and
the outlier rule in twelve dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.operators.kmeans import kmeans_cluster
from pointscope.operators.outliers import flag_outliers
from pointscope.operators.scaling import array_bounds, scale_array
from pointscope.plans.common import FINE_CLUSTERS, KMEANS_SEED, OUTLIER_STDEV
from pointscope.runtime import work_path
from pointscope.sources.tables import read_table, write_table

DIMENSIONS = 12
_INF = float("inf")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vectors", ["vec_id", "source_id", "features"])


def vector_issue(features: str = "features", dims: int = DIMENSIONS) -> F.Column:
    """The first problem of a feature array, or null when it holds ``dims`` finite values."""
    f = F.col(features)
    return (
        F.when(f.isNull(), F.lit("null"))
        .when(F.size(f) == 0, F.lit("empty"))
        .when(F.size(f) != dims, F.lit("length"))
        .when(F.exists(f, lambda v: v.isNull()), F.lit("null_element"))
        .when(F.exists(f, lambda v: F.isnan(v)), F.lit("nan_element"))
        .when(F.exists(f, lambda v: F.abs(v) == F.lit(_INF)), F.lit("infinite_element"))
    )


def usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(spark, data_dir).where(vector_issue().isNull())


def vector_dimension_check(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Unusable vectors with their first problem, written as a quarantine table."""
    bad = _vectors(spark, data_dir).select("vec_id", "source_id", vector_issue().alias("issue")).where(
        F.col("issue").isNotNull()
    )
    return write_table(bad, out_path or work_path(spark, "vectors", "quarantine"))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    v = usable_vectors(spark, data_dir).persist()
    lo, hi = array_bounds(v, "features", DIMENSIONS)
    return scale_array(v, "features", lo, hi, out="scaled")


def vector_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the twelve positions of usable vectors min-max scaled into [0, 1]."""
    return _scaled(spark, data_dir).select("vec_id", "scaled")


def _unpacked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    s = _scaled(spark, data_dir)
    cols = [f"f{i}" for i in range(DIMENSIONS)]
    return s.select("vec_id", "source_id", *[F.col("scaled")[i].alias(c) for i, c in enumerate(cols)]), cols


def vector_outliers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-deviation rule in twelve scaled dimensions with sources as clusters."""
    s, cols = _unpacked(spark, data_dir)
    return flag_outliers(s, cols, ["source_id"], OUTLIER_STDEV).select("vec_id", "source_id", "d2", "threshold", "outlier")


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine k-means clusters (k = 150) over the scaled twelve-dimensional vectors."""
    s, cols = _unpacked(spark, data_dir)
    labelled, _ = kmeans_cluster(s, cols, FINE_CLUSTERS, KMEANS_SEED)
    return labelled.select("vec_id", "cluster")
