"""Outliers removed round by round, until the rule finds none among what is left.

A few huge spikes stretch the scaling range and the spread of their source, and so hide smaller
outliers. Each round applies the outlier rule afresh, with its own bounds, centroids and statistics,
to the rows that earlier rounds left.

A round is written once, split into flagged and kept rows. The next round reads only the kept
part, so no plan grows with the number of rounds and a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pointscope.operators.outliers import centroid_residuals, cluster_centroids, outlier_flag, residual_stats
from pointscope.operators.scaling import min_max_scale
from pointscope.runtime import Summary


def trim_outliers(df: DataFrame, cols: Sequence[str], by: Sequence[str], path: str, n_stdev: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """(flagged, kept): the removed rows with the ``round``, from 1, that flagged them, and the rest.

    ``cols`` are finite doubles in original units; every round min-max scales them over its rows.
    The rounds end when one flags nothing, which is sure to happen as each removes a row. ``path`` is
    a new folder that all executors reach.
    """
    spark, rest, number = df.sparkSession, df, 0
    written = StructType([*df.schema.fields, StructField("outlier", IntegerType())])
    while True:
        number += 1
        scaled, _ = min_max_scale(rest, cols, suffix="_scaled")
        scols = [f"{c}_scaled" for c in cols]
        centroids = Summary(cluster_centroids(scaled, scols, by, count_col=None, suffix=""))
        apart = centroid_residuals(scaled, scols, by, "_d2", centroids=centroids)
        spread = Summary(residual_stats(apart, by, "_d2"))
        outlier = outlier_flag(F.col("_d2"), F.col("mean_d2"), F.col("std_d2"), n_stdev)
        flags = spread.join_to(apart, list(by)).select(*df.columns, outlier.alias("outlier"))
        flags.write.partitionBy("outlier").parquet(f"{path}/round={number}")
        centroids.release()
        spread.release()
        done = spark.read.schema(written).parquet(f"{path}/round={number}")
        rest = done.where(F.col("outlier") == 0).drop("outlier")
        if done.where(F.col("outlier") == 1).isEmpty():
            break
    rounds = StructType([*written.fields, StructField("round", IntegerType())])
    every = spark.read.schema(rounds).parquet(path)
    return every.where(F.col("outlier") == 1).drop("outlier"), rest
