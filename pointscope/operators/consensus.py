"""Outlier votes over several numbers of fine clusters.

Whether a reading is flagged depends on the cluster it falls in, and so on the chosen ``k``. Here
the reproducible k-means runs for several ``k`` side by side: every step reads the readings once and
moves the centres of all runs. The outlier rule is then applied within the clusters of each run, and
the flags of a reading are added up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pointscope.functions.numeric import squared_distance
from pointscope.operators.kmeans import lloyd_centres, nearest_centres
from pointscope.operators.outliers import cluster_centroids, outlier_flag, residual_stats
from pointscope.runtime import Summary, join_summary

BY_RUN = ["run", "cluster"]


def assign_runs(df: DataFrame, cols: Sequence[str], runs: Sequence[Sequence[Sequence[float]]], out: str = "clusters") -> DataFrame:
    """Add ``out``: the number of each row's nearest centre in every run, as an array."""
    sent = df.sparkSession.sparkContext.broadcast([np.asarray(centres, dtype="float64") for centres in runs])
    cols = list(cols)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
            found = np.column_stack([nearest_centres(points, centres)[0] for centres in sent.value]).astype("int32")
            clusters = pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype="int32") * len(sent.value), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, clusters], [*batch.schema.names, out])

    return df.mapInArrow(label, StructType([*df.schema.fields, StructField(out, ArrayType(IntegerType()))]))


def outlier_votes(
    df: DataFrame, cols: Sequence[str], ks: Sequence[int], n_stdev: float = 5.0, id_col: str = "point_id", steps: int = 5, out: str = "votes"
) -> DataFrame:
    """Add ``out``: how many of the runs, one for each ``k`` in ``ks``, flag the row (an int).

    ``cols`` are scaled, finite doubles. A run whose clusters all have fewer rows than the rule needs
    flags nothing. Only the summaries of the clusters, at most ``sum(ks)`` rows, are joined to the
    rows; the rows themselves are never shuffled.
    """
    runs = lloyd_centres(df, cols, ks, steps, id_col)
    labelled = assign_runs(df, cols, runs).persist(StorageLevel.MEMORY_AND_DISK)
    by_run = labelled.select(*cols, F.posexplode("clusters").alias(*BY_RUN))
    means = Summary(cluster_centroids(by_run, cols, BY_RUN, count_col=None))
    distance = squared_distance(list(cols), [f"{c}_mean" for c in cols])
    spread = residual_stats(means.join_to(by_run, BY_RUN).select(*BY_RUN, distance.alias("d2")), BY_RUN)
    about = Summary(join_summary(spread, means.df, BY_RUN, rows=means.rows))
    votes, judged = F.lit(0), labelled
    for run in range(len(ks)):
        mine = about.df.where(F.col("run") == run).select(
            F.col("cluster").alias(f"_cluster{run}"), F.struct("mean_d2", "std_d2", *[f"{c}_mean" for c in cols]).alias(f"_about{run}")
        )
        judged = join_summary(judged.withColumn(f"_cluster{run}", F.col("clusters")[run]), mine, [f"_cluster{run}"], rows=ks[run])
        d2 = squared_distance(list(cols), [f"_about{run}.{c}_mean" for c in cols])
        votes = votes + outlier_flag(d2, F.col(f"_about{run}.mean_d2"), F.col(f"_about{run}.std_d2"), n_stdev)
    return judged.select(*df.columns, votes.cast("int").alias(out))
