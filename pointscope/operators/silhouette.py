"""Silhouette scores of labelled points, without comparing points with each other.

The mean squared distance from a point ``p`` to the ``n`` points of a label is
``|p - c|^2 + v``, where ``c`` is their mean and ``v`` the sum of their variances per coordinate. So
the count, the mean and the variance of every label, which Spark merges over tasks in one pass, say
all that the score needs about the other points. Working with distances to the mean, and not with
sums of squares, keeps the digits of clusters that are tiny beside the range of the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distances between rows and labels that a task holds at once.
DISTANCES_AT_ONCE = 4_000_000


def row_scores(points: np.ndarray, own: np.ndarray, counts: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Silhouette of every row of ``points``, whose label is number ``own``: 0 where the label has
    one row, where there is no other label, and where both mean distances are 0."""
    if len(counts) < 2:
        return np.zeros(len(points))
    apart = np.zeros((len(points), len(counts))) + variances
    for j in range(points.shape[1]):
        apart += (points[:, j : j + 1] - means[None, :, j]) ** 2
    rows, n = np.arange(len(points)), counts[own]
    inside = apart[rows, own] * n / np.maximum(n - 1, 1)  # the row's distance to itself is 0 and does not count
    apart[rows, own] = np.inf
    outside = apart.min(axis=1)
    larger = np.maximum(inside, outside)
    return np.where((n > 1) & (larger > 0), (outside - inside) / np.where(larger > 0, larger, 1), 0.0)


def silhouette(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Rows (label, readings, silhouette): the mean score of every label, and of all rows with a
    null label.

    ``label`` has few distinct, non-null whole numbers: one row of each is sent to every task. An
    empty table gives no rows.
    """
    cols = list(cols)
    features = [x for c in cols for x in (F.avg(c).alias(f"{c}_mean"), F.var_pop(c).alias(f"{c}_var"))]
    found = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *features).orderBy(label).collect()
    names = [r[label] for r in found]
    counts = np.array([r.n for r in found], dtype="float64")
    means = np.array([[r[f"{c}_mean"] for c in cols] for r in found])
    variances = np.array([sum(r[f"{c}_var"] for c in cols) for r in found])
    sent = df.sparkSession.sparkContext.broadcast((np.array(names), counts, means, variances))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *about = sent.value
        total = np.zeros((2, len(known)))
        for batch in batches:
            step = max(1, DISTANCES_AT_ONCE // max(1, len(known)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                points = np.column_stack([part.column(c).to_numpy(zero_copy_only=False) for c in cols])
                own = np.searchsorted(known, part.column(label).to_numpy(zero_copy_only=False))
                total += [np.bincount(own, weights, len(known)) for weights in (np.ones(len(own)), row_scores(points, own, *about))]
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(known[used].astype("int32")), *map(pa.array, total[:, used])], ["label", "n", "score"])

    parts = df.select(*cols, F.col(label).cast("int")).mapInArrow(add_up, "label int, n double, score double")
    scores = parts.rollup("label").agg(F.sum("n").cast("long").alias("readings"), (F.sum("score") / F.sum("n")).alias("silhouette"))
    return scores.select("label", "readings", "silhouette")
