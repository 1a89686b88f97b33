"""Small hand-built inputs, each aimed at one likely mistake."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pointscope.operators.cleaning import drop_incomplete
from pointscope.operators.kmeans import bisect_centroids, kmeans_cluster
from pointscope.operators.linkage import centroid_distances, cut_groups, minimum_spanning_forest
from pointscope.operators.outliers import flag_outliers
from pointscope.operators.profiles import equal_width_histogram
from pointscope.operators.scaling import min_max_scale, min_max_unscale
from pointscope.sources.csv import read_points_csv


def _points(spark, rows, schema="x double, y double"):
    return spark.createDataFrame(rows, schema)


def test_csv_scan_keeps_malformed_lines_as_nulls(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write("1,2\n,3\n4,\n\n5\n6,7,8\nabc,9\n")
    df = read_points_csv(spark, path)
    assert df.count() == 6
    kept = sorted(tuple(r) for r in drop_incomplete(df).collect())
    assert kept == [(1.0, 2.0), (6.0, 7.0)]


def test_scaling_uses_numbers_and_handles_zero_range(spark):
    df = _points(spark, [(9.0, 7.0), (10.0, 7.0), (100.0, 7.0)])
    s, b = min_max_scale(df, ["x", "y"], suffix="_s")
    assert b.lo("x") == 9.0 and b.hi("x") == 100.0
    got = sorted((r.x_s, r.y_s) for r in s.collect())
    assert got == [(0.0, 0.0), (1 / 91, 0.0), (1.0, 0.0)]
    back = sorted((r.x, r.y) for r in min_max_unscale(s.drop("x", "y"), ["x", "y"], b, suffix="_s").collect())
    assert [x for x, _ in back] == pytest.approx([9.0, 10.0, 100.0])
    assert all(y == 7.0 for _, y in back)


def test_kmeans_finds_three_blobs(spark):
    rows = [(cx + dx, cy + dy) for cx, cy in [(0, 0), (100, 0), (0, 100)] for dx in (-1, 1) for dy in (-1, 1)]
    df = _points(spark, [tuple(map(float, r)) for r in rows])
    labelled, model = kmeans_cluster(df, ["x", "y"], 3, seed=42)
    centres = sorted(tuple(round(v, 6) for v in c) for c in model.clusterCenters())
    assert centres == [(0.0, 0.0), (0.0, 100.0), (100.0, 0.0)]
    assert labelled.select("cluster").distinct().count() == 3


def _linkage_groups(spark, xs, n):
    cent = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate(xs)], "cluster long, x double, y double")
    tree = minimum_spanning_forest(centroid_distances(cent, "cluster", ["x", "y"]))
    g = cut_groups(tree, cent, "cluster", [n]).orderBy("id").collect()
    return [r.group_id for r in g]


def test_single_linkage_not_complete_linkage(spark):
    xs = [0, 10, 21, 33, 46, 65, 200]
    cent = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate(xs)], "cluster long, x double, y double")
    assert centroid_distances(cent, "cluster", ["x", "y"]).count() == 21
    assert _linkage_groups(spark, xs, 3) == [0, 0, 0, 0, 0, 1, 2]
    assert _linkage_groups(spark, xs, 1) == [0] * 7
    assert _linkage_groups(spark, xs, 7) == list(range(7))
    assert _linkage_groups(spark, xs, 9) == list(range(7))


def _flags(spark, rows, n):
    df = spark.createDataFrame([(0, float(x), float(y)) for x, y in rows], "c int, x double, y double").coalesce(1)
    out = flag_outliers(df, ["x", "y"], ["c"], n).orderBy("x", "y").collect()
    return out


def test_outlier_rule_is_strict_and_uses_population_std(spark):
    rows = [(-1, 0), (1, 0), (0, -3), (0, 3)]
    out = _flags(spark, rows, 1)
    assert sorted(r.d2 for r in out) == [1.0, 1.0, 9.0, 9.0]
    assert out[0].threshold == pytest.approx(9.0)
    assert sum(r.outlier for r in out) == 0
    flagged = {(r.x, r.y) for r in _flags(spark, rows, 0.9) if r.outlier}
    assert flagged == {(0.0, -3.0), (0.0, 3.0)}


def test_distance_is_squared(spark):
    rows = [(x, 0) for x in (-3, -2, -1, 1, 2, 3)]
    flagged = sorted(r.x for r in _flags(spark, rows, 1.25) if r.outlier)
    assert flagged == [-3.0, 3.0]


@pytest.mark.parametrize("copies,expected", [(26, 1), (24, 0)])
def test_point_counts_in_its_own_statistics(spark, copies, expected):
    rows = [(0, 0)] * copies + [(1, 0)]
    assert sum(r.outlier for r in _flags(spark, rows, 5)) == expected


def test_single_point_cluster_never_flags(spark):
    assert sum(r.outlier for r in _flags(spark, [(5, 5)], 0.0)) == 0


def test_zero_spread_cluster_flags_nothing(spark):
    rows = [(0.3, 0), (-0.3, 0)] * 3
    assert sum(r.outlier for r in _flags(spark, rows, 5)) == 0


def test_bisecting_groups_centroids_not_points(spark):
    rows = []
    for c, cx in enumerate([0, 1, 10, 11, 100, 101]):
        rows += [(c, cx + d, 0.0) for d in (-0.1, 0.0, 0.1)]
    pts = spark.createDataFrame([(c, float(x), y) for c, x, y in rows], "cluster int, x double, y double")
    cent = pts.groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    out = {r.cluster: r.group_id for r in bisect_centroids(cent, ["x", "y"], 3, seed=42).collect()}
    assert len(out) == 6
    assert out[0] == out[1] and out[2] == out[3] and out[4] == out[5]
    assert len({out[0], out[2], out[4]}) == 3


def test_histogram_maximum_lands_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 9, 10)], "v double")
    h = equal_width_histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 0, 0, 2]
    assert h[0].lower == 0.0 and math.isclose(h[-1].upper, 10.0)
