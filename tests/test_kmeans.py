"""Nearest-centre assignment and the averages of reproducible k-means."""

from __future__ import annotations

import os

import pytest

from pointscope.operators.kmeans import assign_nearest, centre_means, kmeans_cluster


def test_assignment_leaves_other_columns_alone(spark):
    big = 2**53 + 1
    rows = [(1, big, 0.1, 0.0), (2, None, 0.9, 1.0), (3, -big, 0.5, 0.5)]
    df = spark.createDataFrame(rows, "point_id long, carried long, x double, y double")
    out = assign_nearest(df, ["x", "y"], [[0.0, 0.0], [1.0, 1.0]], d2_col="d2", centre_cols=["cx", "cy"])
    found = {r.point_id: (r.carried, r.cluster, r.cx, r.cy) for r in out.collect()}
    assert found == {1: (big, 0, 0.0, 0.0), 2: (None, 1, 1.0, 1.0), 3: (-big, 0, 0.0, 0.0)}
    labelled, _ = kmeans_cluster(df, ["x", "y"], 2, method="lloyd")
    assert {r.carried for r in labelled.collect()} == {big, None, -big}


def test_means_come_from_the_nearest_rows(spark):
    df = spark.range(0, 100, 1, 7).selectExpr("double(id) AS x", "double(id % 2) AS y")
    means = centre_means(df, ["x", "y"], [[[0.0, 0.0], [99.0, 0.0], [1000.0, 0.0]], [[5.0, 5.0]]])
    assert means == {(0, 0): pytest.approx([24.5, 0.5]), (0, 1): pytest.approx([74.5, 0.5]), (1, 0): pytest.approx([49.5, 0.5])}
