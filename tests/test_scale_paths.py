"""The paths that only large inputs take, forced on small ones: several rounds of spanning-
forest filtering, and shuffle joins instead of broadcasts for per-cluster summaries."""

from __future__ import annotations

import numpy as np

from pointscope.operators.linkage import centroid_distances, cut_groups, merge_sequence, minimum_spanning_forest
from pointscope.plans import outlier_jobs
from pointscope.runtime import BROADCAST_ROW_LIMIT_CONF


def test_filtering_rounds_give_the_same_tree(spark):
    rng = np.random.default_rng(7)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.random((60, 2)))]
    cent = spark.createDataFrame(pts, "cluster long, x double, y double")
    edges = centroid_distances(cent, "cluster", ["x", "y"])
    one = sorted((r.a, r.b) for r in minimum_spanning_forest(edges).collect())
    many = sorted((r.a, r.b) for r in minimum_spanning_forest(edges, bucket_edges=300).collect())
    tiny = sorted((r.a, r.b) for r in minimum_spanning_forest(edges, bucket_edges=2).collect())  # grown until they help
    assert len(one) == 59
    assert one == many == tiny


def test_merging_in_parts_gives_the_same_groups(spark):
    rng = np.random.default_rng(9)
    pts = [(3 * i, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(0, 6, (50, 2)))]  # many ties
    cent = spark.createDataFrame(pts, "cluster long, x double, y double")
    tree = minimum_spanning_forest(centroid_distances(cent, "cluster", ["x", "y"])).persist()
    whole, parts = (sorted(map(tuple, merge_sequence(tree, at_once=n).collect())) for n in (1000, 9))
    assert len(whole) == 49 and whole == parts
    ns = [1, 2, 5, 20, 50, 70]
    groups, by_parts = (sorted(map(tuple, cut_groups(tree, cent, "cluster", ns, n).collect())) for n in (1000, 9))
    assert groups == by_parts
    assert [len({g for _, m, g in groups if m == n}) for n in ns] == [1, 2, 5, 20, 50, 50]


def test_shuffle_join_fallback_gives_the_same_flags(spark, sf0001):
    base = sorted(tuple(r) for r in outlier_jobs.flag_outliers_by_source(spark, sf0001).collect())
    confs = {
        BROADCAST_ROW_LIMIT_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    spark.catalog.clearCache()
    try:
        df = outlier_jobs.flag_outliers_by_source(spark, sf0001)
        shuffled = sorted(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert len(shuffled) == len(base)
    for a, b in zip(shuffled, base):
        assert a[:2] == b[:2] and a[4] == b[4]
        assert np.allclose(a[2:4], b[2:4], rtol=1e-9, atol=0.0)
