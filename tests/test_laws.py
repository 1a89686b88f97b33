"""Queries whose exact output is open (model fits, sketches) checked by the laws they promise,
and reproducible ones checked against direct re-implementations."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd

from pointscope.plans import clustering_jobs, csv_jobs, linkage_jobs, outlier_jobs, sketch_jobs
from pointscope.streaming import jobs as stream_jobs


def _readings(data_dir, coords=("x", "y")):
    pts = pd.read_parquet(os.path.join(data_dir, "points.parquet"))
    first = pts.sort_values(["point_id", "arrived_at"], kind="mergesort").drop_duplicates("point_id")
    ok = np.logical_and.reduce([np.isfinite(first[c].to_numpy(dtype="float64")) for c in coords])
    return first[ok].copy()


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_distinct_estimate_within_five_percent(spark, sf001):
    r = _readings(sf001)
    r["x"] = r["x"] + 0.0
    r["y"] = r["y"] + 0.0
    r["key"] = r["source_id"].astype("object").where(r["source_id"].notna(), "null")
    exact = r.groupby("key").apply(lambda g: len(set(zip(g.x, g.y))))
    got = _pdf(sketch_jobs.approx_distinct_points(spark, sf001))
    got["key"] = got["source_id"].astype("object").where(got["source_id"].notna(), "null")
    for _, row in got.iterrows():
        assert abs(row.distinct_pairs - exact[row.key]) <= 0.05 * exact[row.key]


def _rank_ok(values, v, q, slack):
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = np.nonzero(values == v)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= slack * n


def test_residual_quantiles_have_bounded_rank_error(spark, sf001):
    d = _pdf(outlier_jobs.centroid_residuals(spark, sf001))
    d["key"] = d["source_id"].astype("object").where(d["source_id"].notna(), "null")
    groups = {k: g.d2.to_numpy() for k, g in d.groupby("key")}
    q = _pdf(sketch_jobs.approx_residual_quantiles(spark, sf001))
    for _, row in q.iterrows():
        key = row.source_id if row.source_id == row.source_id and row.source_id is not None else "null"
        vals = groups[key]
        assert row.readings == len(vals)
        for col, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            assert _rank_ok(vals, row[col], p, 0.01), (key, col)


def test_robust_bounds_have_bounded_rank_error(spark, sf001):
    r = _readings(sf001)
    r["key"] = r["source_id"].astype("object").where(r["source_id"].notna(), "null")
    groups = dict(list(r.groupby("key")))
    b = _pdf(sketch_jobs.approx_source_bounds(spark, sf001))
    for _, row in b.iterrows():
        key = row.source_id if row.source_id is not None and row.source_id == row.source_id else "null"
        g = groups[key]
        for col, c, p in (("x_p01", "x", 0.01), ("x_p99", "x", 0.99), ("y_p01", "y", 0.01), ("y_p99", "y", 0.99)):
            assert _rank_ok(g[c].to_numpy(), row[col], p, 0.005), (key, col)


def test_scored_points_use_their_nearest_saved_centre(spark, sf001):
    s = _pdf(clustering_jobs.kmeans_score_new_points(spark, sf001))
    centres = s[["cluster", "cx", "cy"]].drop_duplicates()
    assert len(centres) <= 150 and centres.cluster.is_unique
    r = _readings(sf001)
    later = r[r.recorded_at >= pd.Timestamp("2026-04-01")]
    assert set(s.point_id) == set(later.point_id)
    C = centres[["cx", "cy"]].to_numpy()
    train = r[r.recorded_at < pd.Timestamp("2026-04-01")]
    lo = train[["x", "y"]].min().to_numpy()
    hi = train[["x", "y"]].max().to_numpy()
    m = later.set_index("point_id").loc[s.point_id]
    X = (m[["x", "y"]].to_numpy() - lo) / (hi - lo)
    D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    own = ((X - s[["cx", "cy"]].to_numpy()) ** 2).sum(-1)
    assert np.allclose(own, s.d2.to_numpy(), rtol=1e-9, atol=1e-15)
    assert np.all(own <= D.min(axis=1) * (1 + 1e-9) + 1e-15)


def test_fine_clusters_and_groups_follow_their_laws(spark, sf0001):
    g = _pdf(clustering_jobs.cluster_groups_report(spark, sf0001))
    assert len(g) == len(_readings(sf0001))
    assert g.cluster.between(0, 149).all()
    assert (g.groupby("cluster").group_id.nunique() == 1).all()
    assert g.group_id.nunique() == min(5, g.cluster.nunique())
    assert (g.groupby(["x", "y"]).cluster.nunique() == 1).all()


def test_whole_job_flags_follow_the_rule_on_its_clusters(spark, sf001):
    rep = _pdf(clustering_jobs.outlier_report_points(spark, sf001))
    assert len(rep) == len(_readings(sf001))
    assert (rep.groupby("cluster").group_id.nunique() == 1).all()
    stats = rep.groupby("cluster").d2.agg(["mean", lambda v: v.std(ddof=0), "size"])
    stats.columns = ["m", "s", "n"]
    j = rep.join(stats, on="cluster")
    want = ((j.d2 > j.m + 5 * j.s) & (j.s > 1e-9 * j.m)).astype(int)
    near = np.isclose(j.d2, j.m + 5 * j.s, rtol=1e-9)
    assert (want[~near] == j.outlier[~near]).all()
    assert j[j.n < 27].outlier.sum() == 0
    groups = _pdf(clustering_jobs.group_centroids_report(spark, sf001))
    assert len(groups) <= 5


def test_bisecting_groups_follow_their_laws(spark, sf0001):
    b = _pdf(linkage_jobs.bisect_centroids(spark, sf0001))
    assert b.group_id.between(0, 4).all()
    assert (b.groupby(["x", "y"]).group_id.nunique() == 1).all()
    r = _pdf(clustering_jobs.bisect_reduce_report(spark, sf0001))
    assert len(r) <= 150 and r.x.between(0, 1).all() and r.y.between(0, 1).all()


def _md5(v):
    return hashlib.md5(str(int(v)).encode()).hexdigest()


def test_csv_stream_ends_like_the_batch_ingest(spark, sf0001, scratch):
    spark.conf.set("pointscope.warehouse", scratch)
    try:
        streamed = _pdf(stream_jobs.stream_csv_ingest(spark, sf0001))
        batch = _pdf(csv_jobs.csv_ingest_to_table(spark, sf0001, out_path=os.path.join(scratch, "batch")))
    finally:
        spark.conf.unset("pointscope.warehouse")
    key = ["file_name", "line_no"]
    a = streamed.sort_values(key).reset_index(drop=True)
    b = batch.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
