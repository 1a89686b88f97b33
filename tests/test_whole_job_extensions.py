"""Trimming in rounds, votes over several runs, silhouettes and the saved model, each against a plain
version on the tables or on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd

from pointscope.operators.model import label_with_model
from pointscope.operators.outliers import flag_outliers
from pointscope.operators.scaling import min_max_scale
from pointscope.operators.silhouette import silhouette
from pointscope.plans import clustering_jobs, csv_jobs, outlier_jobs
from pointscope.sources.tables import read_latest


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _flags(points, labels, n_stdev=5.0):
    """The outlier rule within each label, on columns of ``points`` scaled over all of them."""
    low, high = points.min(axis=0), points.max(axis=0)
    scaled = np.where(high > low, (points - low) / np.where(high > low, high - low, 1), 0.0)
    out = np.zeros(len(points), int)
    for label in set(labels):
        mine = np.array([x == label for x in labels])
        d2 = ((scaled[mine] - scaled[mine].mean(axis=0)) ** 2).sum(axis=1)
        out[mine] = (d2 > d2.mean() + n_stdev * d2.std()) & (d2.std() > 1e-9 * d2.mean())
    return out


def test_trimming_equals_a_plain_loop_and_ends_clean(spark, scratch):
    # Made-up feed: ever smaller spikes, each hidden by the one before; odd rows and a null source.
    rng, rows, at = random.Random(3), [], dt.datetime(2026, 3, 1)
    for i in range(600):
        x, y = rng.gauss(0, 1), rng.gauss(0, 1)
        if i % 60 == 7:
            y = 10.0 ** (i // 60 + 2)
        rows.append((i, None if i % 5 == 0 else i % 5 // 3, at, x, y))
    rows += [(3, 1, at + dt.timedelta(days=9), 1e12, 1e12), (900, 1, at, None, 1.0), (901, 1, at, 1.0, float("nan")), (902, 1, at, float("inf"), 1.0)]
    spark.createDataFrame(rows, "point_id long, source_id long, arrived_at timestamp_ntz, x double, y double").write.parquet(f"{scratch}/points.parquet")
    got = {r.point_id: r.round for r in outlier_jobs.trim_outliers_repeatedly(spark, scratch, f"{scratch}/clean").collect()}

    left, expected, number = [r for r in rows[:600]], {}, 0
    while True:
        number += 1
        flags = _flags(np.array([r[3:] for r in left]), [r[1] for r in left])
        expected |= {r[0]: number for r, flag in zip(left, flags) if flag}
        if not flags.any():
            break
        left = [r for r, flag in zip(left, flags) if not flag]
    assert got == expected | {r[0]: None for r in left} and number > 5

    clean = read_latest(spark, f"{scratch}/clean")
    scaled, _ = min_max_scale(clean, ["x", "y"])
    assert clean.count() == len(left) and flag_outliers(scaled, ["x", "y"], ["source_id"]).where("outlier = 1").count() == 0


def test_trimming_an_empty_feed(spark, scratch):
    spark.createDataFrame([], "point_id long, source_id long, arrived_at timestamp_ntz, x double, y double").write.parquet(f"{scratch}/points.parquet")
    assert outlier_jobs.trim_outliers_repeatedly(spark, scratch, f"{scratch}/clean").count() == 0


def test_votes_are_the_flags_of_separate_runs(spark, sf001):
    report = _pdf(clustering_jobs.outlier_report_lloyd(spark, sf001)).set_index("point_id")
    alone = _pdf(clustering_jobs.outlier_consensus(spark, sf001, ks=[150], n_stdev=5.0)).set_index("point_id")
    assert (alone.votes == report.outlier.reindex(alone.index)).all() and alone.votes.sum() > 0
    low = [_pdf(clustering_jobs.outlier_consensus(spark, sf001, ks=[k], n_stdev=3.0)).set_index("point_id").votes for k in (20, 60)]
    both = _pdf(clustering_jobs.outlier_consensus(spark, sf001, ks=[20, 60], n_stdev=3.0)).set_index("point_id").votes
    assert (both == low[0] + low[1]).all() and set(both) == {0, 1, 2}


def _plain_silhouette(points, labels):
    d2 = ((points[:, None] - points[None]) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(labels):
        same = (labels == own) & (np.arange(len(labels)) != i)
        others = [d2[i, labels == x].mean() for x in set(labels) - {own}]
        a, b = (d2[i, same].mean() if same.any() else None), (min(others) if others else None)
        scores.append(0.0 if a is None or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(scores)


def test_silhouettes_equal_scoring_all_pairs(spark):
    rng = np.random.default_rng(5)
    # Tight clusters far from zero, where sums of squares would lose their digits.
    points = np.concatenate([1e3 + 1e-4 * rng.normal(i, 0.3, (40, 2)) for i in range(4)] + [[[1e3, 1e3]], [[5.0, 5.0]] * 3])
    labels = np.array([3] * 40 + [5] * 40 + [6] * 40 + [9] * 40 + [11] + [12] * 3)
    rows = [(float(x), float(y), int(label)) for (x, y), label in zip(points, labels)]
    got = {r.label: r for r in silhouette(spark.createDataFrame(rows, "x double, y double, c int").repartition(6), ["x", "y"], "c").collect()}
    scores = _plain_silhouette(points, labels)
    assert set(got) == {None, *labels.tolist()}
    for label, row in got.items():
        mine = scores if label is None else scores[labels == label]
        assert row.readings == len(mine) and np.isclose(row.silhouette, mine.mean(), rtol=1e-6)
    one = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 2.0, 0)], "x double, y double, c int")
    assert {r.silhouette for r in silhouette(one, ["x", "y"], "c").collect()} == {0.0}
    assert silhouette(one.limit(0), ["x", "y"], "c").count() == 0


def test_silhouettes_of_the_whole_job(spark, sf0001):
    report = _pdf(clustering_jobs.outlier_report_lloyd(spark, sf0001))
    low, high = report[["x", "y"]].min(), report[["x", "y"]].max()
    points = ((report[["x", "y"]] - low) / (high - low)).to_numpy()
    got = _pdf(clustering_jobs.cluster_silhouette(spark, sf0001))
    for level, column in (("cluster", "cluster"), ("group", "group_id")):
        scores = _plain_silhouette(points, report[column].to_numpy())
        mine = got[got.level == level].set_index("label")
        expected = pd.Series(scores).groupby(report[column]).agg(["size", "mean"])
        assert (mine.readings.reindex(expected.index) == expected["size"]).all()
        assert np.allclose(mine.silhouette.reindex(expected.index), expected["mean"], rtol=1e-5, atol=1e-7)
        total = mine[mine.index.isna()]
        assert total.readings.item() == len(report) and np.isclose(total.silhouette.item(), scores.mean(), rtol=1e-5)


def test_saved_model_labels_later_files_and_keeps_training_rows(spark, sf001, scratch):
    key = ["file_name", "line_no"]
    got = _pdf(csv_jobs.csv_score_new_files(spark, sf001, model_path=f"{scratch}/model")).set_index(key).sort_index()
    old, new = got[~got.is_new], got[got.is_new]
    assert len(old) and len(new) and got.index.is_unique and got.notna().all().all()

    coordinates = ["_c0", "_c1"]
    low, high = old[coordinates].min(), old[coordinates].max()
    scaled = (got[coordinates] - low) / (high - low)
    means = scaled[~got.is_new].groupby(old.cluster).mean()
    own = ((scaled - means.loc[got.cluster].to_numpy()) ** 2).sum(axis=1)
    assert np.allclose(own, got.d2, rtol=1e-6, atol=1e-15)
    nearest = np.min([((scaled[got.is_new] - m) ** 2).sum(axis=1) for m in means.to_numpy()], axis=0)
    assert np.allclose(own[got.is_new], nearest, rtol=1e-6, atol=1e-15)
    spread = old.groupby("cluster").d2.agg(["mean", lambda v: v.std(ddof=0)]).loc[got.cluster].to_numpy()
    limit = spread[:, 0] + 5 * spread[:, 1]
    sure = ~np.isclose(got.d2, limit, rtol=1e-6)
    assert (((got.d2 > limit) & (spread[:, 1] > 1e-9 * spread[:, 0])) == got.outlier)[sure].all()
    assert (got.groupby("cluster").group_id.nunique() == 1).all() and old.group_id.nunique() == 5

    # Another job labels lines from the saved table alone, and training on the old files alone
    # gives the training lines the same rows.
    model = read_latest(spark, f"{scratch}/model")
    lines = spark.createDataFrame(new.reset_index()[[*key, *coordinates]])
    again = _pdf(label_with_model(lines, coordinates, model)).set_index(key).sort_index()
    assert again[["cluster", "group_id", "outlier"]].astype(int).equals(new[["cluster", "group_id", "outlier"]].astype(int))
    before = spark.read.parquet(f"{sf001}/point_lines.parquet").where("received_at < timestamp_ntz'2026-04-01'")
    before.repartition(3).write.parquet(f"{scratch}/old/point_lines.parquet")
    alone = _pdf(csv_jobs.csv_score_new_files(spark, f"{scratch}/old", model_path=f"{scratch}/again")).set_index(key).sort_index()
    assert alone[["cluster", "group_id", "outlier"]].equals(old[["cluster", "group_id", "outlier"]])


def test_without_training_files_nothing_is_labelled(spark, scratch):
    at = dt.datetime(2026, 4, 2)
    lines = spark.createDataFrame([("a.csv", 1, at, "1,2"), ("a.csv", 2, at, "x,2")], "file_name string, line_no long, received_at timestamp_ntz, line string")
    lines.write.parquet(f"{scratch}/point_lines.parquet")
    got = csv_jobs.csv_score_new_files(spark, scratch, model_path=f"{scratch}/model").collect()
    assert [tuple(r) for r in got] == [("a.csv", 1, True, 1.0, 2.0, None, None, None, None)]
