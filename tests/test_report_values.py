"""Values of reports that no SQL states, recomputed with pandas from the tables or from the clusters
that the same report returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pointscope.plans import clustering_jobs, csv_jobs, feed_jobs, linkage_jobs, vector_jobs
from tests.test_bruteforce import reason, split_fields, to_double
from tests.test_laws import _pdf, _readings


@pytest.fixture(scope="module")
def first_lines(sf001):
    """Lines of each file's first delivery."""
    lines = pd.read_parquet(f"{sf001}/point_lines.parquet")
    return lines[lines.received_at == lines.groupby("file_name").received_at.transform("min")]


def _scaled(points):
    low, high = points.min(), points.max()
    return (points - low) / (high - low)


def _nearest_mean_holds(points, clusters, share=0.97):
    """Whether nearly all rows lie in the cluster whose mean is nearest, as k-means leaves them."""
    means = points.groupby(clusters).mean()
    d2 = ((points.to_numpy()[:, None] - means.to_numpy()[None]) ** 2).sum(-1)
    own = d2[np.arange(len(points)), means.index.get_indexer(clusters)]
    return (own <= d2.min(axis=1) * (1 + 1e-9) + 1e-18).mean() >= share


def test_row_ids_are_unique_and_keep_every_line(spark, sf001):
    got = _pdf(feed_jobs.assign_row_ids(spark, sf001))
    lines = pd.read_parquet(f"{sf001}/point_lines.parquet")
    assert got.row_id.is_unique
    key = ["file_name", "line_no", "received_at", "line"]
    assert sorted(map(tuple, got[key].to_numpy())) == sorted(map(tuple, lines[key].to_numpy()))


def test_quarantine_has_each_bad_line_once_with_its_reason(spark, sf001, first_lines):
    got = _pdf(csv_jobs.csv_quarantine_lines(spark, sf001))
    expected = {(r.file_name, r.line_no): (why, r.line) for r in first_lines.itertuples() if (why := reason(r.line))}
    assert {(r.file_name, r.line_no): (r.reason, r.line) for r in got.itertuples()} == expected and len(got) == len(expected)


def _finite(line):
    values = [to_double(f) for f in split_fields(line)[:2]]
    return len(values) == 2 and all(v is not None and np.isfinite(v) for v in values)


def test_file_audit_counts(spark, sf001, first_lines):
    got = _pdf(csv_jobs.csv_file_audit(spark, sf001)).set_index("file_name").sort_index()
    every = pd.read_parquet(f"{sf001}/point_lines.parquet").groupby("file_name").received_at
    files = first_lines.assign(blank=first_lines.line == "", kept=first_lines.line.map(_finite)).groupby("file_name")
    expected = pd.DataFrame({"deliveries": every.nunique(), "lines": files.size(), "blank": files.blank.sum(), "kept": files.kept.sum()})
    assert (got[list(expected)] == expected).all().all() and (got["rows"] == expected.lines - expected.blank).all()
    assert (got.first_received_at == every.min()).all()


def test_fine_clusters_in_two_and_three_dimensions(spark, sf001):
    two = _pdf(clustering_jobs.kmeans_fine_clusters(spark, sf001)).set_index("point_id").sort_index()
    readings = _readings(sf001).set_index("point_id").sort_index()
    assert two.index.equals(readings.index) and np.allclose(two[["x", "y"]], _scaled(readings[["x", "y"]]), rtol=1e-12)
    assert two.cluster.between(0, 149).all() and _nearest_mean_holds(two[["x", "y"]], two.cluster)
    three = _pdf(clustering_jobs.kmeans_3d_clusters(spark, sf001)).set_index("point_id").sort_index()
    readings = _readings(sf001, ("x", "y", "z")).set_index("point_id").sort_index()
    assert three.index.equals(readings.index) and _nearest_mean_holds(_scaled(readings[["x", "y", "z"]]), three.cluster)


def test_vector_clusters(spark, sf001):
    got = _pdf(vector_jobs.kmeans_vectors(spark, sf001)).set_index("vec_id").sort_index()
    vectors = pd.read_parquet(f"{sf001}/vectors.parquet").set_index("vec_id").features
    usable = vectors[vectors.map(lambda v: v is not None and len(v) == 12 and np.isfinite(np.asarray(v, float)).all())].sort_index()
    assert got.index.equals(usable.index) and got.cluster.between(0, 149).all()
    assert _nearest_mean_holds(_scaled(pd.DataFrame(usable.tolist(), index=usable.index)), got.cluster, 0.9)


def test_profiles_add_up(spark, sf001):
    readings = _readings(sf001)
    sizes = _pdf(clustering_jobs.cluster_size_profile(spark, sf001))
    assert sizes.readings.sum() == len(readings) and (sizes.can_flag == (sizes.readings >= 27)).all()
    scaled = _scaled(readings[["x", "y"]])
    for c in ("x", "y"):
        assert np.isclose((sizes[f"{c}_mean"] * sizes.readings).sum(), scaled[c].sum())
    crossed = _pdf(clustering_jobs.source_cluster_crosstab(spark, sf001))
    by_source = readings.groupby("source_id", dropna=False).size()
    assert (crossed.groupby("source_id", dropna=False).readings.sum().sort_index() == by_source.sort_index()).all()
    grid = _pdf(clustering_jobs.grid_by_group(spark, sf001))
    cells = pd.DataFrame({c: np.minimum((scaled[c] * 20).astype(int), 19) for c in ("x", "y")}).value_counts()
    found = grid.groupby(["x_bin", "y_bin"])[grid.columns[-1]].sum()
    assert found.to_dict() == cells.to_dict() and grid.group_id.between(0, 4).all()


def test_points_take_the_group_of_their_source(spark, sf001):
    got = _pdf(linkage_jobs.relabel_points_by_group(spark, sf001))
    groups = {r.source_id: r.group_id for r in linkage_jobs.single_link_groups(spark, sf001).collect()}
    assert sorted(got.point_id) == sorted(_readings(sf001).point_id)
    assert all((groups[s] == g) if pd.notna(s) else pd.isna(g) for s, g in zip(got.source_id, got.group_id))


@pytest.mark.parametrize("job", [csv_jobs.outlier_report_csv, clustering_jobs.outlier_report_lloyd])
def test_reports_follow_from_their_clusters(spark, sf001, first_lines, job):
    got = _pdf(job(spark, sf001))
    columns = ["_c0", "_c1"] if "_c0" in got else ["x", "y"]
    assert len(got) == (first_lines.line.map(_finite).sum() if "_c0" in got else len(_readings(sf001)))
    scaled = _scaled(got[columns])
    means = scaled.groupby(got.cluster).transform("mean")
    d2 = ((scaled - means) ** 2).sum(axis=1)
    spread = d2.groupby(got.cluster)
    limit = spread.transform("mean") + 5 * spread.transform("std", ddof=0)
    sure = ~np.isclose(d2, limit, rtol=1e-6)
    flags = (d2 > limit) & (spread.transform("std", ddof=0) > 1e-9 * spread.transform("mean"))
    assert (flags == got.outlier.astype(bool))[sure].all() and got.outlier.sum() > 0
    # Groups: merge the closest two cluster means, by the distances between members, until 5 are left.
    centres = scaled.groupby(got.cluster).mean()
    d2 = ((centres.to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(-1)
    group = np.arange(len(centres))
    while len(set(group)) > 5:
        apart = np.where(group[:, None] == group[None], np.inf, d2)
        a, b = np.unravel_index(apart.argmin(), apart.shape)
        group[group == group[b]] = group[a]
    number = {g: i for i, g in enumerate(dict.fromkeys(group))}
    assert (got.group_id == got.cluster.map(dict(zip(centres.index, (number[g] for g in group))))).all()


def test_outlier_rates_add_up_by_kind_and_site(spark, sf001):
    got = _pdf(clustering_jobs.outlier_rates_by_kind(spark, sf001))
    report = _pdf(clustering_jobs.outlier_report_lloyd(spark, sf001)).merge(_readings(sf001)[["point_id", "source_id"]], on="point_id")
    sources = pd.read_parquet(f"{sf001}/sources.parquet")
    sources["kind"] = sources.kind.str.strip(" \t").str.lower().replace("", None)
    rows = report.merge(sources, on="source_id", how="left")
    for level, keys in (("site", ["kind", "site"]), ("kind", ["kind"]), ("all", [])):
        mine = got[got.level == level]
        groups = rows.fillna({"kind": "-", "site": "-"}).assign(every="-").groupby(keys or ["every"])
        expected = sorted(zip(groups.source_id.nunique(), groups.size(), groups.outlier.sum()))
        assert sorted(zip(mine.sources, mine.readings, mine.outliers)) == expected
        assert np.allclose(mine.rate, mine.outliers / mine.readings)
    assert got.kind.dropna().str.fullmatch(r"[^A-Z\s].*[^A-Z\s]").all()
