"""Streams over a landing folder that receives files one after another, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from pointscope.operators.outliers import centroid_residuals, cluster_centroids, flag_outliers, residual_stats
from pointscope.operators.scaling import group_bounds
from pointscope.runtime import join_summary
from pointscope.streaming.feed import table_stream
from pointscope.streaming.jobs import dedup_points_stream, residual_stats_stream, running_bounds_stream, stream_points_dedup, window_flags_stream
from pointscope.streaming.state import finished_rows, last_batch, write_once

SCHEMA = "point_id long, source_id long, recorded_at timestamp_ntz, arrived_at timestamp_ntz, x double, y double, z double"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _land(spark, folder, name, rows):
    """Drop one parquet file into the landing folder, as a feed delivering a file would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    pdf = spark.createDataFrame(rows, SCHEMA).toPandas()
    table = pa.Table.from_pandas(pdf, preserve_index=False).cast(
        pa.schema(
            [
                ("point_id", pa.int64()),
                ("source_id", pa.int64()),
                ("recorded_at", pa.timestamp("us")),
                ("arrived_at", pa.timestamp("us")),
                ("x", pa.float64()),
                ("y", pa.float64()),
                ("z", pa.float64()),
            ]
        )
    )
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _row(pid, src, hours_after, x, y, taken=T0):
    return (pid, src, taken, taken + dt.timedelta(hours=hours_after), float(x), float(y), None)


def test_dedup_keeps_first_delivery_across_batches_and_restarts(spark, scratch):
    landing, home = os.path.join(scratch, "landing"), os.path.join(scratch, "home")
    # Made-up readings: id 1 is re-sent later, id 2 arrives twice in one file.
    _land(spark, landing, "b1", [_row(1, 7, 0, 1, 1), _row(2, 7, 1, 2, 2), _row(2, 7, 3, 2, 2)])

    def stream():
        return table_stream(spark, landing, None)

    out = dedup_points_stream(spark, stream(), home)
    assert sorted((r.point_id, r.arrived_at) for r in out.collect()) == [
        (1, T0),
        (2, T0 + dt.timedelta(hours=1)),
    ]
    _land(spark, landing, "b2", [_row(1, 7, 48, 1, 1), _row(3, 8, 2, 3, 3)])
    out = dedup_points_stream(spark, stream(), home)
    assert sorted(r.point_id for r in out.collect()) == [1, 2, 3]
    out = dedup_points_stream(spark, stream(), home)
    assert out.count() == 3


def test_late_reading_revises_its_window(spark, scratch):
    landing, home = os.path.join(scratch, "landing"), os.path.join(scratch, "home")
    base = [_row(i, 5, 0, 0.0, 0.0) for i in range(1, 30)] + [_row(100, 5, 0, 0.0, 0.1)]
    _land(spark, landing, "b1", base)

    def run():
        return {r.point_id: r.outlier for r in window_flags_stream(spark, table_stream(spark, landing, None), home).collect()}

    first = run()
    assert first[100] == 1
    # A late batch for the same day widens the spread, so the earlier flag is withdrawn.
    _land(spark, landing, "b2", [_row(200 + i, 5, 30, 0.0, 0.1 * (i % 7)) for i in range(40)])
    second = run()
    assert second[100] == 0
    assert len(second) == 70


@pytest.fixture()
def restarted_feed(spark, scratch):
    """Made-up readings that land in four files, with repeats across files, odd values, a null source
    and sources far from zero; ``run`` restarts a stream after every file."""
    rng, landing = random.Random(1), os.path.join(scratch, "landing")
    rows = []
    for i in range(400):
        source = rng.choice([1, 1, 1, 2, None])
        x, y = 1e6 * (source or 0) + rng.gauss(0, 1), rng.gauss(0, 1) if i % 97 else 1e5
        rows.append(_row(i, source, i, x if i % 50 else float("nan"), y, T0 + dt.timedelta(hours=i // 4)))
    rows += [_row(9, 3, 401, 4, 4), _row(10_000, 3, 402, 7, 8), _row(10_001, 3, 403, 7, 8)]
    files = [rows[:100], rows[100:110] + rows[:50], rows[110:], rows[60:80]]

    def run(stream):
        for number, part in enumerate(files):
            _land(spark, landing, f"f{number}", part)
            result = stream(spark, table_stream(spark, landing, None), os.path.join(scratch, stream.__name__))
        first = spark.createDataFrame(rows[:400] + rows[401:], SCHEMA).where("not isnan(x)")
        return result, first

    return run


def _close(found, expected, key):
    a, b = ({tuple(r[k] for k in key): r.asDict() for r in df.collect()} for df in (found, expected))
    assert set(a) == set(b) and a
    for k, row in b.items():
        for column, value in row.items():
            close = pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
            assert a[k][column] == close, (k, column)


def test_running_bounds_equal_the_batch_result(restarted_feed):
    found, first = restarted_feed(running_bounds_stream)
    _close(found, group_bounds(first, ["x", "y"], ["source_id"], extra=[F.count("*").alias("readings")]), ["source_id"])


def test_merged_moments_equal_the_batch_result(restarted_feed):
    found, first = restarted_feed(residual_stats_stream)
    centre = cluster_centroids(first, ["x", "y"], ["source_id"], count_col=None)
    expected = join_summary(residual_stats(centroid_residuals(first, ["x", "y"], ["source_id"]), ["source_id"]), centre, ["source_id"])
    _close(found, expected, ["source_id"])


def test_window_flags_equal_the_batch_result(restarted_feed):
    found, first = restarted_feed(window_flags_stream)
    daily = first.withColumn("day", F.to_date("recorded_at"))
    expected = flag_outliers(daily, ["x", "y"], ["source_id", "day"]).select("point_id", "source_id", "day", "d2", "outlier")
    _close(found, expected, ["point_id"])


def test_a_batch_that_runs_twice_counts_once(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "point_id long")
    rows.write.parquet(f"{scratch}/points/run=stopped")  # left behind by a job that stopped before the end
    for batch in (0, 0, 1, 1):
        write_once({"points": rows}, scratch, batch, {})
    assert finished_rows(spark, scratch, "points").count() == 4 and last_batch(spark, scratch) == 1


def test_late_repeats_count_once_in_a_table_of_several_files(spark, scratch):
    """A reading sent again after nine days is still a repeat; the table is a folder of files."""
    folder = f"{scratch}/feed"
    columns = "point_id long, source_id long, recorded_at timestamp_ntz, arrived_at timestamp_ntz, x double, y double, z double"

    def land(day: int, ids: list[int]) -> None:
        at = dt.datetime(2026, 3, day)
        rows = [(i, 1, dt.datetime(2026, 3, 1), at, 1.0, 2.0, 3.0) for i in ids]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/points.parquet")

    land(1, [1, 2])
    assert stream_points_dedup(spark, folder).count() == 2
    land(10, [2, 3])
    assert sorted((r.point_id, r.arrived_at.day) for r in stream_points_dedup(spark, folder).collect()) == [(1, 1), (2, 1), (3, 10)]
