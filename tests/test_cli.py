"""The command-line runner lists every job and writes a job's result to a new path."""

from __future__ import annotations

import os

from pointscope.__main__ import jobs, main


def test_runner_lists_the_jobs(capsys):
    names = jobs()
    for name in ("flag_outliers_by_source", "outlier_report_points", "stream_points_dedup", "parse_point_csv"):
        assert name in names
    main(["--list"])
    assert "flag_outliers_by_source:" in capsys.readouterr().out


def test_runner_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "flags")
    main(["flag_outliers_by_source", sf0001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["point_id", "source_id", "d2", "threshold", "outlier"]
    assert written.count() > 0
