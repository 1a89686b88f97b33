"""Incremental ingest of CSV files: each file once, whatever is delivered again or interrupted."""

from __future__ import annotations

import datetime as dt

import pytest

from pointscope.plans import csv_jobs
from pointscope.plans.csv_jobs import finished_rows, ingest_csv_lines


def _delivery(spark, day, **files):
    """Made-up lines of files that all land on one day of March."""
    rows = [(name, n, dt.datetime(2026, 3, day), line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp_ntz, line string")


def _points(df):
    return sorted((r.file_name, r.line_no, r._c0) for r in df.collect())


def test_later_deliveries_add_nothing(spark, scratch):
    first = ingest_csv_lines(_delivery(spark, 1, a=["1,2", "x"], blank=[""]), scratch)
    assert _points(first) == [("a", 1, 1.0), ("a", 2, None)]
    second = ingest_csv_lines(_delivery(spark, 2, a=["9,9", "bad", "worse"], blank=["5,5"], b=["3,4"]), scratch)
    assert _points(second) == [("a", 1, 1.0), ("a", 2, None), ("b", 1, 3.0)]
    assert [r.line for r in finished_rows(spark, scratch, "quarantine").collect()] == ["x"]


def test_a_stop_between_the_writes_is_made_good(spark, scratch, monkeypatch):
    ingest_csv_lines(_delivery(spark, 1, a=["1,2"]), scratch)
    more = _delivery(spark, 2, b=["3,4", "x"])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(csv_jobs, "parse_csv_lines", stop)
        with pytest.raises(RuntimeError):
            ingest_csv_lines(more, scratch)
    assert _points(finished_rows(spark, scratch, "points")) == [("a", 1, 1.0)]
    assert finished_rows(spark, scratch, "quarantine").count() == 0
    assert _points(ingest_csv_lines(more, scratch)) == [("a", 1, 1.0), ("b", 1, 3.0), ("b", 2, None)]
    assert finished_rows(spark, scratch, "quarantine").count() == 1
