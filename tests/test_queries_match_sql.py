"""Each job with a SQL statement of its result gives the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from pointscope.plans import (
    clustering_jobs,
    csv_jobs,
    feed_jobs,
    linkage_jobs,
    outlier_jobs,
    profile_jobs,
    scaling_jobs,
    vector_jobs,
)
from pointscope.plans.sql import available, query_sql
from pointscope.streaming import jobs as stream_jobs
from tests.compare import compare_query

MODULES = [
    clustering_jobs,
    csv_jobs,
    feed_jobs,
    linkage_jobs,
    outlier_jobs,
    profile_jobs,
    scaling_jobs,
    vector_jobs,
    stream_jobs,
]


def _job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf0001, name):
    problems = compare_query(_job(name)(spark, sf0001), sf0001, query_sql(name))
    assert not problems, problems


@pytest.mark.parametrize("name", ["flag_outliers_by_source", "source_quality_report", "source_shift_report", "kmeans_lloyd_fixed", "redelivered_points", "parse_point_csv"])
def test_job_handles_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the test data")
    df = _job(name)(spark, odd)
    if name in available():
        assert not compare_query(df, odd, query_sql(name))
    else:
        assert df.count() > 0
