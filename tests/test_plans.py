"""Plan shape: per-cluster summaries reach the points through broadcast joins, the parquet scan
reads only the needed columns, and no per-row Python runs in the outlier path."""

from __future__ import annotations

import os

from pointscope.plans import outlier_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_flags_use_broadcast_and_no_python(spark, sf0001):
    df = outlier_jobs.flag_outliers_by_source(spark, sf0001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf0001):
    import re

    plan = _plan(outlier_jobs.flag_outliers_by_source(spark, sf0001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas, plan
    for schema in schemas:
        assert "recorded_at" not in schema and "z:" not in schema
    assert os.path.exists(os.path.join(sf0001, "points.parquet"))
