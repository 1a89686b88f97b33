"""Versioned tables and the check whether a table exists."""

from __future__ import annotations

import os

import pytest

from pointscope.sources.tables import read_latest, table_exists, write_table


def test_readers_take_the_last_version(spark, scratch):
    path = f"{scratch}/table"
    assert not table_exists(spark, path)
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert table_exists(spark, path)
    assert sorted(r.id for r in read_latest(spark, path).collect()) == [0, 1, 2, 3, 4]


def test_a_stopped_first_write_is_no_table(spark, scratch):
    os.makedirs(f"{scratch}/table/version=1/_temporary/0")
    assert not table_exists(spark, f"{scratch}/table")


def test_a_damaged_table_is_not_taken_for_a_missing_one(spark, scratch):
    # Made-up damage: a data file that is not Parquet.
    os.makedirs(f"{scratch}/table")
    with open(f"{scratch}/table/part-0.parquet", "w") as f:
        f.write("not a parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE|footer|Parquet"):
        table_exists(spark, f"{scratch}/table")
