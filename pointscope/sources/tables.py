"""Named parquet tables in a folder, and versioned table writes.

Jobs never delete what an earlier run wrote. A job that "replaces" its table writes a new
version folder (``<table>/version=<UTC time>-<random>``) and returns it; readers take the
newest version with :func:`read_latest`. Old versions stay until an operator's own retention
policy removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; selecting ``columns`` prunes the parquet scan."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``: not if the path is missing or has no data files, as
    after a first write that was stopped. Any other trouble is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version.

    Reading the written version back cuts the lineage: later stages start from reliable
    files rather than recomputing the plan. Nothing already at ``path`` is touched.
    """
    target = f"{path.rstrip('/')}/version={new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by :func:`write_table`."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(latest)).drop("version")
