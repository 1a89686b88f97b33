"""Session-level helpers: the reliable work folder and size-checked joins to summaries.

Every multi-pass job in the package needs two things from the session:

* a *reliable* folder shared by all executors, for checkpoints and written tables, so that
  a job survives the loss of an executor. The folder is the one the cluster names in
  ``spark.checkpoint.dir``. Only a local-mode session without that setting (a test or a
  laptop run) gets a fresh temporary folder instead.
* a way to join a large table to a small per-group summary (centroids, statistics, group
  mappings). The summary is broadcast only after its row count has been checked; beyond the
  limit the join falls back to a shuffle join, which adaptive execution splits when a key
  is skewed.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest summary, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT_CONF = "pointscope.broadcastRowLimit"
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000

#: Optional root for tables the jobs write; defaults to a folder under the checkpoint folder.
WAREHOUSE_CONF = "pointscope.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session config if needed.

    Order: a folder already set on the SparkContext, then ``spark.checkpoint.dir``. A
    session on a ``local`` master with neither gets a new temporary folder; any other
    master without the setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; multi-pass jobs need a folder that every "
                "executor can reach (for example on HDFS or an object store)"
            )
        configured = tempfile.mkdtemp(prefix="pointscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the reliable work folder for tables that jobs write."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tables"
    return "/".join([root.rstrip("/"), *parts])


def source_home(spark: SparkSession, name: str, source: str) -> str:
    """Work folder of an incremental job over one source folder (its tables and checkpoints).

    Keyed by the source, so the same job over two folders never mixes their progress.
    """
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, name, tag)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder (for one run's scratch output)."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, str(DEFAULT_BROADCAST_ROW_LIMIT)))


class Summary:
    """A small per-group result, materialised once and counted.

    Persisting a summary costs little (it has one row per group) and stops the large input
    behind it from being recomputed when the summary is joined back. ``rows`` is the checked
    size that decides between a broadcast and a shuffle join.
    """

    def __init__(self, df: DataFrame):
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = self.df.count()

    def join_to(self, big: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        return join_summary(big, self.df, keys, how=how, rows=self.rows)

    def release(self) -> None:
        self.df.unpersist()


def join_summary(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to a per-group summary on ``keys``, where a null key matches a null key.

    The summary is broadcast only if its row count is within the session's limit; beyond it
    the join is a shuffle join (adaptive execution splits skewed keys). ``rows`` is the count
    when the caller already knows it, for example a model with at most ``k`` centres.
    """
    spark = big.sparkSession
    if rows is None:
        rows = small.count()
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    if rows <= broadcast_row_limit(spark):
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__key_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__key_{k}" for k in keys])


def filter_computed(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` holds, evaluating it once per row on the computed columns.

    A plain ``where`` on a column defined by a chain of projections is pushed below them,
    and the optimizer then substitutes every alias with its full definition: a condition on
    a parsed CSV value would re-run the CSV split and field cleaning many times per row.
    Expanding each row into zero or one copies (an ``explode``) keeps the test above the
    projections, so each expensive column is computed once.
    """
    keep = F.explode(F.array_repeat(F.lit(True), F.when(cond, F.lit(1)).otherwise(F.lit(0))))
    return df.select("*", keep.alias("__keep")).drop("__keep")
