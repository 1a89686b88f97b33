"""New readings of a stream, and tables that count each micro-batch exactly once.

Spark's state store remembers every reading id that has arrived, so a batch only looks up its own
ids. The store is RocksDB, which keeps the ids on the executors' disks and their changes in the
stream's checkpoint.

A micro-batch can run twice if the job stops before Spark notes its end. Tables are therefore
written under a new ``run=...`` folder each time, and one row in the table ``runs`` then makes them
count. A batch listed there is not written again, and folders without such a row are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.plans.csv_jobs import finished_rows
from pointscope.sources.tables import new_version, table_exists
from pointscope.streaming.feed import run_until_caught_up

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Given the new readings of a batch, the tables to write for it.
BatchTables = Callable[[DataFrame], Mapping[str, DataFrame]]


def run_over_new_readings(points: DataFrame, home: str, tables: BatchTables, partition_by: Mapping[str, str] | None = None) -> None:
    """Run the stream ``points`` until it has caught up, and write ``tables`` of each batch's new readings.

    A reading is new in the batch that brings its ``point_id`` first, however late repeats come; of
    several rows there, the one with the earliest ``arrived_at`` counts. ``partition_by`` names a
    partition column for some of the tables.
    """
    spark = points.sparkSession
    seen = points.withColumn("_batch_at", F.current_timestamp())  # the same for all rows of a batch
    others = [F.min_by(c, "arrived_at").alias(c) for c in points.columns if c not in ("point_id", "arrived_at")]
    first = seen.groupBy("point_id").agg(
        F.min("arrived_at").alias("arrived_at"), *others, F.min("_batch_at").alias("_first_batch"), F.max("_batch_at").alias("_last_batch")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("_first_batch = _last_batch").select(*points.columns).persist()
        write_once(tables(new), home, batch_id, partition_by or {})
        new.unpersist()

    before = spark.conf.get(PROVIDER_CONF)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        run_until_caught_up(first.writeStream.outputMode("update").foreachBatch(write), f"{home}/checkpoint")
    finally:
        spark.conf.set(PROVIDER_CONF, before)


def write_once(tables: Mapping[str, DataFrame], home: str, batch_id: int, partition_by: Mapping[str, str]) -> None:
    """Add a batch to tables under ``home`` unless it has been added before."""
    spark = next(iter(tables.values())).sparkSession
    if batch_id <= last_batch(spark, home):
        return
    run = new_version()
    for name, table in tables.items():
        keys = [partition_by[name]] if name in partition_by else []
        table.write.partitionBy(*keys).parquet(f"{home}/{name}/run={run}")
    spark.createDataFrame([(run, batch_id)], "run string, batch_id long").coalesce(1).write.mode("append").parquet(f"{home}/runs")


def last_batch(spark: SparkSession, home: str) -> int:
    """The number of the last batch written under ``home``, -1 if there is none."""
    if not table_exists(spark, f"{home}/runs"):
        return -1
    return spark.read.parquet(f"{home}/runs").agg(F.max("batch_id")).first()[0]


def snapshot(spark: SparkSession, home: str, name: str) -> DataFrame | None:
    """The table ``name`` as the last batch wrote it; None before the first batch."""
    if last_batch(spark, home) < 0:
        return None
    run = spark.read.parquet(f"{home}/runs").agg(F.max_by("run", "batch_id")).first()[0]
    return spark.read.parquet(f"{home}/{name}/run={run}")


__all__ = ["finished_rows", "last_batch", "run_over_new_readings", "snapshot", "write_once"]
