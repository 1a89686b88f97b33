"""Ingest of a folder that keeps receiving headerless CSV files.

Each delivery is one file in a folder of its own, ``received_at=<time>/file_name=<name>``, whose
name Spark reads as columns. Spark's file stream remembers which files it has read, so every run
takes only those that landed since.

Spark reads large files in splits, in parallel, and a split does not know how many lines stand
before it. So the lines are first parsed and written with their order within the split; the line
counts of a file's splits, added up in order, then give each line its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointscope.plans.csv_jobs import finished_rows
from pointscope.runtime import fresh_path, join_summary
from pointscope.sources.csv import parse_csv_lines
from pointscope.sources.tables import table_exists
from pointscope.streaming.feed import run_until_caught_up
from pointscope.streaming.state import write_once

DELIVERY = ["file_name", "received_at"]
LANDED_SCHEMA = "value string, received_at timestamp_ntz, file_name string"


def numbered_lines(batch: DataFrame) -> DataFrame:
    """Rows (file_name, received_at, line_no, blank, _c0, _c1) from the text lines of whole files.

    ``batch`` has each line as ``value`` and the start of its split as ``split``. Lines are numbered
    from 1 within their file, blank ones included, however the files are split.
    """
    spark, path = batch.sparkSession, fresh_path(batch.sparkSession, "csv-lines")
    ordered = batch.select(*DELIVERY, "split", F.monotonically_increasing_id().alias("row"), (F.col("value") == "").alias("blank"), "value")
    parse_csv_lines(ordered, "value", blank_lines=True).write.parquet(path)
    lines = spark.read.parquet(path)
    splits = lines.groupBy(*DELIVERY, "split").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*DELIVERY).orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    placed = join_summary(lines, splits, [*DELIVERY, "split"])
    return placed.select(*DELIVERY, (F.col("row") - F.col("first_row") + F.col("before") + 1).alias("line_no"), "blank", "_c0", "_c1")


def ingest_csv_folder(spark: SparkSession, folder: str, home: str, files_at_once: int | None = None) -> DataFrame:
    """Read the files that landed in ``folder`` since the last run, and return the point table.

    Every non-blank line gives one row, with null where a field is missing or not a number. A
    ``file_name`` counts once, from its first delivery; ``<home>/files`` lists those taken. After a
    stop the next run goes on where the last one ended, without loss or repeats.
    """
    landed = spark.readStream.schema(LANDED_SCHEMA).option("lineSep", "\n")
    if files_at_once:
        landed = landed.option("maxFilesPerTrigger", files_at_once)
    lines = landed.text(folder).select("*", F.col("_metadata.file_block_start").alias("split"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        every = numbered_lines(batch)
        files = every.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        if table_exists(spark, f"{home}/runs"):
            files = files.join(finished_rows(spark, home, "files").select("file_name"), "file_name", "left_anti")
        points = every.join(files, DELIVERY, "left_semi").where("not blank").select("file_name", "line_no", "received_at", "_c0", "_c1")
        write_once({"points": points, "files": files}, home, batch_id, {})

    run_until_caught_up(lines.writeStream.foreachBatch(ingest), f"{home}/checkpoint")
    return finished_rows(spark, home, "points")
