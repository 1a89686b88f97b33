"""Jobs over landed CSV text (``point_lines``): parsing, quarantine, audits, ingest and the
whole project job read from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.functions.numeric import is_finite
from pointscope.operators.model import fit_model, judge, label_with_model
from pointscope.operators.pipeline import outlier_report
from pointscope.plans.common import FINE_CLUSTERS, KMEANS_SEED, MERGED_GROUPS, OUTLIER_STDEV, load_readings
from pointscope.runtime import filter_computed, fresh_path, source_home, work_path
from pointscope.sources.csv import (
    first_file_deliveries,
    parse_csv_lines,
    with_quarantine_reason,
    read_points_csv,
    write_points_csv,
)
from pointscope.sources.tables import new_version, read_table, table_exists, write_table

LINE_COLUMNS = ["file_name", "line_no", "received_at", "line"]
PARSED_COLUMNS = ["file_name", "line_no", "received_at", "_c0", "_c1"]
COORDINATES = ["_c0", "_c1"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines", LINE_COLUMNS)


def parse_point_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty landed line, all deliveries, as two nullable doubles ``_c0``, ``_c1``."""
    return parse_csv_lines(_lines(spark, data_dir))


def csv_quarantine_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lines of each file's first delivery that are not a clean pair of finite numbers, with
    the first reason; written beside the clean table (replacing an earlier run)."""
    first = first_file_deliveries(_lines(spark, data_dir))
    q = filter_computed(with_quarantine_reason(first.select("file_name", "line_no", "line")), F.col("reason").isNotNull())
    q = q.select("file_name", "line_no", "reason", "line")
    return write_table(q, out_path or work_path(spark, "csv", "quarantine"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: deliveries, first arrival, and line, blank, non-blank and clean-point counts
    of the first delivery."""
    lines = _lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"), F.min("received_at").alias("first_received_at")
    )
    first = lines.join(
        per_file.select("file_name", F.col("first_received_at").alias("received_at")), ["file_name", "received_at"], "left_semi"
    )
    v = parse_csv_lines(first.select("file_name", "line"), keep=["file_name"])
    # Blank lines give no parsed row, so counts come from the raw lines and the parsed ones.
    raw = first.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line") == F.lit("")).alias("blank")
    )
    kept = v.groupBy("file_name").agg(F.count_if(is_finite("_c0") & is_finite("_c1")).alias("kept"))
    out = per_file.join(raw, "file_name").join(kept, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_received_at",
        "lines",
        "blank",
        (F.col("lines") - F.col("blank")).alias("rows"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than once, and whether every delivery carried the same lines.

    Exact comparison: each delivery's ``(line_no, line)`` pairs are joined to the first
    delivery's; a delivery matches when it has as many lines and all of them pair up.
    """
    lines = _lines(spark, data_dir)
    per_delivery = lines.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("n", "received_at").alias("n_first"),
    ).where(F.col("deliveries") > 1)
    again = lines.join(per_file.select("file_name"), "file_name", "left_semi")
    first = again.join(
        per_file.select("file_name", F.col("first_received_at").alias("received_at")), ["file_name", "received_at"], "left_semi"
    ).select("file_name", "line_no", "line")
    matched = again.join(first, ["file_name", "line_no", "line"]).groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("m")
    )
    d = per_delivery.join(per_file.select("file_name", "n_first"), "file_name").join(
        matched, ["file_name", "received_at"], "left"
    )
    same = d.groupBy("file_name").agg(
        F.bool_and((F.col("n") == F.col("n_first")) & (F.coalesce(F.col("m"), F.lit(0)) == F.col("n_first"))).alias(
            "same_content"
        )
    )
    return per_file.join(same, "file_name").select(
        "file_name", "deliveries", "first_received_at", "last_received_at", "same_content"
    )


def points_csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Readings' x and y written as a headerless CSV folder and read back as ``_c0``, ``_c1``."""
    r = load_readings(spark, data_dir, keep=(), persist=False)
    path = folder or fresh_path(spark, "points_csv")
    write_points_csv(r, path, ("x", "y"))
    return read_points_csv(spark, path)


def finished_rows(spark: SparkSession, home: str, table: str) -> DataFrame:
    """Rows of an ingest table (``points``, ``quarantine`` or ``files``) from finished runs only."""
    runs = spark.read.parquet(f"{home}/runs").select("run").distinct()
    return spark.read.parquet(f"{home}/{table}").join(F.broadcast(runs), "run", "left_semi").drop("run")


def ingest_csv_lines(lines: DataFrame, home: str) -> DataFrame:
    """Add the first delivery of every file not ingested before; return the point table.

    Lines are parsed as headerless two-double CSV, blank lines are skipped, and lines that are not
    exactly two finite numbers also go to the quarantine. Under ``home``, ``files`` has one row
    per ingested file, so a rerun or a later delivery adds nothing, even if the first one was
    blank. Each run writes its own partition of every table and then one row in ``runs``. What a
    stopped run left behind has no such row: readers (:func:`finished_rows`) skip it, and the next
    run takes its files again.
    """
    spark = lines.sparkSession
    run = new_version()
    found = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    started = table_exists(spark, f"{home}/runs")
    if started:
        found = found.join(finished_rows(spark, home, "files"), "file_name", "left_anti")
    found.write.parquet(f"{home}/files/run={run}")
    files = spark.read.parquet(f"{home}/files/run={run}")
    if not started or not files.isEmpty():
        new = lines.select(*LINE_COLUMNS).join(files, ["file_name", "received_at"], "left_semi")
        bad = F.col("reason").isNotNull() & (F.col("reason") != F.lit("blank"))
        filter_computed(with_quarantine_reason(new), bad).write.parquet(f"{home}/quarantine/run={run}")
        parse_csv_lines(new).select(*PARSED_COLUMNS).write.parquet(f"{home}/points/run={run}")
        spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{home}/runs")
    return finished_rows(spark, home, "points")


def csv_ingest_to_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Landed CSV lines turned into a typed point table, each file once (see
    :func:`ingest_csv_lines`); malformed lines are quarantined beside it."""
    return ingest_csv_lines(_lines(spark, data_dir), out_path or source_home(spark, "csv_ingest", data_dir))


def finite_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that are two finite numbers, parsed; equal lines each count."""
    return filter_computed(parse_csv_lines(lines), is_finite("_c0") & is_finite("_c1"))


def csv_score_new_files(
    spark: SparkSession, data_dir: str, split: str = "2026-04-01 00:00:00", model_path: str | None = None
) -> DataFrame:
    """Learn the whole job's model from files landed before ``split`` and save it; label the lines of
    later files with the saved model, without refitting.

    The model is a table at ``model_path`` (``read_latest`` reads it), so later runs can label further
    files with :func:`pointscope.operators.model.label_with_model`. New files never change the rows of
    the training files. Without training files the labels are null.
    """
    kept = finite_lines(first_file_deliveries(_lines(spark, data_dir))).persist()
    kept = kept.withColumn("is_new", F.col("received_at") >= F.to_timestamp_ntz(F.lit(split)))
    train = kept.where(~F.col("is_new")).withColumn("line_id", F.concat_ws(":", "file_name", "line_no"))
    labelled, model = fit_model(train, COORDINATES, FINE_CLUSTERS, MERGED_GROUPS, "line_id")
    saved = write_table(model, model_path or work_path(spark, "csv_score_new_files"))
    old = judge(labelled.drop("line_id"), COORDINATES, saved, OUTLIER_STDEV)
    every = old.unionByName(label_with_model(kept.where(F.col("is_new")), COORDINATES, saved, OUTLIER_STDEV))
    return every.select("file_name", "line_no", "is_new", *COORDINATES, "cluster", "group_id", "d2", "outlier")


def outlier_report_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The project's job read from landed CSV: first delivery of each file, finite pairs kept
    (duplicate lines count), 150 clusters, 5 groups, 5-deviation flags; written as a table.

    The scaling bounds are written beside it (``<table>_bounds``: column, lo, hi), to restore
    the units of scaled values."""
    kept = finite_lines(first_file_deliveries(_lines(spark, data_dir)).drop("received_at")).persist()
    f, bounds = outlier_report(kept, COORDINATES, FINE_CLUSTERS, MERGED_GROUPS, OUTLIER_STDEV, seed=KMEANS_SEED)
    result = f.select("file_name", "line_no", "_c0", "_c1", "cluster", "group_id", "outlier")
    target = out_path or work_path(spark, "outlier_report_csv")
    write_table(bounds.to_frame(spark), f"{target}_bounds")
    return write_table(result, target)
