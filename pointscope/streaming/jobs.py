"""Streaming jobs over the feed tables; each runs its stream until caught up and returns its
result table. Rerunning a job resumes from its checkpoint, so rows already processed are not
processed again, and no batch reads the readings of earlier ones unless its result needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.functions.numeric import is_finite, squared_distance
from pointscope.operators.moments import central_moments, merge_moments, spread_from_moments
from pointscope.operators.outliers import flag_outliers, outlier_flag
from pointscope.operators.scaling import group_bounds
from pointscope.plans.common import OUTLIER_STDEV, POINT_COLUMNS
from pointscope.plans.csv_jobs import finished_rows, ingest_csv_lines
from pointscope.runtime import join_summary
from pointscope.sources.points import readings
from pointscope.sources.tables import read_latest, read_table, table_exists, write_table
from pointscope.streaming.feed import run_until_caught_up, stream_home, table_stream
from pointscope.streaming.state import run_over_new_readings, snapshot

SPLIT = "2026-04-01 00:00:00"
BY_SOURCE = ["source_id"]


def _usable(new: DataFrame) -> DataFrame:
    return new.where(is_finite("x") & is_finite("y"))


def dedup_points_stream(spark: SparkSession, points: DataFrame, home: str) -> DataFrame:
    """Run the first-delivery stream of ``points`` into ``<home>/points``; return that table."""
    run_over_new_readings(points, home, lambda new: {"points": new})
    return finished_rows(spark, home, "points").select(*POINT_COLUMNS)


def stream_points_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed streamed with repeated deliveries dropped, however late they come."""
    return dedup_points_stream(spark, table_stream(spark, data_dir, "points"), stream_home(spark, "points_dedup", data_dir))


def running_bounds_stream(spark: SparkSession, points: DataFrame, home: str) -> DataFrame:
    """Per-source count and bounds of x and y: each batch's are merged into the last table."""

    def update(new: DataFrame) -> dict[str, DataFrame]:
        found = group_bounds(_usable(new), ["x", "y"], BY_SOURCE, extra=[F.count(F.lit(1)).alias("readings")])
        if (before := snapshot(spark, home, "bounds")) is not None:
            low = [F.min(c).alias(c) for c in ("x_min", "y_min")]
            high = [F.max(c).alias(c) for c in ("x_max", "y_max")]
            found = found.unionByName(before).groupBy("source_id").agg(F.sum("readings").alias("readings"), *low, *high)
        return {"bounds": found}

    run_over_new_readings(points, home, update)
    return snapshot(spark, home, "bounds").select("source_id", "readings", "x_min", "x_max", "y_min", "y_max")


def stream_running_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source reading counts and coordinate bounds kept up to date as the feed streams."""
    return running_bounds_stream(spark, table_stream(spark, data_dir, "points"), stream_home(spark, "running_bounds", data_dir))


def residual_stats_stream(spark: SparkSession, points: DataFrame, home: str) -> DataFrame:
    """Per-source centroid and spread of squared distances to it, in original units.

    Every batch adds its own central moments to those kept so far, one row per source; earlier
    readings are not read again.
    """

    def update(new: DataFrame) -> dict[str, DataFrame]:
        found, before = central_moments(_usable(new), "x", "y", BY_SOURCE), snapshot(spark, home, "moments")
        return {"moments": found if before is None else merge_moments(found.unionByName(before), BY_SOURCE)}

    run_over_new_readings(points, home, update)
    return spread_from_moments(snapshot(spark, home, "moments"), BY_SOURCE)


def stream_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's centroid and the spread of squared distances around it, kept up to date as
    the feed streams."""
    return residual_stats_stream(spark, table_stream(spark, data_dir, "points"), stream_home(spark, "residual_stats", data_dir))


def window_flags_stream(spark: SparkSession, points: DataFrame, home: str) -> DataFrame:
    """Flags of readings against their source's readings of the same day, in original units.

    Readings are kept by the day they were taken. A batch reads only the days it brings readings
    for and writes all their flags anew, so a late reading revises its day; of each day, the flags
    of the last batch count.
    """

    def update(new: DataFrame) -> dict[str, DataFrame]:
        mine = _usable(new).select("point_id", "source_id", "x", "y", F.to_date("recorded_at").alias("day"))
        touched, days = mine, [r.day for r in mine.select("day").distinct().collect()]
        if table_exists(spark, f"{home}/runs"):
            touched = mine.unionByName(finished_rows(spark, home, "readings").where(F.col("day").isin(days)).select(*mine.columns))
        flags = flag_outliers(touched, ["x", "y"], ["source_id", "day"], OUTLIER_STDEV)
        return {"readings": mine, "flags": flags.select("point_id", "source_id", "d2", "outlier", "day")}

    run_over_new_readings(points, home, update, {"readings": "day", "flags": "day"})
    runs = spark.read.parquet(f"{home}/runs")
    flags = spark.read.parquet(f"{home}/flags").join(F.broadcast(runs), "run")
    last = flags.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return flags.join(F.broadcast(last), ["day", "batch_id"]).select("point_id", "source_id", "day", "d2", "outlier")


def stream_windowed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged against their source's readings of the same day, in original units;
    a late reading revises its window's flags when it arrives."""
    return window_flags_stream(spark, table_stream(spark, data_dir, "points"), stream_home(spark, "windowed_outliers", data_dir))


def source_model(train: DataFrame) -> DataFrame:
    """Per-source model in original units: centroid and mean and population std of d2."""
    return spread_from_moments(central_moments(train, "x", "y", BY_SOURCE), BY_SOURCE).drop("readings")


def score_readings(new: DataFrame, model: DataFrame) -> DataFrame:
    """Squared distance to the centroid of the reading's source, and the flag by that source's spread.

    A reading whose source is null or not in the model gets null d2 and flag.
    """
    scored = join_summary(new.withColumn("_source", F.col("source_id")), model.where("source_id is not null"), ["source_id"], how="left")
    d2 = squared_distance(["x", "y"], ["x_mean", "y_mean"])
    flag = F.when(F.col("x_mean").isNotNull(), outlier_flag(d2, F.col("mean_d2"), F.col("std_d2"), OUTLIER_STDEV))
    return scored.select("point_id", F.col("_source").alias("source_id"), d2.alias("d2"), flag.cast("int").alias("outlier"))


def stream_flag_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from April on, streamed and scored against a per-source model learnt from
    March. The first run saves the model; after a stop, scoring resumes with that same model."""
    home = stream_home(spark, "flag_new_points", data_dir)
    split = F.to_timestamp_ntz(F.lit(SPLIT))
    if not table_exists(spark, f"{home}/model"):
        pts = read_table(spark, data_dir, "points", ["point_id", "source_id", "recorded_at", "arrived_at", "x", "y"])
        write_table(source_model(readings(pts.where(F.col("recorded_at") < split), keep=("source_id",))), f"{home}/model")
    model = read_latest(spark, f"{home}/model")
    run_over_new_readings(
        table_stream(spark, data_dir, "points"), home, lambda new: {"scores": score_readings(_usable(new).where(F.col("recorded_at") >= split), model)}
    )
    return finished_rows(spark, home, "scores")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines ingested continuously: each micro-batch ingests the files it brings
    (first delivery only, files already in the table skipped, malformed lines quarantined)."""
    home = stream_home(spark, "csv_ingest", data_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_csv_lines(batch, home)

    run_until_caught_up(table_stream(spark, data_dir, "point_lines").writeStream.foreachBatch(ingest), f"{home}/checkpoint")
    return finished_rows(spark, home, "points")
