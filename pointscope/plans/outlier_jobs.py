"""Outlier jobs with sources as clusters: residuals, statistics, flags, sweeps and reports.

All of them scale x and y over the readings and treat each source (null included) as one
cluster, which is the project's rule applied without fitting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointscope.functions.numeric import is_finite
from pointscope.operators.audits import source_quality
from pointscope.operators.outliers import (
    centroid_residuals as residuals_of,
)
from pointscope.operators.outliers import (
    flag_outliers,
    flag_outliers_at,
    residual_stats as stats_of,
    zscores,
)
from pointscope.operators.scaling import min_max_scale
from pointscope.operators.shift import distribution_shift
from pointscope.operators.trimming import trim_outliers
from pointscope.plans.common import OUTLIER_STDEV, load_readings, scaled_readings
from pointscope.runtime import fresh_path, work_path
from pointscope.sources.points import first_deliveries, readings
from pointscope.sources.tables import read_table, write_table

SCALED = ["x_s", "y_s"]
BY_SOURCE = ["source_id"]


def source_residuals(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("source_id",)) -> DataFrame:
    s, _ = scaled_readings(spark, data_dir, keep=keep)
    return residuals_of(s, SCALED, BY_SOURCE)


def source_flags(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("source_id",), n_stdev: float = OUTLIER_STDEV) -> DataFrame:
    s, _ = scaled_readings(spark, data_dir, keep=keep)
    return flag_outliers(s, SCALED, BY_SOURCE, n_stdev)


def centroid_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance from each reading to its source's centroid, on scaled values."""
    return source_residuals(spark, data_dir).select("point_id", "source_id", "d2")


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings, mean and population std of squared residuals."""
    return stats_of(source_residuals(spark, data_dir), BY_SOURCE)


def flag_outliers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with d2, its source's threshold (mean + 5 std) and the 0/1 flag."""
    return source_flags(spark, data_dir).select("point_id", "source_id", "d2", "threshold", "outlier")


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged readings at 1 to 5 standard deviations, from one set of statistics."""
    s, _ = scaled_readings(spark, data_dir)
    levels = [1, 2, 3, 4, 5]
    f = flag_outliers_at(s, SCALED, BY_SOURCE, levels)
    totals = f.agg(*[F.sum(f"outlier_{n}").cast("long").alias(f"f{n}") for n in levels])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("n_stdev"), F.coalesce(F.col(f"f{n}"), F.lit(0)).cast("long").alias("flagged")) for n in levels])
    ).alias("r")
    return totals.select(stacked).select(F.col("r.n_stdev").cast("int").alias("n_stdev"), "r.flagged")


def outlier_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings and those flagged at 3 and at 5 standard deviations."""
    s, _ = scaled_readings(spark, data_dir)
    f = flag_outliers_at(s, SCALED, BY_SOURCE, [3, 5])
    return f.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("outlier_3").cast("long").alias("flagged_3"),
        F.sum("outlier_5").cast("long").alias("flagged_5"),
    )


def zscore_top_points(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` readings with the largest z-score of squared distance within their source.

    A distributed top-k (each task keeps its best ``top``), then ranks over those rows only.
    """
    s, _ = scaled_readings(spark, data_dir)
    z = zscores(s, SCALED, BY_SOURCE).where(F.col("z").isNotNull())
    best = z.orderBy(F.col("z").desc(), F.col("point_id").asc()).limit(top)
    w = Window.orderBy(F.col("z").desc(), F.col("point_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "point_id", "source_id", "z")


def flag_outliers_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source rule over x, y and z for readings whose three coordinates are finite."""
    coords = ("x", "y", "z")
    s, _ = scaled_readings(spark, data_dir, coords=coords)
    f = flag_outliers(s, [f"{c}_s" for c in coords], BY_SOURCE, OUTLIER_STDEV)
    return f.select("point_id", "source_id", "d2", "outlier")


def source_outlier_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every reading with its flag against its source, x and y in original units.

    The scaled columns sit beside the original ones, so the original values come back
    exactly; undoing the scaling with the saved bounds would lose up to ``1e-9 * range``.
    The result is written as a table (replacing an earlier run) and returned from it.
    """
    s, _ = scaled_readings(spark, data_dir)
    f = flag_outliers(s, SCALED, BY_SOURCE, OUTLIER_STDEV)
    result = f.select("point_id", "source_id", "x", "y", "d2", "threshold", "outlier")
    return write_table(result, out_path or work_path(spark, "source_outlier_report"))


def outlier_flags_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings and flagged readings by the date each reading was taken."""
    f = source_flags(spark, data_dir, keep=("source_id", "recorded_at"))
    return f.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("outlier").cast("long").alias("flagged")
    )


def late_row_flag_changes(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Readings whose flag differs between a run at ``cutoff`` and a run over everything.

    Run A sees readings whose first arrival is before the cutoff; run B sees all. Each run
    has its own bounds, centroids and statistics. The two flag tables are joined on the id,
    a shuffle join on a near-unique key.
    """
    pts = read_table(spark, data_dir, "points", ["point_id", "source_id", "arrived_at", "x", "y"])
    r = readings(pts, keep=("source_id",), extra=[F.min("arrived_at").alias("first_arrived_at")]).persist()

    def run(df: DataFrame) -> DataFrame:
        s, _ = min_max_scale(df, ["x", "y"], suffix="_s")
        return flag_outliers(s, SCALED, BY_SOURCE, OUTLIER_STDEV)

    a = run(r.where(F.col("first_arrived_at") < F.to_timestamp_ntz(F.lit(cutoff)))).select(
        "point_id", F.col("outlier").alias("outlier_a")
    )
    b = run(r).select("point_id", "source_id", F.col("outlier").alias("outlier_b"))
    return b.join(a, "point_id").where(F.col("outlier_a") != F.col("outlier_b")).select(
        "point_id", "source_id", "outlier_a", "outlier_b"
    )


def trim_outliers_repeatedly(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every reading with the round that flagged it against its source, null if none did.

    Flagged readings leave before the next round, so that huge spikes no longer hide smaller
    outliers. The readings that remain are written as a clean table.
    """
    r = load_readings(spark, data_dir)
    flagged, rest = trim_outliers(r, ["x", "y"], BY_SOURCE, fresh_path(spark, "trim-outliers"), OUTLIER_STDEV)
    r.unpersist()
    clean = write_table(rest, out_path or work_path(spark, "trimmed_readings"))
    return flagged.unionByName(clean.withColumn("round", F.lit(None).cast("int"))).select("point_id", "source_id", "x", "y", "round")


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of the catalogue or the feed: readings delivered, unusable, unusual for the source
    and taken after it was retired, and when it last reported."""
    pts = read_table(spark, data_dir, "points", ["point_id", "source_id", "recorded_at", "arrived_at", "x", "y"])
    every = first_deliveries(pts).persist()
    usable, _ = min_max_scale(every.where(is_finite("x") & is_finite("y")), ["x", "y"], suffix="_s")
    return source_quality(read_table(spark, data_dir, "sources"), every, flag_outliers(usable, SCALED, BY_SOURCE, OUTLIER_STDEV))


def source_shift_report(spark: SparkSession, data_dir: str, split: str = "2026-04-01 00:00:00") -> DataFrame:
    """Per source, how far the distributions of x and y moved between the readings before ``split`` and
    those after: a look worth taking before later readings meet a model learnt from earlier ones."""
    r = load_readings(spark, data_dir, keep=("source_id", "recorded_at"), persist=False)
    return distribution_shift(r, ["x", "y"], "source_id", F.col("recorded_at") >= F.to_timestamp_ntz(F.lit(split)))
