"""Approximate per-source summaries from mergeable sketches (DataSketches HLL and quantile
summaries): one partial aggregation per task, so a source holding a large share of the rows
costs no more than the others, and nothing is sorted or gathered per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.functions.numeric import normalize_zero
from pointscope.plans.common import load_readings
from pointscope.plans.outlier_jobs import source_residuals

#: log2 of the HLL sketch's registers: relative standard error about 0.8 % once the sketch
#: leaves its exact coupon-list mode (small sources are counted exactly).
HLL_LG_K = 14
#: Quantile sketch accuracy: rank error at most readings / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: readings and an estimate of its distinct (x, y) pairs.

    Each pair is reduced to a 64-bit hash (-0.0 counted as 0.0) and fed to a mergeable HLL
    sketch, which stays an exact list of hash coupons for small sources.
    """
    r = load_readings(spark, data_dir, persist=False)
    pair = F.xxhash64(normalize_zero("x"), normalize_zero("y"))
    agg = r.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg(pair, HLL_LG_K).alias("__sketch")
    )
    return agg.select("source_id", "readings", F.hll_sketch_estimate("__sketch").alias("distinct_pairs"))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: approximate 50th, 90th and 99th percentiles of squared residuals."""
    d = source_residuals(spark, data_dir)
    q = d.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"), F.percentile_approx("d2", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q")
    )
    return q.select("source_id", "readings", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_source_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: approximate 1st and 99th percentiles of x and y (robust bounds)."""
    r = load_readings(spark, data_dir, persist=False)
    q = r.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("x", [0.01, 0.99], QUANTILE_ACCURACY).alias("qx"),
        F.percentile_approx("y", [0.01, 0.99], QUANTILE_ACCURACY).alias("qy"),
    )
    return q.select(
        "source_id",
        "readings",
        F.col("qx")[0].alias("x_p01"),
        F.col("qx")[1].alias("x_p99"),
        F.col("qy")[0].alias("y_p01"),
        F.col("qy")[1].alias("y_p99"),
    )
