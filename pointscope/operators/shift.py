"""How far the distribution of a value moved between two periods, per group.

The measure is the largest gap between the two cumulative distributions (Kolmogorov and Smirnov),
which does not depend on the value's unit. The distinct values are range-partitioned, so that even a
group with a third of all rows is added up in many tasks: each part counts its own values, and the
totals of the parts before it tell where it starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointscope.functions.numeric import normalize_zero
from pointscope.runtime import checkpoint_dir, join_summary


def distribution_shift(df: DataFrame, cols: Sequence[str], by: str, later: Column) -> DataFrame:
    """Rows (by, readings_before, readings_after, <col>_shift): 0 for equal distributions, 1 for ranges
    that do not overlap, null for a group that lacks one of the periods.

    ``later`` tells the two periods apart, ``cols`` hold no null or NaN, and a null in ``by`` is a group
    of its own. -0.0 equals 0.0.
    """
    checkpoint_dir(df.sparkSession)
    key = [by, "axis"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("axis"), normalize_zero(c).alias("value")) for c in cols])).alias("v")
    rows = df.select(by, later.cast("int").alias("later"), values).select(by, "later", "v.*")
    counts = rows.groupBy(*key, "value").agg(F.sum(1 - F.col("later")).alias("old"), F.sum("later").alias("new"))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = counts.repartitionByRange(tasks, *key, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy(*key, "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    earlier, whole = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*key)
    starts = parts.select(
        *key,
        "part",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("old", "new")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("old", "new")],
    )
    upto = Window.partitionBy(*key, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = join_summary(dealt.withColumns({c: F.sum(c).over(upto) for c in ("old", "new")}), starts, [*key, "part"])
    share = {c: (F.col(f"{c}_start") + F.col(c)) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("old", "new")}
    gaps = placed.groupBy(*key).agg(F.max(F.abs(share["old"] - share["new"])).alias("gap"), F.first("old_all").alias("old"), F.first("new_all").alias("new"))
    shifts = [F.max(F.when(F.col("axis") == c, F.col("gap"))).alias(f"{c}_shift") for c in cols]
    return gaps.groupBy(by).agg(F.first("old").alias("readings_before"), F.first("new").alias("readings_after"), *shifts)
