"""Feed audits: repeated deliveries, late arrivals, non-finite values and shared coordinates.

Each is one or two hash aggregations. Per-reading aggregates are keyed by the reading id
(near-unique, so evenly spread); per-source aggregates combine partially in every task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.functions.numeric import is_finite, normalize_zero
from pointscope.runtime import join_summary
from pointscope.sources.points import first_deliveries

_INF = float("inf")


def delay_seconds(start: str, end: str) -> F.Column:
    """``end - start`` in seconds as a double (negative when the clocks disagree)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / F.lit(1e6)


def redelivered(
    points: DataFrame,
    id_col: str = "point_id",
    time_col: str = "arrived_at",
    value_cols: Sequence[str] = ("source_id", "recorded_at", "x", "y", "z"),
) -> DataFrame:
    """Ids with more than one row: row count, distinct arrivals, first/last arrival and whether
    every row carries the same values (null equals null and NaN equals NaN).

    A column agrees on all rows when it is null on every row, or non-null on every row with
    equal smallest and largest value (Spark orders NaN as one value). All parts are
    fixed-width aggregates, so the audit is a hash aggregation.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(time_col).alias("arrivals"),
        F.min(time_col).alias("first_arrived_at"),
        F.max(time_col).alias("last_arrived_at"),
    ]
    for c in value_cols:
        aggs += [F.count(c).alias(f"__n_{c}"), F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    agg = points.groupBy(id_col).agg(*aggs)
    same = None
    for c in value_cols:
        agree = (F.col(f"__n_{c}") == 0) | (
            (F.col(f"__n_{c}") == F.col("rows")) & F.col(f"__lo_{c}").eqNullSafe(F.col(f"__hi_{c}"))
        )
        same = agree if same is None else same & agree
    return agg.where(F.col("rows") > 1).select(
        id_col, "rows", "arrivals", "first_arrived_at", "last_arrived_at", same.alias("same_values")
    )


def nonfinite_counts(points: DataFrame, coords: Sequence[str], by: Sequence[str], id_col: str = "point_id") -> DataFrame:
    """Per group: distinct ids and, per coordinate, ids with a null, NaN or infinite value."""
    one = first_deliveries(points.select(id_col, "arrived_at", *by, *coords), id_col)
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in coords:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}_null"),
            F.count_if(F.isnan(v)).alias(f"{c}_nan"),
            F.count_if(F.abs(v) == F.lit(_INF)).alias(f"{c}_inf"),
        ]
    return one.groupBy(*by).agg(*aggs)


def late_arrivals(
    points: DataFrame, late_after_s: float = 3600.0, id_col: str = "point_id"
) -> DataFrame:
    """Per source and day taken: readings, those first arriving more than ``late_after_s``
    seconds after being taken, and the largest delay in seconds."""
    first = first_deliveries(points.select(id_col, "source_id", "recorded_at", "arrived_at"), id_col)
    delay = delay_seconds("recorded_at", "arrived_at")
    return first.groupBy("source_id", F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > F.lit(late_after_s)).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )


def shared_coordinates(readings: DataFrame, x: str = "x", y: str = "y", min_readings: int = 2) -> DataFrame:
    """Coordinate pairs held by at least ``min_readings`` readings, with their distinct sources.

    -0.0 and 0.0 are one value. A marker pair held by a large share of the rows is still
    cheap: counts combine in every task before the shuffle.
    """
    keyed = readings.select(normalize_zero(x).alias(x), normalize_zero(y).alias(y), "source_id")
    return (
        keyed.groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("source_id").alias("sources"))
        .where(F.col("readings") >= min_readings)
    )


def quarantine_reason(x: str = "x", y: str = "y") -> F.Column:
    """Why a reading is unusable: 'missing', else 'nan', else 'infinite'; null when usable."""
    cx, cy = F.col(x), F.col(y)
    return (
        F.when(cx.isNull() | cy.isNull(), F.lit("missing"))
        .when(F.isnan(cx) | F.isnan(cy), F.lit("nan"))
        .when((F.abs(cx) == F.lit(_INF)) | (F.abs(cy) == F.lit(_INF)), F.lit("infinite"))
    )


def source_quality(catalogue: DataFrame, readings: DataFrame, flags: DataFrame) -> DataFrame:
    """One row for every source that is in the catalogue or has readings: what it delivered.

    ``readings`` has each reading once, usable or not; ``flags`` has ``outlier`` for the usable ones.
    Readings without a source form one row, and sources without readings have zero counts. Readings
    taken after their source's ``retired_at`` count as ``after_retired``.
    """
    dated = join_summary(readings, catalogue.select("source_id", "retired_at"), ["source_id"], how="left")
    counts = dated.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(~is_finite("x") | ~is_finite("y")).alias("unusable"),
        F.count_if(F.col("recorded_at") > F.col("retired_at")).alias("after_retired"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    flagged = flags.groupBy(F.col("source_id").alias("_flagged_id")).agg(F.sum("outlier").alias("outliers"))
    counts = counts.join(flagged, F.col("source_id").eqNullSafe(F.col("_flagged_id")), "left").withColumnRenamed("source_id", "_id")
    known = catalogue.select("source_id", "source_code", "site")
    both = known.join(counts, F.col("source_id").eqNullSafe(F.col("_id")), "full")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("delivered", "unusable", "outliers", "after_retired")}
    return both.select(F.coalesce("source_id", "_id").alias("source_id"), "source_code", "site", *zero.values(), "last_recorded_at")


def outlier_rates(flags: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Readings, outliers and their sources per site, per kind of device and overall (``level``).

    ``flags`` has ``source_id`` and ``outlier`` for every reading. The case of a kind and white space
    around it do not matter. Readings of unknown sources count under a null kind and site.
    """
    kind = F.nullif(F.lower(F.trim("kind", F.lit(" \t"))), F.lit(""))
    per_source = flags.groupBy("source_id").agg(F.count(F.lit(1)).alias("readings"), F.sum("outlier").alias("outliers"))
    placed = join_summary(per_source.withColumn("known", F.col("source_id").isNotNull()), catalogue.select("source_id", kind.alias("kind"), "site"), ["source_id"], how="left")
    sums = [F.count_if("known").alias("sources"), *[F.sum(c).cast("long").alias(c) for c in ("readings", "outliers")]]
    level = F.when(F.grouping_id() == 0, "site").when(F.grouping_id() == 1, "kind").otherwise("all")
    rates = placed.rollup("kind", "site").agg(level.alias("level"), *sums)
    return rates.select("level", "kind", "site", "sources", "readings", "outliers", (F.col("outliers") / F.col("readings")).alias("rate"))
