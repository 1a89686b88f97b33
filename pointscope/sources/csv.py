"""Landed headerless two-column CSV: as text lines in a table, or as files in a folder.

Both forms parse the same way (see :mod:`pointscope.functions.text`): the first two fields of
each line are cut out and strictly converted to doubles, so a malformed line becomes nulls
rather than failing the job, however long it is or however many fields it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pointscope.functions.numeric import is_finite
from pointscope.functions.text import clean_field, csv_field, field_to_double, has_two_csv_fields

#: Output schema of the typed CSV scan: two nullable doubles, as Spark names headerless columns.
CSV_POINT_SCHEMA = StructType([StructField("_c0", DoubleType()), StructField("_c1", DoubleType())])


def _fields(df: DataFrame, keep: list[str], line_col: str) -> DataFrame:
    """``keep`` and the first two fields of each line, cleaned, as ``__f0`` and ``__f1``.

    The raw fields are cut out in a projection of their own, so that each is found once however
    often the cleaning looks at it.
    """
    raw = df.select(*keep, csv_field(line_col, 0).alias("__r0"), csv_field(line_col, 1).alias("__r1"))
    return raw.select(*keep, clean_field(F.col("__r0")).alias("__f0"), clean_field(F.col("__r1")).alias("__f1"))


def parse_csv_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, blank_lines: bool = False) -> DataFrame:
    """Typed rows from landed CSV lines: ``keep`` columns plus ``_c0`` and ``_c1``.

    An empty line gives no row, or two nulls with ``blank_lines``; every other line gives one row,
    with null where a field is missing or not a number. NaN and infinities are kept for the caller
    to judge.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    cleaned = _fields(lines if blank_lines else lines.where(F.col(line_col) != F.lit("")), keep, line_col)
    return cleaned.select(*keep, field_to_double(F.col("__f0")).alias("_c0"), field_to_double(F.col("__f1")).alias("_c1"))


def first_file_deliveries(
    lines: DataFrame, file_col: str = "file_name", time_col: str = "received_at"
) -> DataFrame:
    """Lines of each file's earliest delivery only; later deliveries of a file are ignored.

    The earliest delivery per file is a small aggregate (one row per file) joined back on
    ``(file, time)``; Spark broadcasts it when it is small and shuffles otherwise.
    """
    first = lines.groupBy(file_col).agg(F.min(time_col).alias(time_col))
    return lines.join(first, [file_col, time_col], "left_semi")


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder (or file) of headerless two-column CSV into ``_c0``, ``_c1`` doubles.

    Blank lines are skipped; surplus fields are ignored; malformed fields become null.
    """
    return parse_csv_lines(spark.read.text(path), "value", keep=[])


def write_points_csv(df: DataFrame, path: str, cols: tuple[str, str] = ("x", "y")) -> None:
    """Write two numeric columns as a headerless CSV folder (one line per row).

    Doubles are written in the JVM's shortest round-trip form, so reading the folder back
    with :func:`read_points_csv` returns the same numbers.
    """
    df.select(*[F.col(c).cast("double") for c in cols]).write.mode("errorifexists").option(
        "header", "false"
    ).csv(path)


__all__ = [
    "CSV_POINT_SCHEMA",
    "first_file_deliveries",
    "parse_csv_lines",
    "read_points_csv",
    "with_quarantine_reason",
    "write_points_csv",
]


def with_quarantine_reason(lines: DataFrame, line_col: str = "line", out: str = "reason") -> DataFrame:
    """Add why a landed line is not a clean pair of finite numbers; null when it is one.

    The first reason that applies: 'blank' (empty line), 'field_count' (not exactly two
    fields), 'empty_field' (a field empty after trimming spaces and quotes), 'not_numeric'
    (a field is not a number), 'not_finite' (a field is NaN or infinite). Each stage is its
    own projection so the fields are cut out and cleaned once per line.
    """
    keep = lines.columns
    cleaned = _fields(lines.withColumn("__pair", has_two_csv_fields(line_col)), [*keep, "__pair"], line_col)
    typed = cleaned.select(
        *keep, "__pair", "__f0", "__f1", field_to_double(F.col("__f0")).alias("__v0"), field_to_double(F.col("__f1")).alias("__v1")
    )
    reason = (
        F.when(F.col(line_col) == F.lit(""), F.lit("blank"))
        .when(~F.col("__pair"), F.lit("field_count"))
        .when((F.col("__f0") == F.lit("")) | (F.col("__f1") == F.lit("")), F.lit("empty_field"))
        .when(F.col("__v0").isNull() | F.col("__v1").isNull(), F.lit("not_numeric"))
        .when(~is_finite("__v0") | ~is_finite("__v1"), F.lit("not_finite"))
    )
    return typed.select(*keep, reason.alias(out))
