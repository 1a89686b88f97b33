"""Row filters and packing: drop incomplete rows, pack feature arrays, add row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _float_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    cols = list(cols) if cols is not None else df.columns
    return [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, (DoubleType, FloatType))]


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default) or NaN in a float one.

    A filter only: kept rows are unchanged and repeated rows stay repeated. Infinities are
    kept, as Spark's ``dropna`` does.
    """
    cols = list(cols) if cols is not None else df.columns
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        if c in _float_columns(df, cols):
            term = term & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def assemble_features(
    df: DataFrame, cols: Sequence[str], out: str = "features", keep: Sequence[str] = ()
) -> DataFrame:
    """Pack ``cols`` into one ``array<double>`` column, skipping rows with a null or NaN.

    This is the array form of MLlib's ``VectorAssembler(handleInvalid="skip")``; infinities
    are kept. Arrays stay inside Spark's own expressions; convert to an ML vector only at the
    MLlib boundary (``pyspark.ml.functions.array_to_vector``).
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df.where(cond).select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def with_row_id(df: DataFrame, out: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id per row (partition index in the high bits, no shuffle).

    Ids are unique within one evaluation but depend on partitioning, so never join on them
    across separate evaluations; write the result first if later stages refer to them.
    """
    return df.select(F.monotonically_increasing_id().alias(out), *df.columns)
