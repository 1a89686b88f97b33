"""Column expressions shared by the operators (all built-in, JVM-side)."""

from pointscope.functions.numeric import (
    bin_index,
    is_finite,
    normalize_zero,
    scaled,
    squared_distance,
    unscaled,
)
from pointscope.functions.text import csv_field, csv_field_to_double, has_two_csv_fields

__all__ = [
    "bin_index",
    "csv_field",
    "csv_field_to_double",
    "has_two_csv_fields",
    "is_finite",
    "normalize_zero",
    "scaled",
    "squared_distance",
    "unscaled",
]
