"""Reading and writing: parquet tables, the typed feed of readings, and landed CSV text."""

from pointscope.sources.csv import (
    CSV_POINT_SCHEMA,
    first_file_deliveries,
    parse_csv_lines,
    read_points_csv,
    write_points_csv,
)
from pointscope.sources.points import first_deliveries, readings
from pointscope.sources.tables import read_table, write_table

__all__ = [
    "CSV_POINT_SCHEMA",
    "first_deliveries",
    "first_file_deliveries",
    "parse_csv_lines",
    "read_points_csv",
    "read_table",
    "readings",
    "write_points_csv",
    "write_table",
]
