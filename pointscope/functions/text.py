"""Expressions that turn landed CSV text into typed values.

A landed line is headerless two-column CSV. The fields are the pieces between commas that lie
outside double quotes. Each field is trimmed of spaces, loses one enclosing pair of double
quotes, and then converts strictly:

* ``NaN`` -> NaN; ``Inf``, ``+Inf``, ``Infinity``, ``+Infinity`` -> +infinity;
  ``-Inf``, ``-Infinity`` -> -infinity (spelling case matters);
* an ASCII decimal with optional sign, digits, point and exponent (``1``, ``-2.5``, ``.5``,
  ``3.``, ``1.5e3``, ``2E-2``) -> the nearest double;
* anything else -> null: the empty field, ``nan``, ``n/a``, ``NULL``, a Unicode minus,
  full-width digits, hex floats and Java's ``1.5f`` suffixes.

The strict check matters because the JVM's own number parser accepts forms (``0x1p3``,
``1.5d``) that are not numbers in a CSV file, and rejects ``+Inf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One field: text without commas and quotes, and quoted parts, the last of which may stay open.
#: The repeats never give back what they took, so a line of any length is read once.
FIELD_PATTERN = r'[^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+'

#: ASCII decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

#: Spellings of the special values, case-sensitive.
NAN_SPELLINGS = ["NaN"]
POSITIVE_INFINITY_SPELLINGS = ["Inf", "+Inf", "Infinity", "+Infinity"]
NEGATIVE_INFINITY_SPELLINGS = ["-Inf", "-Infinity"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field(line: Column | str, index: int) -> Column:
    """Raw field number ``index`` (from 0) of a CSV line; empty if the line has fewer fields."""
    return F.regexp_extract(_col(line), f"^(?:{FIELD_PATTERN},){{{index}}}({FIELD_PATTERN})", 1)


def has_two_csv_fields(line: Column | str) -> Column:
    """Whether a CSV line has exactly two fields."""
    return _col(line).rlike(f"^{FIELD_PATTERN},{FIELD_PATTERN}\\z")


def clean_field(field: Column) -> Column:
    """Trim spaces at both ends, then remove one enclosing pair of double quotes."""
    trimmed = F.trim(field, F.lit(" "))
    return F.when(
        (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"'),
        trimmed.substr(F.lit(2), F.length(trimmed) - 2),
    ).otherwise(trimmed)


def field_to_double(v: Column) -> Column:
    """Strict conversion of an already cleaned field (see :func:`clean_field`) to a double."""
    return (
        F.when(v.isin(*NAN_SPELLINGS), F.lit(float("nan")))
        .when(v.isin(*POSITIVE_INFINITY_SPELLINGS), F.lit(float("inf")))
        .when(v.isin(*NEGATIVE_INFINITY_SPELLINGS), F.lit(float("-inf")))
        .when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def csv_field_to_double(field: Column) -> Column:
    """Strict conversion of one raw CSV field to a double; null when it is not a number.

    For many rows prefer cleaning in one projection and converting in the next, so that the
    cleaned text is computed once (see :func:`pointscope.sources.csv.parse_csv_lines`).
    """
    return field_to_double(clean_field(field))
