"""Column-level building blocks.

Each function maps Columns to a Column built only from Spark SQL
expressions, so it stays inside whole-stage code generation and never
round-trips rows through Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Square feet in one square metre, as the price reports use it.
SQFT_PER_SQM = 10.764

# Inclusive bounds of the analysis window for deed dates.
ANALYSIS_START = _dt.date(1990, 1, 1)
ANALYSIS_END = _dt.date(2024, 12, 31)

# Deed dates are day-month-year with one- or two-digit day and month and a
# four-digit year, nothing else around them.
DEED_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

# A finite decimal number: optional sign, digits with an optional decimal
# point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number, also as tools write it that keep whole numbers as doubles.
WHOLE_PATTERN = r"^([+-]?[0-9]+)([.]0*)?\z"

# Leading or trailing white space of any kind, tabs and Unicode spaces
# included.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_deed_date(c: Column | str) -> Column:
    """Deed date text to a date; anything that is not a real d-M-yyyy date
    (31 February, two-digit years, padding, other separators) becomes null."""
    c = _col(c)
    return F.when(c.rlike(DEED_DATE_PATTERN),
                  F.try_to_date(c, "d-M-yyyy"))


def in_analysis_window(d: Column | str) -> Column:
    """True when a date lies in the inclusive analysis window."""
    return _col(d).between(F.lit(ANALYSIS_START), F.lit(ANALYSIS_END))


def to_finite_double(c: Column | str, data_type: T.DataType) -> Column:
    """Numeric text or number to a finite double, anything else to null.

    Text must look like a plain decimal number (so ``1,000``, ``12d``,
    ``NaN`` and ``inf`` are rejected); numbers keep their value unless they
    are NaN or infinite.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    else:
        value = c.cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
                  value)


def to_whole_number(c: Column | str, data_type: T.DataType) -> Column:
    """Text holding a whole number (``12`` or ``12.0``) to an integer type;
    other text and numbers beyond the type become null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast(data_type))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields null for a null side or a zero divisor."""
    return F.try_divide(_col(num), _col(den))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals (0.125 -> 0.12,
    2.675 -> 2.68), the way array libraries round binary doubles."""
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def per_sqft(price_per_sqm: Column | str) -> Column:
    """Price per square metre to price per square foot."""
    return _col(price_per_sqm) / F.lit(SQFT_PER_SQM)


def clean_label(c: Column | str, fill: str = "Unknown") -> Column:
    """Strip surrounding white space; null or blank becomes ``fill``."""
    stripped = F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")
    return F.when(stripped.isNull() | (stripped == ""), F.lit(fill)) \
        .otherwise(stripped)


def contains_flag(c: Column | str, needle: str) -> Column:
    """1 when the text contains ``needle`` (case-sensitive), else 0."""
    return F.coalesce(_col(c).contains(needle), F.lit(False)).cast("int")
