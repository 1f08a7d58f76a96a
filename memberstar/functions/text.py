"""Column expressions that clean and type the delimited text fields.

Only the space character (U+0020) counts as padding. CR and LF are removed from
numeric fields anywhere in the value, after trimming, so a space in front of a
trailing CR survives; the patterns below therefore allow inner padding.
A value is typed only when it matches its pattern, so exponents, hex, ``19.0``
as an integer and blank text never slip through a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional spaces, optional sign, digits, optional spaces.
INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
# Optional spaces, optional sign, digits with an optional point and optional
# digits, or a point followed by digits, then optional spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_numeric_text(c: str | Column) -> Column:
    """Trim spaces, then delete every CR and LF."""
    return F.replace(F.replace(F.trim(_col(c)), F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def parse_int(c: str | Column) -> Column:
    """Integer value of clean numeric text, NULL when it is not a plain integer or overflows."""
    x = clean_numeric_text(c)
    return F.when(x.rlike(INT_PATTERN), F.trim(x).try_cast("int"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal value rounded half away from zero; NULL when malformed or too wide."""
    x = clean_numeric_text(c)
    return F.when(x.rlike(DECIMAL_PATTERN), F.trim(x).try_cast(DecimalType(precision, scale)))


def normalize_category(c: str | Column) -> Column:
    """Trim spaces and lower-case; tabs, CR and accents stay."""
    return F.lower(F.trim(_col(c)))
