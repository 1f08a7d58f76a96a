"""Exact decimal aggregates for money columns.

A mean is reported as ``decimal(16,6)``, rounded half away from zero from the
exact quotient of the decimal sum and the row count. It is computed in whole
cents with exact integer division (``A - A % B`` is a multiple of ``B``), so no
intermediate rounding step can move the sixth decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MEAN_TYPE = DecimalType(16, 6)
DIFF_TYPE = DecimalType(17, 6)
TOTAL_TYPE = DecimalType(22, 2)
_WIDE = DecimalType(38, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: str | Column) -> Column:
    """Aggregate: exact sum of a two-decimal money column as decimal(22,2); NULL over no values."""
    return F.sum(_col(c)).cast(TOTAL_TYPE)


def exact_mean(c: str | Column) -> Column:
    """Aggregate: exact mean of a two-decimal column, rounded half away from zero to 6 places.

    NULL values are skipped; the mean over no values is NULL.
    """
    x = _col(c)
    return mean_of(F.sum(x), F.count(x))


def mean_of(total: Column, count: Column, mean_type: DecimalType = MEAN_TYPE) -> Column:
    """The same mean from a two-decimal total and the number of values in it."""
    cents = (total * F.lit(100)).cast(_WIDE)
    n = count.cast(_WIDE)
    # |mean| in millionths, rounded half up: floor((2 * |cents| * 10^4 + n) / (2 * n)).
    a = (F.abs(cents) * F.lit(20000) + n).cast(_WIDE)
    b = (n * F.lit(2)).cast(_WIDE)
    whole = ((a - a % b) / b).cast(_WIDE)
    micro = F.when(cents < 0, -whole).otherwise(whole)
    scaled = (micro * F.lit("0.000001").cast(DecimalType(7, 6))).cast(mean_type)
    return F.when(n > 0, scaled).otherwise(F.lit(None).cast(mean_type))


def mean_difference(a: str | Column, b: str | Column) -> Column:
    """a - b of two means as decimal(17,6); NULL when either is NULL."""
    return (_col(a) - _col(b)).cast(DIFF_TYPE)
