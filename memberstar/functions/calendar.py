"""Calendar attributes of a date column, and the synthetic policy fields.

Weekdays run Monday = 1 to Sunday = 7 by default (``week_start="sunday"`` gives
Sunday = 1). Month and day names are English full names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base date of the synthetic policy start dates, and the cycle length in days.
POLICY_BASE_DATE = _dt.date(2024, 1, 1)
POLICY_DATE_CYCLE = 365
# Text placed before the zero-padded id in a policy number.
POLICY_PREFIX = "POL-"

CALENDAR_COLUMNS = (
    "date_key", "date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d: str | Column, week_start: str = "monday") -> Column:
    """1-7 weekday number; Monday = 1 unless ``week_start`` is ``"sunday"``."""
    if week_start == "monday":
        return (F.weekday(_col(d)) + 1).cast("tinyint")
    if week_start == "sunday":
        return F.dayofweek(_col(d)).cast("tinyint")
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def calendar_attributes(d: str | Column = "date", week_start: str = "monday") -> list[Column]:
    """The ten dim_date columns of a date, keyed yyyyMMdd."""
    x = _col(d)
    return [
        (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int").alias("date_key"),
        x.alias("date"),
        F.year(x).cast("smallint").alias("year"),
        F.quarter(x).cast("tinyint").alias("quarter"),
        F.month(x).cast("tinyint").alias("month"),
        F.date_format(x, "MMMM").alias("month_name"),
        F.dayofmonth(x).cast("tinyint").alias("day"),
        day_of_week(x, week_start).alias("day_of_week"),
        F.date_format(x, "EEEE").alias("day_name"),
        (F.weekday(x) >= 5).alias("is_weekend"),
    ]


def policy_number(person_id: str | Column) -> Column:
    """'POL-' and the id zero-padded to six digits; longer ids keep every digit."""
    x = _col(person_id)
    # formatting is slow, and ids of six digits or more need no zeros
    return F.when(x >= 100_000, F.concat(F.lit(POLICY_PREFIX), x.cast("string"))).otherwise(
        F.format_string(POLICY_PREFIX + "%06d", x))


def policy_start_date(person_id: str | Column, base: _dt.date = POLICY_BASE_DATE) -> Column:
    """Synthetic start date: the base date plus (id mod 365) days."""
    return F.date_add(F.lit(base), (_col(person_id) % POLICY_DATE_CYCLE).cast("int"))
