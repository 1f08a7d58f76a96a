"""Typing and rule-based validation of staged member rows.

``typed_columns`` cleans and types the seven raw text fields in one projection.
``reject_rules()`` lists the validation rules in evaluation order; a row is
labelled with the reason of the first rule it breaks, or NULL. Callers can pass
their own rule list: each rule is a reason and a Column predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberstar.functions.text import normalize_category, parse_decimal, parse_int

# Legal values of the category fields after normalization.
SEXES = ("male", "female")
SMOKER_VALUES = ("yes", "no")
REGIONS = ("northeast", "northwest", "southeast", "southwest")

# Inclusive bounds of the numeric fields.
AGE_RANGE = (0, 120)
BMI_RANGE = (10, 80)
CHILDREN_RANGE = (0, 20)

TYPED_COLUMNS = ("age_i", "sex_txt", "bmi_d", "children_i", "smoker_txt", "region_txt", "charges_d")


def typed_columns() -> list[Column]:
    """Cleaned and typed versions of the raw fields age, sex, bmi, children, smoker, region, charges."""
    return [
        parse_int("age").alias("age_i"),
        normalize_category("sex").alias("sex_txt"),
        parse_decimal("bmi", 5, 2).alias("bmi_d"),
        parse_int("children").alias("children_i"),
        normalize_category("smoker").alias("smoker_txt"),
        normalize_category("region").alias("region_txt"),
        parse_decimal("charges", 12, 2).alias("charges_d"),
    ]


def _outside(c: str, bounds: tuple[int, int]) -> Column:
    return ~F.col(c).between(bounds[0], bounds[1])


def _not_in(c: str, values: Sequence[str]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def reject_rules() -> list[tuple[str, Column]]:
    """The member rules in evaluation order. The missing-category rules come last."""
    return [
        ("age not numeric", F.col("age_i").isNull()),
        ("age out of range", _outside("age_i", AGE_RANGE)),
        ("invalid sex", _not_in("sex_txt", SEXES)),
        ("bmi not numeric", F.col("bmi_d").isNull()),
        ("bmi out of range", _outside("bmi_d", BMI_RANGE)),
        ("children not numeric", F.col("children_i").isNull()),
        ("children out of range", _outside("children_i", CHILDREN_RANGE)),
        ("invalid smoker", _not_in("smoker_txt", SMOKER_VALUES)),
        ("invalid region", _not_in("region_txt", REGIONS)),
        ("charges not numeric", F.col("charges_d").isNull()),
        ("charges negative", F.col("charges_d") < 0),
        ("missing sex", F.col("sex_txt").isNull()),
        ("missing smoker", F.col("smoker_txt").isNull()),
        ("missing region", F.col("region_txt").isNull()),
    ]


def first_failure(rules: Sequence[tuple[str, Column]] | None = None) -> Column:
    """Reason of the first rule that holds, else NULL. A rule whose predicate is unknown does not hold."""
    rules = list(rules) if rules is not None else reject_rules()
    expr = None
    for reason, predicate in rules:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def all_failures(rules: Sequence[tuple[str, Column]] | None = None) -> Column:
    """Reasons of all rules that hold, in rule order; the first is that of :func:`first_failure`."""
    rules = rules if rules is not None else reject_rules()
    return F.array_compact(F.array(*[F.when(predicate, F.lit(reason)) for reason, predicate in rules]))


def validate(typed: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``reject_reason`` to typed rows."""
    return typed.withColumn("reject_reason", first_failure(rules))
