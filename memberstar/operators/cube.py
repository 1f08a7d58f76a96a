"""Keeping the dashboard cube current by what a warehouse load changed.

A policy that kept its segment adds nothing. One that changed it is taken off its
old cell and added to the new one, and one that the warehouse did not hold before
is added. The cube changes by the subtotals of these few cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberstar.functions.money import TOTAL_TYPE, mean_of
from memberstar.operators.reports import SLICERS

PLACE = ("region", "sex", "smoker")


def known_people(dim_person: DataFrame, dim_sex: DataFrame, dim_smoker: DataFrame, dim_region: DataFrame) -> DataFrame:
    """The person dimension with the values that its keys name; an unknown key gives NULL."""
    return (
        dim_person.select("person_id", "sex_key", "smoker_key", "region_key")
        .join(dim_sex, "sex_key", "left").join(dim_smoker, "smoker_key", "left").join(dim_region, "region_key", "left")
        .select("person_id", *PLACE)
    )


def cell_changes(policy: DataFrame, charge: DataFrame, before: DataFrame, after: DataFrame, dates_before: DataFrame) -> DataFrame:
    """By how much policies and total charge of each cell (region, sex, smoker, year) change.

    ``before`` and ``after`` hold person_id and values of the persons that the
    warehouse knew and knows now; ``dates_before`` the days of its calendar.
    """
    known = before.select("person_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in PLACE])
    people = after.select("person_id", *PLACE).join(known, "person_id", "left")
    dates = dates_before.select(F.col("date").alias("policy_start_dt"), F.lit(True).alias("_dated"))
    rows = (
        policy.select("policy_id", "person_id", "policy_start_dt").filter("policy_start_dt IS NOT NULL")
        .join(dates, "policy_start_dt", "left").join(charge.select("policy_id", "annual_charge"), "policy_id").join(people, "person_id")
    )
    was_in = F.col("_known").isNotNull() & F.col("_dated").isNotNull()
    stayed = was_in
    for c in PLACE:
        stayed = stayed & F.equal_null(c, F.col(f"_{c}"))

    def cell(prefix: str, sign: int) -> Column:
        return F.struct(*[F.col(prefix + c).alias(c) for c in PLACE], F.lit(sign).alias("n"), (F.col("annual_charge") * sign).alias("amount"))

    moves = rows.filter(~stayed).select(
        F.year("policy_start_dt").cast("smallint").alias("year"), F.inline(F.array_compact(F.array(F.when(was_in, cell("_", -1)), cell("", 1)))))
    return moves.groupBy(*SLICERS).agg(F.sum("n").alias("policies"), F.sum("amount").cast(TOTAL_TYPE).alias("total_charge"))


def cube_changes(cube: DataFrame, cells: DataFrame) -> DataFrame:
    """Every figure of ``cube`` that changes with ``cells``, before and after; NULL in a slicer means all its values."""
    change = cells.cube(*SLICERS).agg(F.sum("policies").alias("_n"), F.sum("total_charge").alias("_amount"))
    change = change.filter("_n != 0 OR _amount != 0").select(*[F.col(c).alias(f"_{c}") for c in SLICERS], "_n", "_amount")
    found = change.join(cube, _same_cell(), "left")
    before, after = F.coalesce("policies", F.lit(0)), F.coalesce("policies", F.lit(0)) + F.col("_n")
    total = F.coalesce("total_charge", F.lit(0)) + F.col("_amount")
    return found.select(
        *[F.col(f"_{c}").alias(c) for c in SLICERS], before.cast("bigint").alias("policies_before"), after.cast("bigint").alias("policies_after"),
        F.when(before > 0, F.col("total_charge")).cast(TOTAL_TYPE).alias("total_before"), F.when(after > 0, total).cast(TOTAL_TYPE).alias("total_after"))


def refreshed_cube(cube: DataFrame, changes: DataFrame) -> DataFrame:
    """``cube`` with the figures of :func:`cube_changes`; the row over everything stays without policies too.

    Each policy in the cube has a charge, as the core schema asks for.
    """
    new = changes.select(*[F.col(c).alias(f"_{c}") for c in SLICERS], "policies_after", "total_after")
    both = cube.join(new, _same_cell(), "full_outer")
    changed = F.col("policies_after").isNotNull()
    values = {c: F.when(F.col("policies").isNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in SLICERS}
    rows = both.select(
        *[v.alias(c) for c, v in values.items()], F.when(changed, F.col("policies_after")).otherwise(F.col("policies")).alias("policies"),
        F.when(changed, F.col("total_after")).otherwise(F.col("total_charge")).alias("total_charge"))
    everything = F.coalesce(*[F.col(c).cast("string") for c in SLICERS]).isNull()
    return rows.filter((F.col("policies") > 0) | everything).withColumn("avg_charge", mean_of(F.col("total_charge"), F.col("policies")))


def _same_cell() -> Column:
    same = F.lit(True)
    for c in SLICERS:
        same = same & F.equal_null(c, F.col(f"_{c}"))
    return same
