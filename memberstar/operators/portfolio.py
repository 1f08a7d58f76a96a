"""The portfolio over time: policies in force by day, and charges against what was last usual.

Both are running results over days or months. Policies are first added up per day
or month, so the ordered steps see one row for each of these and not one a policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberstar.functions.money import DIFF_TYPE, TOTAL_TYPE, exact_mean
from memberstar.operators.reports import SEGMENT
from memberstar.sources.scratch import write_scratch

POLICY_MONTHS = 12
ENDED = "cancelled"


def policies_in_force(policy: DataFrame, charge: DataFrame, person: DataFrame) -> DataFrame:
    """Policies and their exact total charge for each day and region with a policy in force.

    A policy runs from its start date to the day before its anniversary. It adds
    one on its first day and takes one off on its anniversary; sums of these
    changes up to a day are the policies of that day, so no row per policy and
    day is made. Cancelled policies and those without a start date are left out.
    """
    started = policy.filter(F.col("policy_start_dt").isNotNull() & ~F.equal_null("policy_status", F.lit(ENDED)))
    rows = (
        started.select("policy_id", "person_id", "policy_start_dt")
        .join(charge.select("policy_id", "annual_charge"), "policy_id", "left")
        .join(person.select("person_id", "region"), "person_id", "left")
    )
    begin = F.struct(F.col("policy_start_dt").alias("day"), F.lit(1).alias("change"))
    end = F.struct(F.add_months("policy_start_dt", POLICY_MONTHS).alias("day"), F.lit(-1).alias("change"))
    amount = F.when(F.col("change") > 0, F.col("annual_charge")).otherwise(-F.col("annual_charge"))
    daily = rows.select("region", "annual_charge", F.inline(F.array(begin, end))).groupBy("region", "day").agg(
        F.sum("change").alias("policies"), F.coalesce(F.sum(amount), F.lit(0)).alias("charged"),
        F.sum(F.when(F.col("annual_charge").isNotNull(), F.col("change")).otherwise(0)).alias("priced"),
    )
    by_day = Window.partitionBy("region").orderBy("day")  # one row a day with a change
    up_to = by_day.rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "region", "day", F.lead("day").over(by_day).alias("until"),
        *[F.sum(c).over(up_to).alias(c) for c in ("policies", "charged", "priced")],
    ).filter(F.col("policies") > 0)
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return running.select(
        days.alias("day"), "region", "policies", F.when(F.col("priced") > 0, F.col("charged")).cast(TOTAL_TYPE).alias("total_charge"))


def charge_against_going_rate(star: DataFrame) -> DataFrame:
    """Each policy's charge next to the mean charge of the latest earlier month in which its segment had policies.

    A policy of its segment's first month has nothing to compare with.
    """
    month = F.trunc("policy_start_date", "month").alias("month")
    rows = write_scratch(star.select("policy_id", *SEGMENT, month, "annual_charge"), "segment-charges")
    rates = rows.groupBy(*SEGMENT, "month").agg(exact_mean("annual_charge").alias("rate"))
    earlier = Window.partitionBy(*SEGMENT).orderBy("month")  # one row a month
    # written, so that Spark sees how small it is and does not shuffle all policies by segment
    last_known = write_scratch(rates.select(
        *[F.col(c).alias(f"_{c}") for c in (*SEGMENT, "month")],
        F.lag("month").over(earlier).alias("rate_month"), F.lag("rate").over(earlier).alias("going_rate")), "going-rates")
    same = F.col("month") == F.col("_month")
    for c in SEGMENT:
        same = same & F.equal_null(c, F.col(f"_{c}"))
    return rows.join(last_known, same).select(
        "policy_id", "rate_month", "going_rate", (F.col("annual_charge") - F.col("going_rate")).cast(DIFF_TYPE).alias("deviation"))
