"""Persons who were loaded several times with slightly different data.

Two records match when all their values but one at most are equal. Whichever
value that is, the records agree on all others, so each record is entered once
for every value left out, and records that meet there match. No pairs are
compared. Equal records are taken together first: what meets under one entry then
differs in the one value left out, and a record that was loaded very often is one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberstar.operators.components import connected_components
from memberstar.sources.scratch import write_scratch

RECORD_VALUES = ("age", "sex", "region", "children", "bmi", "smoker", "policy_start_dt", "annual_charge")


def person_records(person: DataFrame, health_profile: DataFrame, policy: DataFrame, charge: DataFrame) -> DataFrame:
    """person_id and ``RECORD_VALUES`` of each person who has all of them; policy values are those of the first priced policy."""
    priced = policy.select("policy_id", "person_id", "policy_start_dt").join(charge.select("policy_id", "annual_charge"), "policy_id")
    first = priced.groupBy("person_id").agg(F.min_by(F.struct("policy_start_dt", "annual_charge"), "policy_id").alias("first"))
    return (
        person.select("person_id", "age", "sex", "region", "children")
        .join(health_profile.select("person_id", "bmi", "smoker"), "person_id")
        .join(first, "person_id").select("person_id", *RECORD_VALUES[:6], "first.*").dropna()
    )


def _digest(columns: Sequence[str], name: str) -> Column:
    """128 bits, so that different values are never taken for equal."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")).alias(name)


def link_records(records: DataFrame, values: Sequence[str] = RECORD_VALUES) -> DataFrame:
    """person_id and member_id, the smallest person_id of the group, for every record that is linked to another.

    ``records`` has a unique person_id and ``values``, none of them NULL. Matches
    link records directly or through others.
    """
    own = write_scratch(records.select("person_id", *values, _digest(values, "record")), "records")
    same = own.groupBy("record").agg(F.min("person_id").alias("id"), F.count("*").alias("copies"), *[F.first(v).alias(v) for v in values])
    same = write_scratch(same, "distinct-records")
    entries = F.array(*[F.struct(F.lit(i).alias("left_out"), _digest([v for v in values if v != left], "rest")) for i, left in enumerate(values)])
    entered = same.select("id", F.inline(entries))
    met = entered.groupBy("left_out", "rest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    met = write_scratch(met.drop("last"), "matches")  # read back, so that a frequent entry can be split in the join
    links = entered.join(met, ["left_out", "rest"]).filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    groups = groups.union(groups.select("component", "component")).distinct()
    members = same.select("record", "id", "copies").join(groups, "id", "left").filter("component IS NOT NULL OR copies > 1")
    return own.select("person_id", "record").join(members, "record").select("person_id", F.coalesce("component", "id").alias("member_id"))
