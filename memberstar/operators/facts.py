"""The charge fact and the denormalized star rows reports read.

Join order is written by hand: the calendar first (small, bounded by the date
span, so Spark broadcasts it after checking its size), then the charge on
``policy_id``, then the person dimension on ``person_id``. The last two sides
grow with the data and are shuffle joins; adaptive execution splits a person
holding a large share of the policies across tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.operators.keys import assign_dense_keys

FACT_COLUMNS = (
    "fact_id", "policy_id", "person_key", "policy_start_date_key", "annual_charge", "currency_code", "load_utc",
)
STAR_COLUMNS = (
    "policy_id", "person_id", "age", "children", "region", "sex", "smoker", "year", "policy_start_date",
    "annual_charge",
)


def _dated_charged_policies(policy: DataFrame, charge: DataFrame, dim_date: DataFrame, date_columns) -> DataFrame:
    p = policy.select("policy_id", "person_id", F.col("policy_start_dt").alias("date"))
    d = dim_date.select("date", *date_columns)
    c = charge.select("policy_id", "annual_charge", "currency_code")
    return p.join(d, "date").join(c, "policy_id")


def fact_rows(policy: DataFrame, charge: DataFrame, dim_person: DataFrame, dim_date: DataFrame,
              run_ts: _dt.datetime) -> DataFrame:
    """Charged policies whose person is in the dimension and whose start date is in the calendar."""
    base = _dated_charged_policies(policy, charge, dim_date, ["date_key"])
    return base.join(dim_person.select("person_id", "person_key"), "person_id").select(
        "policy_id", "person_key", F.col("date_key").alias("policy_start_date_key"),
        "annual_charge", "currency_code", F.lit(run_ts).cast("timestamp").alias("load_utc"),
    )


def load_fact(policy: DataFrame, charge: DataFrame, dim_person: DataFrame, dim_date: DataFrame,
              run_ts: _dt.datetime, first_fact_id: int = 1) -> DataFrame:
    """The fact at policy grain, ``fact_id`` dense in policy id order."""
    rows = fact_rows(policy, charge, dim_person, dim_date, run_ts)
    return assign_dense_keys(rows, ["policy_id"], "fact_id", start=first_fact_id).select(*FACT_COLUMNS)


def star_rows_by_value(policy: DataFrame, charge: DataFrame, people: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Star rows from merged person values; calendar attributes from ``dim_date`` or the calendar rule.

    Every policy with a start date has a calendar row: a given one when the
    date is in ``dim_date``, else one built by the calendar rule.
    """
    p = policy.select("policy_id", "person_id", F.col("policy_start_dt").alias("policy_start_date")).filter(
        F.col("policy_start_date").isNotNull()
    )
    given = dim_date.select(F.col("date").alias("policy_start_date"), F.col("year").alias("_given_year"))
    rows = (
        p.join(given, "policy_start_date", "left")
        .join(charge.select("policy_id", "annual_charge", "currency_code"), "policy_id")
        .join(people.select("person_id", "age", "children", "sex", "smoker", "region"), "person_id")
    )
    return rows.withColumn(
        "year", F.coalesce(F.col("_given_year"), F.year("policy_start_date").cast("smallint"))
    ).drop("_given_year")


def star_view(star: DataFrame) -> DataFrame:
    return star.select(*STAR_COLUMNS)


def join_loss(policy: DataFrame, charge: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Why policies miss the fact: first of no charge, no start date, no person in the dimension."""
    charged = charge.select("policy_id").withColumn("_charged", F.lit(True))
    known = person_ids.select("person_id").withColumn("_known", F.lit(True))
    p = policy.select("policy_id", "person_id", "policy_start_dt")
    flagged = p.join(charged, "policy_id", "left").join(known, "person_id", "left")
    reason = (
        F.when(F.col("_charged").isNull(), F.lit("no charge"))
        .when(F.col("policy_start_dt").isNull(), F.lit("no start date"))
        .when(F.col("_known").isNull(), F.lit("no person in dimension"))
    )
    return (
        flagged.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("policies"))
    )
