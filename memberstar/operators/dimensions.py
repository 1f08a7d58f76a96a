"""Dimension maintenance: calendar, lookups and the Type-1 person dimension.

Dimensions only grow. A calendar gains the days of the policy date range it
lacks; a lookup gains unseen values with keys after its largest key; the person
dimension is upserted on ``person_id``, keeping keys and rows absent from the
source. Small sides (lookups, calendar) are left to Spark's size-checked
broadcast choice and adaptive re-planning; the person dimension grows with the
data and is always joined by shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberstar.functions.calendar import CALENDAR_COLUMNS, calendar_attributes
from memberstar.operators.keys import assign_dense_keys

# Days added before the first and after the last policy start date.
CALENDAR_PAD_DAYS = 7
NO_POLICY_DATES = "insurance_policy has no data: no policy has a start date"

PERSON_DIM_ATTRIBUTES = ("age", "children", "sex_key", "smoker_key", "region_key")
PERSON_DIM_COLUMNS = ("person_key", "person_id", *PERSON_DIM_ATTRIBUTES, "created_utc")


def date_bounds(policy: DataFrame, column: str = "policy_start_dt", pad_days: int = CALENDAR_PAD_DAYS) -> DataFrame:
    """One row (start_date, end_date): first and last date widened by ``pad_days``.

    Evaluating it fails when no row has a date.
    """
    agg = policy.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    empty = F.col("_lo").isNull()
    return agg.select(
        F.when(empty, F.raise_error(F.lit(NO_POLICY_DATES))).otherwise(F.date_sub("_lo", pad_days)).cast("date").alias("start_date"),
        F.when(empty, F.raise_error(F.lit(NO_POLICY_DATES))).otherwise(F.date_add("_hi", pad_days)).cast("date").alias("end_date"),
    )


def build_calendar(bounds: DataFrame, week_start: str = "monday") -> DataFrame:
    """One calendar row per day from start_date to end_date, both included."""
    days = bounds.select(F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(*calendar_attributes("date", week_start))


def missing_days(existing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar rows for dates that the existing calendar lacks."""
    return calendar.join(existing.select("date"), "date", "left_anti").select(*CALENDAR_COLUMNS)


def extend_dim_date(existing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Existing calendar rows unchanged, plus calendar rows for dates it lacks."""
    return existing.select(*CALENDAR_COLUMNS).unionByName(missing_days(existing, calendar))


def new_members(existing: DataFrame, candidates: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Non-null values that the lookup lacks, keyed after its largest key in value order.

    New members are distinct category values, so the numbering window sees at
    most one row per new value, not one per data row.
    """
    new = (
        candidates.select(value_col).filter(F.col(value_col).isNotNull()).distinct()
        .join(existing.select(value_col), value_col, "left_anti")
    )
    top = F.coalesce(existing.agg(F.max(key_col)).scalar(), F.lit(0))
    return new.select(
        (top + F.row_number().over(Window.orderBy(value_col))).cast("bigint").alias(key_col), value_col
    )


def extend_lookup(existing: DataFrame, candidates: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Existing lookup rows plus those of :func:`new_members`."""
    return existing.select(key_col, value_col).unionByName(new_members(existing, candidates, value_col, key_col))


def person_attributes(person: DataFrame, health_profile: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each person with a profile, and the attributes the person dimension needs (plus ``extra`` person columns)."""
    return person.select("person_id", "age", "children", "sex", "region", *extra).join(
        health_profile.select("person_id", "smoker"), "person_id"
    ).select("person_id", "age", "children", "sex", "smoker", "region", *extra)


def merge_source(attributes: DataFrame, dim_sex: DataFrame, dim_smoker: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Person attributes with category values replaced by lookup keys; rows with a NULL category drop out.

    Columns named ``_order_*`` pass through (they order inserted rows in a merge).
    """
    complete = attributes.filter(
        F.col("sex").isNotNull() & F.col("smoker").isNotNull() & F.col("region").isNotNull()
    )
    return (
        complete.join(dim_sex.select("sex", "sex_key"), "sex")
        .join(dim_smoker.select("smoker", "smoker_key"), "smoker")
        .join(dim_region.select("region", "region_key"), "region")
        .select("person_id", F.col("age").cast("tinyint").alias("age"),
                F.col("children").cast("tinyint").alias("children"), "sex_key", "smoker_key", "region_key",
                *[c for c in attributes.columns if c.startswith("_order_")])
    )


def repeated_keys(source: DataFrame, key: str = "person_id") -> DataFrame:
    """Source keys held by more than one row; a Type-1 merge refuses them."""
    return source.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def _matched(target: DataFrame, source: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(key, *[F.col(a).alias(f"_src_{a}") for a in attributes]).withColumn("_in_source", F.lit(True))
    return t.join(s, key, "full_outer")


def merged_attributes(target: DataFrame, source: DataFrame, key: str = "person_id",
                      attributes: Sequence[str] = PERSON_DIM_ATTRIBUTES) -> DataFrame:
    """Type-1 merge without surrogate keys: per key, the source's attributes if present, else the target's.

    Reports need only the attribute values, so they skip numbering inserts.
    The merged rows are exchanged again on the coalesced key before they meet
    the policies; that keeps both sides of the star join plain shuffle stages,
    which adaptive execution needs to split a holder with a large share of
    the policies across tasks.
    """
    j = _matched(target, source, key, attributes)
    in_source = F.col("_in_source").isNotNull()
    return j.select(key, *[F.when(in_source, F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a) for a in attributes])


def merged_values(target: DataFrame, attributes: DataFrame, dim_sex: DataFrame, dim_smoker: DataFrame,
                  dim_region: DataFrame) -> DataFrame:
    """Merged person attributes with category values instead of keys.

    Persons whose sex, smoker and region are all known take their current
    values; other dimension rows keep the values their keys name in the given
    lookups (NULL for an unknown key).
    """
    source = attributes.filter(
        F.col("sex").isNotNull() & F.col("smoker").isNotNull() & F.col("region").isNotNull()
    ).select("person_id", F.col("age").cast("tinyint").alias("age"), F.col("children").cast("tinyint").alias("children"),
             "sex", "smoker", "region")
    earlier = (
        target.select("person_id", "age", "children", "sex_key", "smoker_key", "region_key")
        .join(dim_sex.select("sex_key", "sex"), "sex_key", "left")
        .join(dim_smoker.select("smoker_key", "smoker"), "smoker_key", "left")
        .join(dim_region.select("region_key", "region"), "region_key", "left")
    )
    return merged_attributes(earlier, source, attributes=("age", "children", "sex", "smoker", "region"))


def merge_type1(
    target: DataFrame,
    source: DataFrame,
    run_ts: _dt.datetime,
    key: str = "person_id",
    surrogate: str = "person_key",
    attributes: Sequence[str] = PERSON_DIM_ATTRIBUTES,
    created: str = "created_utc",
    insert_order: Sequence[str | Column] | None = None,
    first_key: int | Column | None = None,
) -> DataFrame:
    """Type-1 upsert on ``key``.

    A matched row takes the source attributes and keeps its surrogate key and
    creation time; a target row absent from the source is unchanged; a new key
    is inserted with the next surrogate keys in ``insert_order`` (default:
    ``key``; it must end in a unique column) and ``run_ts``. Inserted keys
    start at ``first_key``, by default one above the target's largest key.
    Values are chosen by presence, so a NULL in the source overwrites.
    """
    order = list(insert_order) if insert_order is not None else [key]
    s = source.select(key, *attributes, *[c for c in source.columns if c.startswith("_order_")])
    t = target.select(surrogate, key, *attributes, created)
    j = _matched(t, s, key, attributes)
    in_source = F.col("_in_source").isNotNull()
    in_target = F.col("_in_target").isNotNull()
    kept = j.filter(in_target).select(
        surrogate, key,
        *[F.when(in_source, F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a) for a in attributes],
        created,
    )
    inserts = s.join(t.select(key), key, "left_anti")
    top = first_key if first_key is not None else F.coalesce(t.agg(F.max(surrogate)).scalar(), F.lit(0)) + F.lit(1)
    keyed = assign_dense_keys(inserts, order, surrogate, start=top).select(
        surrogate, key, *attributes, F.lit(run_ts).cast("timestamp").alias(created)
    )
    return kept.unionByName(keyed)


def merge_outcomes(target: DataFrame, source: DataFrame, key: str = "person_id",
                   attributes: Sequence[str] = PERSON_DIM_ATTRIBUTES) -> DataFrame:
    """Persons per merge outcome: inserted, updated, unchanged, untouched (zeros included)."""
    j = _matched(target.select(key, *attributes), source.select(key, *attributes), key, attributes)
    in_s = F.col("_in_source").isNotNull()
    in_t = F.col("_in_target").isNotNull()
    changed = None
    for a in attributes:
        diff = ~F.col(a).eqNullSafe(F.col(f"_src_{a}"))
        changed = diff if changed is None else (changed | diff)
    counts = j.agg(
        F.count_if(in_s & ~in_t).alias("inserted"),
        F.count_if(in_s & in_t & changed).alias("updated"),
        F.count_if(in_s & in_t & ~changed).alias("unchanged"),
        F.count_if(in_t & ~in_s).alias("untouched"),
    )
    return counts.select(F.expr(
        "stack(4, 'inserted', inserted, 'updated', updated, 'unchanged', unchanged, 'untouched', untouched)"
        " AS (outcome, persons)"
    ))
