"""Core tables and the previous warehouse to the next warehouse snapshot.

The calendar and the three lookups extend independently; the person dimension
is Type-1 merged from persons with profiles; the fact is rebuilt at policy
grain. Reports use :func:`star` which computes the same rows lazily without
numbering inserted dimension rows or facts.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.operators import constraints, dimensions, facts
from memberstar.plans.core_load import LoadCheckError, RunStopped, counts
from memberstar.sources.intake import utc_date
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import LOOKUP_TABLES, SnapshotStore, read_table

# Columns each input table contributes to a warehouse load.
INPUT_COLUMNS = {
    "person": ("person_id", "age", "children", "sex", "region"),
    "health_profile": ("person_id", "bmi", "smoker"),
    "insurance_policy": ("policy_id", "person_id", "policy_start_dt", "policy_status"),
    "policy_charge": ("policy_id", "annual_charge", "currency_code"),
    "dim_date": ("date_key", "date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend"),
    "dim_sex": ("sex_key", "sex"),
    "dim_smoker": ("smoker_key", "smoker"),
    "dim_region": ("region_key", "region"),
    "dim_person": ("person_key", "person_id", "age", "children", "sex_key", "smoker_key", "region_key", "created_utc"),
}

WAREHOUSE_METRICS = (
    ("dim_date_rows", "dim_date"),
    ("dim_sex_rows", "dim_sex"),
    ("dim_smoker_rows", "dim_smoker"),
    ("dim_region_rows", "dim_region"),
    ("dim_person_rows", "dim_person"),
    ("fact_rows", "fact_insurance_charge"),
)


def read_inputs(spark: SparkSession, data_dir: str, names=tuple(INPUT_COLUMNS)) -> dict[str, DataFrame]:
    """The named input tables, each restricted to the columns the warehouse uses."""
    return {n: read_table(spark, data_dir, n, INPUT_COLUMNS[n]) for n in names}


@dataclass
class Dimensions:
    dim_date: DataFrame
    dim_sex: DataFrame
    dim_smoker: DataFrame
    dim_region: DataFrame
    source: DataFrame
    target: DataFrame


def extended_calendar(t: dict[str, DataFrame], week_start: str = "monday") -> DataFrame:
    """The given calendar with the missing days of the policy date range."""
    calendar = dimensions.build_calendar(dimensions.date_bounds(t["insurance_policy"]), week_start)
    return dimensions.extend_dim_date(t["dim_date"], calendar)


def extended_lookups(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three given lookups with the values of the core tables that they lack."""
    return {
        "dim_sex": dimensions.extend_lookup(t["dim_sex"], t["person"], "sex", "sex_key"),
        "dim_smoker": dimensions.extend_lookup(t["dim_smoker"], t["health_profile"], "smoker", "smoker_key"),
        "dim_region": dimensions.extend_lookup(t["dim_region"], t["person"], "region", "region_key"),
    }


def extend_dimensions(t: dict[str, DataFrame], week_start: str = "monday") -> Dimensions:
    """Extended calendar and lookups, the merge source, and the previous person dimension.

    The lookups are written and read back: Spark then knows how small they are
    and does not shuffle every person by sex, smoker and region to join them.
    """
    lookups = {name: write_scratch(df, name) for name, df in extended_lookups(t).items()}
    attrs = dimensions.person_attributes(t["person"], t["health_profile"])
    source = dimensions.merge_source(attrs, *[lookups[n] for n in LOOKUP_TABLES])
    return Dimensions(extended_calendar(t, week_start), *[lookups[n] for n in LOOKUP_TABLES], source, t["dim_person"])


def star(t: dict[str, DataFrame]) -> DataFrame:
    """Star rows of the warehouse the given tables would load, computed lazily for reports.

    Reports need category values, not surrogate keys, so this skips numbering
    new lookup members: a merged person's values are its source values, or
    those its earlier keys name in the given lookups. Every non-null start
    date is in the extended calendar, whose rows for new days follow the
    calendar rule; so only the given calendar is joined.
    """
    people = dimensions.merged_values(
        t["dim_person"], dimensions.person_attributes(t["person"], t["health_profile"]),
        t["dim_sex"], t["dim_smoker"], t["dim_region"],
    )
    return facts.star_rows_by_value(t["insurance_policy"], t["policy_charge"], people, t["dim_date"])


def require_policy_dates(t: dict[str, DataFrame]) -> None:
    """Fail before any write when no policy has a start date."""
    dimensions.date_bounds(t["insurance_policy"]).collect()


def require_unique_source(source: DataFrame) -> None:
    if not constraints.rules_hold({"source": source}, {}, [("source", "person_id")], []):
        repeated = dimensions.repeated_keys(source).limit(5).collect()
        raise LoadCheckError(f"merge source holds person_id more than once: {[r['person_id'] for r in repeated]}")


def checked_source(source: DataFrame) -> DataFrame:
    """The merge source, computed once for all its uses; fails when a person_id repeats."""
    written = write_scratch(source, "merge-source")
    require_unique_source(written)
    return written


def merged_person_dimension(d: Dimensions, run_ts: _dt.datetime) -> DataFrame:
    return dimensions.merge_type1(d.target, checked_source(d.source), run_ts)


def replay_monthly_merges(t: dict[str, DataFrame], person_created: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The person dimension after one Type-1 merge per month of person creation, oldest month first.

    Step M merges every person created up to the end of month M, with current
    attribute values. A person therefore enters at the step of its creation
    month and later steps rewrite the same values, so the final dimension is
    one merge of all persons whose inserts are numbered by (creation month,
    person_id). It is computed that way: one shuffle join instead of one
    merge per month.
    """
    d = extend_dimensions(t)
    months = person_created.select("person_id", F.trunc(utc_date("created_at"), "month").alias("_order_month"))
    attrs = dimensions.person_attributes(t["person"], t["health_profile"]).join(months, "person_id")
    source = checked_source(dimensions.merge_source(attrs, d.dim_sex, d.dim_smoker, d.dim_region))
    merged = dimensions.merge_type1(d.target, source, run_ts, insert_order=["_order_month", "person_id"])
    return merged.select(*dimensions.PERSON_DIM_COLUMNS)


def load_warehouse(t: dict[str, DataFrame], store: SnapshotStore, snapshot: str, run_ts: _dt.datetime,
                   reuse_complete: bool = False, publish: bool = True,
                   stop_after: str | None = None, require_columns: bool = False) -> dict[str, DataFrame]:
    """Extend, merge and rebuild the warehouse into ``snapshot``; check and publish it.

    Lookups and the calendar are written first and read back, so the person
    merge and the fact use the stored keys. ``stop_after`` stops the load
    after writing the named table with :class:`RunStopped`. ``require_columns``
    refuses missing values and over-long texts too, which a warehouse built from
    unconstrained core tables may hold.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        out = store.write(df, snapshot, name, reuse_complete)
        if stop_after == name:
            raise RunStopped(name)
        return out

    require_policy_dates(t)
    written = {"dim_date": write(extended_calendar(t), "dim_date")}
    for name, df in extended_lookups(t).items():
        written[name] = write(df, name)
    source = checked_source(dimensions.merge_source(
        dimensions.person_attributes(t["person"], t["health_profile"]),
        written["dim_sex"], written["dim_smoker"], written["dim_region"],
    ))
    written["dim_person"] = write(dimensions.merge_type1(t["dim_person"], source, run_ts), "dim_person")
    fact = facts.load_fact(t["insurance_policy"], t["policy_charge"], written["dim_person"], written["dim_date"], run_ts)
    written["fact_insurance_charge"] = write(fact, "fact_insurance_charge")
    check_warehouse(written, require_columns)
    if publish:
        store.publish(snapshot, tuple(written))
    return written


def check_warehouse(written: dict[str, DataFrame], require_columns: bool = False) -> None:
    """Unique keys of every dimension, all foreign keys, the fact's policy grain and, if asked, its columns."""
    if constraints.warehouse_rules_hold(written, require_columns):
        return
    fact = written["fact_insurance_charge"]
    checks = [
        constraints.violation_counts(written).select(F.col("check_name").alias("constraint_name"), F.col("violations").alias("n")),
        fact.join(written["dim_person"].select("person_key"), "person_key", "left_anti")
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("FK_fact_person").alias("constraint_name"), "n"),
        fact.withColumnRenamed("policy_start_date_key", "date_key")
        .join(written["dim_date"].select("date_key"), "date_key", "left_anti")
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("FK_fact_date").alias("constraint_name"), "n"),
        constraints.duplicate_values(fact, "fact_insurance_charge", "policy_id")
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("UQ_fact_policy_id").alias("constraint_name"), "n"),
    ]
    if require_columns:
        name = F.concat_ws("_", F.lit("NN"), "table_name", "column_name")
        checks.append(constraints.warehouse_column_problems(written).groupBy(name.alias("constraint_name")).agg(
            F.count(F.lit(1)).alias("n")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    failed = out.filter(F.col("n") > 0).collect()
    raise LoadCheckError("warehouse breaks integrity rules: " + ", ".join(f"{r[0]}={r[1]}" for r in failed))


def warehouse_counts(written: dict[str, DataFrame]) -> DataFrame:
    return counts(written, WAREHOUSE_METRICS)
