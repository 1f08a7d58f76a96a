"""Jobs that maintain the star schema from the core tables and the previous warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.functions.calendar import CALENDAR_COLUMNS
from memberstar.operators import constraints, cube, dimensions, facts, history, reports
from memberstar.plans import warehouse as wh
from memberstar.session import new_run_id, output_root, run_timestamp
from memberstar.sources.tables import LOOKUP_TABLES, SnapshotStore


def _store(spark: SparkSession, area: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output_root(spark)}/{area}")


def _publish_one(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    store = _store(spark, table)
    snap = new_run_id()
    out = store.write(df, snap, table)
    store.publish(snap, [table])
    return out


def policy_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last policy start date widened by a week; fails when there is none."""
    t = wh.read_inputs(spark, data_dir, ["insurance_policy"])
    return dimensions.date_bounds(t["insurance_policy"])


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every day of the policy date range."""
    t = wh.read_inputs(spark, data_dir, ["insurance_policy"])
    return dimensions.build_calendar(dimensions.date_bounds(t["insurance_policy"]))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored sex, region and smoker values with their row counts (NULL included)."""
    t = wh.read_inputs(spark, data_dir, ["person", "health_profile"])
    person_values = t["person"].selectExpr("stack(2, 'sex', sex, 'region', region) AS (attribute, value)")
    smoker_values = t["health_profile"].select(F.lit("smoker").alias("attribute"), F.col("smoker").alias("value"))
    return person_values.unionByName(smoker_values).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar extended by the missing days of the policy date range."""
    t = wh.read_inputs(spark, data_dir, ["insurance_policy", "dim_date"])
    wh.require_policy_dates(t)
    calendar = dimensions.build_calendar(dimensions.date_bounds(t["insurance_policy"]))
    return _publish_one(spark, dimensions.extend_dim_date(t["dim_date"], calendar).select(*CALENDAR_COLUMNS), "dim_date")


def extend_dim_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sex lookup extended by unseen values."""
    t = wh.read_inputs(spark, data_dir, ["person", "dim_sex"])
    return _publish_one(spark, dimensions.extend_lookup(t["dim_sex"], t["person"], "sex", "sex_key"), "dim_sex")


def extend_dim_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the smoker lookup extended by unseen profile values."""
    t = wh.read_inputs(spark, data_dir, ["health_profile", "dim_smoker"])
    return _publish_one(spark, dimensions.extend_lookup(t["dim_smoker"], t["health_profile"], "smoker", "smoker_key"), "dim_smoker")


def extend_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region lookup extended by unseen values."""
    t = wh.read_inputs(spark, data_dir, ["person", "dim_region"])
    return _publish_one(spark, dimensions.extend_lookup(t["dim_region"], t["person"], "region", "region_key"), "dim_region")


def person_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons joined to their health profiles."""
    t = wh.read_inputs(spark, data_dir, ["person", "health_profile"])
    return dimensions.person_attributes(t["person"], t["health_profile"])


def merge_dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 upsert of the person dimension, written as a new snapshot."""
    t = wh.read_inputs(spark, data_dir)
    d = wh.extend_dimensions(t)
    merged = wh.merged_person_dimension(d, run_timestamp())
    return _publish_one(spark, merged.select(*dimensions.PERSON_DIM_COLUMNS), "dim_person")


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons inserted, updated, unchanged and untouched by the person-dimension merge."""
    t = wh.read_inputs(spark, data_dir)
    d = wh.extend_dimensions(t)
    return dimensions.merge_outcomes(d.target, d.source)


def load_fact_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the charge fact at policy grain, written as a full refresh."""
    t = wh.read_inputs(spark, data_dir)
    wh.require_policy_dates(t)
    d = wh.extend_dimensions(t)
    ts = run_timestamp()
    person_dim = wh.merged_person_dimension(d, ts)
    fact = facts.load_fact(t["insurance_policy"], t["policy_charge"], person_dim, d.dim_date, ts)
    return _publish_one(spark, fact, "fact_insurance_charge")


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charge fact with person, category and calendar attributes."""
    return facts.star_view(wh.star(wh.read_inputs(spark, data_dir)))


def fact_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies that do not reach the fact, per first reason."""
    t = wh.read_inputs(spark, data_dir)
    people = dimensions.merged_values(
        t["dim_person"], dimensions.person_attributes(t["person"], t["health_profile"]),
        t["dim_sex"], t["dim_smoker"], t["dim_region"],
    ).select("person_id")
    return facts.join_loss(t["insurance_policy"], t["policy_charge"], people)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next warehouse snapshot from the core tables and report its table sizes."""
    t = wh.read_inputs(spark, data_dir)
    written = wh.load_warehouse(t, _store(spark, "warehouse"), new_run_id(), run_timestamp())
    return wh.warehouse_counts(written)


def check_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next warehouse snapshot and list its missing required values and over-long texts."""
    t = wh.read_inputs(spark, data_dir)
    written = wh.load_warehouse(t, _store(spark, "warehouse"), new_run_id(), run_timestamp())
    return constraints.warehouse_column_problems(written)


def publish_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish policies and charges per region, sex, smoker and year with all subtotals, for slicers."""
    return _publish_one(spark, reports.dashboard_cube(wh.star(wh.read_inputs(spark, data_dir))), "dashboard_cube")


def refresh_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the dashboard cube of the given warehouse up to date with the core tables and list every changed figure.

    The cube of the given warehouse is published first. The refreshed one becomes
    current only once it and the list of changes are written.
    """
    t = wh.read_inputs(spark, data_dir)
    store = _store(spark, "refreshed_cube")
    lookups = [t[n] for n in LOOKUP_TABLES]
    known = cube.known_people(t["dim_person"], *lookups)
    held = facts.star_rows_by_value(
        t["insurance_policy"], t["policy_charge"], known.withColumns({c: F.lit(None).cast("tinyint") for c in ("age", "children")}), t["dim_date"]
    ).join(t["dim_date"].select(F.col("date").alias("policy_start_date")), "policy_start_date", "left_semi")
    snapshot = new_run_id()
    current = store.write(reports.dashboard_cube(held), snapshot, "dashboard_cube")
    store.publish(snapshot, ["dashboard_cube"])

    people = dimensions.merged_values(t["dim_person"], dimensions.person_attributes(t["person"], t["health_profile"]), *lookups)
    cells = cube.cell_changes(t["insurance_policy"], t["policy_charge"], known, people, t["dim_date"])
    snapshot = new_run_id()
    changes = store.write(cube.cube_changes(current, cells), snapshot, "cube_changes")
    store.write(cube.refreshed_cube(current, changes), snapshot, "dashboard_cube")
    store.publish(snapshot, ["dashboard_cube", "cube_changes"])
    return changes


def keep_person_history(
    spark: SparkSession, data_dir: str, merged_at: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Write all versions of persons: the given dimension, then what merging the core tables at ``merged_at`` changes."""
    d = wh.extend_dimensions(wh.read_inputs(spark, data_dir))
    return _publish_one(spark, history.merge_history(history.first_versions(d.target), d.source, merged_at), "person_history")
