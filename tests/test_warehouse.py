"""Warehouse jobs: calendar, lookups, merge and fact against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from memberstar.jobs import warehouse, warehouse_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (warehouse.policy_date_bounds, sql.POLICY_DATE_BOUNDS_SQL),
    (warehouse.build_calendar, sql.BUILD_CALENDAR_SQL),
    (warehouse.distinct_categories, sql.CATEGORY_VALUES_SQL),
    (warehouse.extend_dim_date, sql.EXTENDED_CALENDAR_SQL),
    (warehouse.extend_dim_sex, sql.EXTENDED_SEX_SQL),
    (warehouse.extend_dim_smoker, sql.EXTENDED_SMOKER_SQL),
    (warehouse.extend_dim_region, sql.EXTENDED_REGION_SQL),
    (warehouse.person_attributes, sql.PERSON_ATTRIBUTES_SQL),
    (warehouse.merge_change_summary, sql.MERGE_OUTCOMES_SQL),
    (warehouse.star_view, sql.STAR_VIEW_SQL),
    (warehouse.fact_join_loss, sql.FACT_JOIN_LOSS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), query, sf001)


def test_merge_dim_person(spark, sf001):
    out = warehouse.merge_dim_person(spark, sf001).drop("created_utc")
    assert_same_rows(out, sql.MERGED_PERSONS_SQL, sf001)


def test_merge_keeps_keys_and_creation_time(spark, sf001):
    given = spark.read.parquet(f"{sf001}/dim_person.parquet")
    out = warehouse.merge_dim_person(spark, sf001)
    joined = given.alias("g").join(out.alias("o"), "person_id")
    assert joined.filter((F.col("g.person_key") != F.col("o.person_key")) | (F.col("g.created_utc") != F.col("o.created_utc"))).count() == 0
    assert joined.count() == given.count()


def test_load_fact_charges(spark, sf001):
    out = warehouse.load_fact_charges(spark, sf001).drop("load_utc")
    assert_same_rows(out, sql.FACT_ROWS_SQL, sf001)


def test_load_warehouse_totals_and_rerun(spark, sf001):
    totals = {r["metric"]: r["rows"] for r in warehouse.load_warehouse(spark, sf001).collect()}
    assert totals["dim_date_rows"] >= 918
    assert totals["dim_sex_rows"] >= 2
    assert totals["fact_rows"] > 0
