"""Integrity checks against their reference SQL, and planted violations."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberstar.jobs import checks, checks_sql
from memberstar.operators import constraints
from tests.oracle import assert_same_rows

CASES = [
    (checks.check_not_null, checks_sql.NULL_VIOLATIONS_SQL),
    (checks.check_domain_rules, checks_sql.RULE_VIOLATIONS_SQL),
    (checks.check_unique_keys, checks_sql.DUPLICATE_VALUES_SQL),
    (checks.check_unique_lineage, checks_sql.REPEATED_LINEAGE_SQL),
    (checks.check_foreign_keys, checks_sql.ORPHANS_SQL),
    (checks.constraint_violation_report, checks_sql.VIOLATION_REPORT_SQL),
    (checks.cascade_delete_persons, checks_sql.CASCADE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def test_planted_violations(spark):
    ts = dt.datetime(2024, 1, 1)
    person = spark.createDataFrame([(1, 30, "male", "northeast", 1, 7, ts), (2, 40, "female", "southeast", 0, None, ts)],
                                   "person_id bigint, age tinyint, sex string, region string, children tinyint, stg_row_id bigint, created_at timestamp")
    policy = spark.createDataFrame([(10, 1, "POL-000010", dt.date(2024, 1, 1), "pending", ts),
                                    (11, 2, "POL-000010", dt.date(2024, 1, 1), "active", ts)],
                                   "policy_id bigint, person_id bigint, policy_number string, policy_start_dt date, policy_status string, created_at timestamp")
    charge = spark.createDataFrame([(10, Decimal("5.00"), "USD"), (99, Decimal("1.00"), "USD")],
                                   "policy_id bigint, annual_charge decimal(12,2), currency_code string")
    tables = {"person": person, "insurance_policy": policy, "policy_charge": charge}
    expected = {"CK_policy_status": 1, "UQ_insurance_policy_policy_number": 2, "FK_charge_policy": 1}
    report = {r["check_name"]: r["violations"] for r in constraints.violation_report(tables).collect()}
    counted = {r["check_name"]: r["violations"] for r in constraints.violation_counts(tables).collect()}
    assert report == expected
    assert counted == expected


def test_width_checks_fold_into_the_table_scan(spark):
    ts = dt.datetime(2024, 1, 1)
    person = spark.createDataFrame([(1, 30, "m" * 11, "northeast", 1, None, ts), (2, 40, "female", "r" * 21, 0, None, ts)],
                                   "person_id bigint, age tinyint, sex string, region string, children tinyint, stg_row_id bigint, created_at timestamp")
    charge = spark.createDataFrame([(10, Decimal("5.00"), "USDX"), (11, Decimal("1.00"), "USD")],
                                   "policy_id bigint, annual_charge decimal(12,2), currency_code string")
    tables = {"person": person, "policy_charge": charge}
    separate = {r["check_name"]: r["violations"] for r in constraints.width_counts(tables).collect()}
    folded = {r["check_name"]: r["violations"]
              for r in constraints.violation_counts(tables, constraints.CORE_WIDTHS).collect()
              if r["check_name"].startswith("WD_")}
    assert separate == {"WD_person_sex": 1, "WD_person_region": 1, "WD_policy_charge_currency_code": 1}
    assert folded == separate


def test_key_rules_sharing_a_column_match_the_per_rule_report(spark):
    ts = dt.datetime(2024, 1, 1)
    # person 1 twice; profiles and policies of the missing person 9, one of them twice; person 2 holds many policies
    person = spark.createDataFrame([(1, 30, "male", "northeast", 1, None, ts), (1, 31, "male", "northeast", 1, None, ts),
                                    (2, 40, "female", "southeast", 0, None, ts)],
                                   "person_id bigint, age tinyint, sex string, region string, children tinyint, stg_row_id bigint, created_at timestamp")
    profile = spark.createDataFrame([(1, Decimal("20.00"), "no", ts), (9, Decimal("21.00"), "no", ts),
                                     (9, Decimal("22.00"), "yes", ts)],
                                    "person_id bigint, bmi decimal(5,2), smoker string, updated_at timestamp")
    policy = spark.createDataFrame([(10 + i, 2, f"POL-{i}", dt.date(2024, 1, 1), "active", ts) for i in range(50)]
                                   + [(100, 9, "POL-100", dt.date(2024, 1, 1), "active", ts),
                                      (101, 9, "POL-101", dt.date(2024, 1, 1), "active", ts)],
                                   "policy_id bigint, person_id bigint, policy_number string, policy_start_dt date, policy_status string, created_at timestamp")
    tables = {"person": person, "health_profile": profile, "insurance_policy": policy}
    domains = constraints.key_domains(tables)
    assert sorted(("person", "person_id") in d and ("health_profile", "person_id") in d
                  and ("insurance_policy", "person_id") in d for d in domains)[-1]
    expected = {"UQ_person_person_id": 2, "UQ_health_profile_person_id": 2, "FK_health_person": 2, "FK_policy_person": 2}
    report = {r["check_name"]: r["violations"] for r in constraints.violation_report(tables).collect()}
    counted = {r["check_name"]: r["violations"] for r in constraints.violation_counts(tables).collect()}
    assert report == expected
    assert counted == expected


def test_filtered_uniqueness(spark):
    ok = spark.createDataFrame([(None,), (None,), (7,)], "stg_row_id bigint")
    bad = spark.createDataFrame([(7,), (7,)], "stg_row_id bigint")
    assert constraints.repeated_where_present(ok, "stg_row_id").count() == 0
    assert constraints.repeated_where_present(bad, "stg_row_id").count() == 1


def test_cascade_removes_dependants_only(spark):
    ts = dt.datetime(2024, 1, 1)
    person = spark.createDataFrame([(1, ts), (2, ts)], "person_id bigint, created_at timestamp")
    profile = spark.createDataFrame([(1,), (2,)], "person_id bigint")
    policy = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 9)], "policy_id bigint, person_id bigint")
    charge = spark.createDataFrame([(10,), (11,), (12,), (13,), (14,)], "policy_id bigint")
    tables = {"person": person, "health_profile": profile, "insurance_policy": policy, "policy_charge": charge}
    doomed = spark.createDataFrame([(1,)], "person_id bigint")
    out = constraints.cascade_delete(tables, doomed)
    assert sorted(r[0] for r in out["person"].collect()) == [2]
    assert sorted(r[0] for r in out["health_profile"].collect()) == [2]
    assert sorted(r[0] for r in out["insurance_policy"].collect()) == [12, 13]
    assert sorted(r[0] for r in out["policy_charge"].collect()) == [12, 13, 14]


def test_warehouse_columns(spark, sf001):
    """Long lookup values and missing currencies are found, and nothing else in these tables."""
    from memberstar.jobs import warehouse, warehouse_sql

    query = f"""
    SELECT 'dim_smoker' AS table_name, 'smoker' AS column_name, smoker_key AS key_value, 'too long' AS problem
    FROM ({warehouse_sql.EXTENDED_SMOKER_SQL}) WHERE length(smoker) > 3
    UNION ALL
    SELECT 'fact_insurance_charge', 'currency_code', s.policy_id, 'missing'
    FROM ({warehouse_sql.STAR_VIEW_SQL}) s JOIN policy_charge c ON c.policy_id = s.policy_id WHERE c.currency_code IS NULL"""
    assert_same_rows(warehouse.check_warehouse_columns(spark, sf001), query, sf001)


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id bigint")


@pytest.mark.parametrize(("parents", "children", "holds"), [
    ((1, 2, 64, -1, None, None), (1, 1, None, -1), True),
    ((2**62, -2**63, 63, 127), (63, 127), True),
    ((1, 1), (), False),
    ((-64, -64), (), False),
    ((1, 65), (2,), False),
    ((63,), (127,), False),
])
def test_rules_hold_finds_repeated_keys_and_orphans_like_the_counts(spark, parents, children, holds):
    tables = {"parent": ids(spark, *parents), "child": ids(spark, *children)}
    foreign = [("FK", "child", "id", "id", "parent", "id")]
    assert constraints.rules_hold(tables, {}, [("parent", "id")], foreign) is holds


def test_rules_hold_finds_faulty_rows_and_repeated_texts(spark):
    t = {"t": spark.createDataFrame([("a", 1), ("b", None)], "name string, n int")}
    assert constraints.rules_hold(t, {"t": [F.col("n") > 1]}, [("t", "name")], [])
    assert not constraints.rules_hold(t, {"t": [F.col("n").isNull()]}, [], [])
    assert not constraints.rules_hold({"t": t["t"].union(t["t"])}, {}, [("t", "name")], [])


def test_consecutive_keys_are_compared_in_blocks(spark):
    t = {"t": spark.range(6400)}
    assert constraints.key_blocks(t, [("t", "id")]).count() == 100
