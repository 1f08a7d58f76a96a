"""Core-load jobs against their reference SQL, and the load's conservation laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberstar.jobs import core, core_sql
from tests.oracle import assert_same_rows

CASES = [
    (core.load_person, core_sql.PERSON_ROWS_SQL, "created_at"),
    (core.lineage_map, core_sql.LINEAGE_SQL, None),
    (core.load_health_profile, core_sql.HEALTH_PROFILE_SQL, "updated_at"),
    (core.load_insurance_policy, core_sql.POLICY_ROWS_SQL, "created_at"),
    (core.load_policy_charge, core_sql.CHARGE_ROWS_SQL, None),
    (core.synthetic_policy_fields, core_sql.SYNTHETIC_POLICY_SQL, None),
    (core.load_core_tables, core_sql.CORE_TOTALS_SQL, None),
]


@pytest.mark.parametrize("job,sql,audit", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql, audit):
    out = job(spark, sf001)
    if audit:
        assert out.filter(F.col(audit).isNull()).count() == 0
        out = out.drop(audit)
    assert_same_rows(out, sql, sf001)


def test_charge_sum_conserved(spark, sf001):
    from memberstar.jobs import staging

    valid_sum = staging.valid_rows(spark, sf001).agg(F.sum("charges_d")).first()[0]
    charge_sum = core.load_policy_charge(spark, sf001).agg(F.sum("annual_charge")).first()[0]
    assert valid_sum == charge_sum
