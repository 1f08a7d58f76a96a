"""Reference SQL (DuckDB dialect) for the core-load jobs, over ``intake_lines`` and ``person``.

Audit timestamps are the run time and are left out of these queries.
"""

from __future__ import annotations

from memberstar.jobs.staging_sql import STAGED_CTE

_VALID = f"""WITH {STAGED_CTE},
valid AS (
  SELECT row_number() OVER (ORDER BY row_id) AS person_id, * FROM labelled WHERE reject_reason IS NULL
)"""

_POLICY_FIELDS = (
    "'POL-' || CASE WHEN person_id < 1000000 THEN lpad(CAST(person_id AS VARCHAR), 6, '0') "
    "ELSE CAST(person_id AS VARCHAR) END AS policy_number, "
    "CAST(DATE '2024-01-01' + CAST(person_id % 365 AS INTEGER) AS DATE) AS policy_start_dt"
)

PERSON_ROWS_SQL = _VALID + """
SELECT person_id, CAST(age_i AS TINYINT) AS age, sex_txt AS sex, region_txt AS region,
       CAST(children_i AS TINYINT) AS children, row_id AS stg_row_id FROM valid"""

LINEAGE_SQL = _VALID + "\nSELECT row_id, person_id FROM valid"

HEALTH_PROFILE_SQL = _VALID + "\nSELECT person_id, bmi_d AS bmi, smoker_txt AS smoker FROM valid"

POLICY_ROWS_SQL = _VALID + f"""
SELECT person_id AS policy_id, person_id, {_POLICY_FIELDS}, 'active' AS policy_status FROM valid"""

CHARGE_ROWS_SQL = _VALID + "\nSELECT person_id AS policy_id, charges_d AS annual_charge, 'USD' AS currency_code FROM valid"

SYNTHETIC_POLICY_SQL = f"SELECT person_id, {_POLICY_FIELDS} FROM person"

CORE_TOTALS_SQL = _VALID + """
SELECT 'rows_loaded' AS metric, count(*) AS rows FROM labelled
UNION ALL SELECT 'rejected_rows', count(*) FROM labelled WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'oltp_persons', count(*) FROM valid
UNION ALL SELECT 'oltp_profiles', count(*) FROM valid
UNION ALL SELECT 'oltp_policies', count(*) FROM valid
UNION ALL SELECT 'oltp_charges', count(*) FROM valid"""
