"""Reference SQL (DuckDB dialect) for the integrity-check jobs."""

from __future__ import annotations

_NULL_CHECKS = (
    ("person", "person_id", ("age", "sex", "region", "children", "created_at")),
    ("health_profile", "person_id", ("bmi", "smoker", "updated_at")),
    ("insurance_policy", "policy_id", ("person_id", "policy_number", "policy_start_dt", "policy_status", "created_at")),
    ("policy_charge", "policy_id", ("annual_charge", "currency_code")),
)

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS key_value FROM {t} WHERE {c} IS NULL"
    for t, k, cols in _NULL_CHECKS for c in cols
)

_RULES = (
    ("CK_person_age", "person", "person_id", "age BETWEEN 0 AND 120"),
    ("CK_person_children", "person", "person_id", "children BETWEEN 0 AND 20"),
    ("CK_person_sex", "person", "person_id", "sex IN ('male', 'female')"),
    ("CK_person_region", "person", "person_id", "region IN ('northeast', 'northwest', 'southeast', 'southwest')"),
    ("CK_health_bmi", "health_profile", "person_id", "bmi BETWEEN 10 AND 80"),
    ("CK_health_smoker", "health_profile", "person_id", "smoker IN ('yes', 'no')"),
    ("CK_policy_status", "insurance_policy", "policy_id", "policy_status IN ('active', 'expired', 'cancelled')"),
    ("CK_charge_amount", "policy_charge", "policy_id", "annual_charge >= 0"),
)

RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS constraint_name, CAST({k} AS BIGINT) AS key_value FROM {t} WHERE NOT coalesce({p}, true)"
    for n, t, k, p in _RULES
)

_UNIQUE = (
    ("person", "person_id"), ("health_profile", "person_id"), ("insurance_policy", "policy_id"),
    ("insurance_policy", "policy_number"), ("policy_charge", "policy_id"), ("dim_person", "person_key"),
    ("dim_person", "person_id"), ("dim_sex", "sex_key"), ("dim_sex", "sex"), ("dim_smoker", "smoker_key"),
    ("dim_smoker", "smoker"), ("dim_region", "region_key"), ("dim_region", "region"), ("dim_date", "date_key"),
)

DUPLICATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS copies "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE
)

REPEATED_LINEAGE_SQL = """
SELECT stg_row_id, count(*) AS copies FROM person WHERE stg_row_id IS NOT NULL GROUP BY stg_row_id HAVING count(*) > 1"""

_FKS = (
    ("FK_health_person", "health_profile", "person_id", "person_id", "person", "person_id"),
    ("FK_policy_person", "insurance_policy", "person_id", "policy_id", "person", "person_id"),
    ("FK_charge_policy", "policy_charge", "policy_id", "policy_id", "insurance_policy", "policy_id"),
    ("FK_dim_person_sex", "dim_person", "sex_key", "person_key", "dim_sex", "sex_key"),
    ("FK_dim_person_smoker", "dim_person", "smoker_key", "person_key", "dim_smoker", "smoker_key"),
    ("FK_dim_person_region", "dim_person", "region_key", "person_key", "dim_region", "region_key"),
)

ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS constraint_name, CAST(c.{k} AS BIGINT) AS key_value, CAST(c.{cc} AS BIGINT) AS missing_value "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for n, ct, cc, k, pt, pc in _FKS
)

VIOLATION_REPORT_SQL = f"""
WITH nn AS ({NULL_VIOLATIONS_SQL}),
ck AS ({RULE_VIOLATIONS_SQL}),
fk AS ({ORPHANS_SQL}),
uq AS ({DUPLICATE_VALUES_SQL}),
ux AS ({REPEATED_LINEAGE_SQL})
SELECT 'NN_' || table_name || '_' || column_name AS check_name, count(*) AS violations FROM nn GROUP BY 1
UNION ALL SELECT constraint_name, count(*) FROM ck GROUP BY 1
UNION ALL SELECT constraint_name, count(*) FROM fk GROUP BY 1
UNION ALL SELECT 'UQ_' || table_name || '_' || column_name, CAST(sum(copies) AS BIGINT) FROM uq GROUP BY 1
UNION ALL SELECT 'UX_person_stg_row_id', CAST(sum(copies) AS BIGINT) FROM ux HAVING count(*) > 0"""

CASCADE_COUNTS_SQL = """
WITH doomed AS (SELECT person_id FROM person WHERE age > 120),
doomed_policies AS (SELECT policy_id FROM insurance_policy WHERE person_id IN (SELECT person_id FROM doomed))
SELECT 'person' AS table_name, CAST(count(*) AS BIGINT) AS rows_deleted FROM person WHERE person_id IN (SELECT person_id FROM doomed)
UNION ALL SELECT 'health_profile', count(*) FROM health_profile WHERE person_id IN (SELECT person_id FROM doomed)
UNION ALL SELECT 'insurance_policy', count(*) FROM insurance_policy WHERE person_id IN (SELECT person_id FROM doomed)
UNION ALL SELECT 'policy_charge', count(*) FROM policy_charge WHERE policy_id IN (SELECT policy_id FROM doomed_policies)"""

# Core rows that the declared constraints refuse, with the first reason that applies.
QUARANTINED_ROWS_SQL = """
WITH person_rows AS (
  SELECT *, CASE
    WHEN age IS NULL OR sex IS NULL OR region IS NULL OR children IS NULL OR created_at IS NULL THEN 'missing value'
    WHEN length(sex) > 10 OR length(region) > 20 THEN 'too long'
    WHEN age NOT BETWEEN 0 AND 120 OR children NOT BETWEEN 0 AND 20 OR sex NOT IN ('male', 'female')
      OR region NOT IN ('northeast', 'northwest', 'southeast', 'southwest') THEN 'check failed'
  END AS own FROM person
),
first_rows AS (SELECT stg_row_id, min(person_id) AS first_id FROM person_rows WHERE own IS NULL GROUP BY stg_row_id),
persons AS (
  SELECT p.person_id, coalesce(own, CASE WHEN p.person_id > f.first_id THEN 'repeated value' END) AS reason
  FROM person_rows p LEFT JOIN first_rows f ON f.stg_row_id = p.stg_row_id
),
profiles AS (
  SELECT person_id, CASE
    WHEN bmi IS NULL OR smoker IS NULL OR updated_at IS NULL THEN 'missing value'
    WHEN length(smoker) > 3 THEN 'too long'
    WHEN bmi NOT BETWEEN 10 AND 80 OR smoker NOT IN ('yes', 'no') THEN 'check failed'
    WHEN person_id NOT IN (SELECT person_id FROM persons WHERE reason IS NULL) THEN 'no parent'
  END AS reason FROM health_profile
),
policy_rows AS (
  SELECT *, CASE
    WHEN person_id IS NULL OR policy_number IS NULL OR policy_start_dt IS NULL OR policy_status IS NULL
      OR created_at IS NULL THEN 'missing value'
    WHEN length(policy_number) > 30 OR length(policy_status) > 10 THEN 'too long'
    WHEN policy_status NOT IN ('active', 'expired', 'cancelled') THEN 'check failed'
    WHEN person_id NOT IN (SELECT person_id FROM persons WHERE reason IS NULL) THEN 'no parent'
  END AS own FROM insurance_policy
),
first_policies AS (SELECT policy_number, min(policy_id) AS first_id FROM policy_rows WHERE own IS NULL GROUP BY policy_number),
policies AS (
  SELECT p.policy_id, coalesce(own, CASE WHEN p.policy_id > f.first_id THEN 'repeated value' END) AS reason
  FROM policy_rows p LEFT JOIN first_policies f ON f.policy_number = p.policy_number
),
charges AS (
  SELECT policy_id, CASE
    WHEN annual_charge IS NULL OR currency_code IS NULL THEN 'missing value'
    WHEN length(currency_code) > 3 THEN 'too long'
    WHEN annual_charge < 0 THEN 'check failed'
    WHEN policy_id NOT IN (SELECT policy_id FROM policies WHERE reason IS NULL) THEN 'no parent'
  END AS reason FROM policy_charge
)
SELECT 'person' AS table_name, person_id AS key_value, reason FROM persons WHERE reason IS NOT NULL
UNION ALL SELECT 'health_profile', person_id, reason FROM profiles WHERE reason IS NOT NULL
UNION ALL SELECT 'insurance_policy', policy_id, reason FROM policies WHERE reason IS NOT NULL
UNION ALL SELECT 'policy_charge', policy_id, reason FROM charges WHERE reason IS NOT NULL"""
