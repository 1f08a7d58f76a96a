"""Reference SQL (DuckDB dialect) for the end-to-end load jobs."""

from __future__ import annotations

from memberstar.jobs.staging_sql import STAGED_CTE
from memberstar.jobs.warehouse_sql import DIMENSIONS_CTE

_VALID = f"""WITH {STAGED_CTE},
valid AS (SELECT * FROM labelled WHERE reject_reason IS NULL)"""

# Every valid row becomes a person with a policy, a charge, a dimension row and a fact.
RUN_TOTALS_SQL = _VALID + """
SELECT 'rows_loaded' AS metric, count(*) AS rows FROM labelled
UNION ALL SELECT 'rejected_rows', count(*) FROM labelled WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'oltp_persons', count(*) FROM valid
UNION ALL SELECT 'oltp_policies', count(*) FROM valid
UNION ALL SELECT 'oltp_charges', count(*) FROM valid
UNION ALL SELECT 'dim_person_rows', count(*) FROM valid
UNION ALL SELECT 'fact_rows', count(*) FROM valid"""

CHARGE_LAYERS_SQL = _VALID + """
SELECT 'staged_valid' AS layer, count(*) AS rows, CAST(sum(charges_d) AS DECIMAL(22,2)) AS total_charge FROM valid
UNION ALL SELECT 'core', count(*), CAST(sum(charges_d) AS DECIMAL(22,2)) FROM valid
UNION ALL SELECT 'fact', count(*), CAST(sum(charges_d) AS DECIMAL(22,2)) FROM valid"""

# Valid rows of the files landed before 2023, then those of the others, numbered on.
_TWO_LOADS = f"""WITH {STAGED_CTE},
loads AS (
  SELECT file_name, CASE WHEN min(landed_at) < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 1 ELSE 2 END AS load
  FROM intake_lines GROUP BY file_name
),
valid AS (
  SELECT row_number() OVER (ORDER BY o.load, l.file_name, l.line_no, l.line_id) AS person_id, o.load, l.*
  FROM labelled l JOIN loads o ON o.file_name = l.file_name WHERE l.reject_reason IS NULL
)"""

APPENDED_PERSONS_SQL = _TWO_LOADS + """
SELECT person_id, file_name, line_no, CAST(age_i AS TINYINT) AS age, sex_txt AS sex, region_txt AS region,
       CAST(children_i AS TINYINT) AS children FROM valid"""

REFRESHED_FACTS_SQL = _TWO_LOADS + """
SELECT person_id AS policy_id, file_name, line_no, load AS load_no, person_id AS person_key,
       CAST(strftime(DATE '2024-01-01' + CAST(person_id % 365 AS INTEGER), '%Y%m%d') AS INTEGER) AS policy_start_date_key,
       charges_d AS annual_charge FROM valid"""

# Rows that files without the exact header brought to each table, and all others.
WITHDRAWN_ROWS_SQL = f"""WITH {STAGED_CTE},
headers AS (
  SELECT file_name, coalesce(bool_or(line_no = 1 AND line IN ('age,sex,bmi,children,smoker,region,charges',
                                                            'age,sex,bmi,children,smoker,region,charges' || chr(13))), false) AS ok
  FROM intake_lines JOIN first_delivery USING (file_name, landed_at) GROUP BY file_name
),
members AS (SELECT l.reject_reason, h.ok FROM labelled l JOIN headers h USING (file_name)),
layers (table_name, valid, rejected) AS (VALUES
  ('insurance_raw', true, true), ('insurance_rejects', false, true), ('person', true, false), ('health_profile', true, false),
  ('insurance_policy', true, false), ('policy_charge', true, false), ('dim_person', true, false),
  ('fact_insurance_charge', true, false)
)
SELECT table_name, count(*) FILTER (WHERE NOT ok) AS rows_removed, count(*) FILTER (WHERE ok) AS rows_left
FROM layers JOIN members ON CASE WHEN reject_reason IS NULL THEN valid ELSE rejected END
GROUP BY table_name"""

# The replayed person dimension without the run-time column of inserted rows.
REPLAYED_PERSONS_SQL = "WITH " + DIMENSIONS_CTE + """,
months AS (SELECT person_id, date_trunc('month', timezone('UTC', created_at)) AS m FROM person),
numbered AS (
  SELECT coalesce(g.person_key, (SELECT max(person_key) FROM dim_person)
                  + row_number() OVER (PARTITION BY g.in_target ORDER BY mo.m, g.person_id)) AS person_key,
         g.person_id, g.age, g.children, g.sex_key, g.smoker_key, g.region_key
  FROM merged g LEFT JOIN months mo ON mo.person_id = g.person_id
)
SELECT person_key, person_id, age, children, sex_key, smoker_key, region_key FROM numbered"""
