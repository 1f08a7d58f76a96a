"""Reference SQL (DuckDB dialect) for the warehouse and report jobs.

The star rows are spelled out once (extended calendar and lookups, Type-1
merged person attributes, fact joins) and composed into each report. Means are
computed from the integer cent sum so they match the exact decimal mean.
"""

from __future__ import annotations


def avg6(x: str) -> str:
    """Exact mean of a two-decimal column rounded half away from zero, as DECIMAL(16,6)."""
    cents = f"CAST(sum({x}) * 100 AS HUGEINT)"
    n = f"count({x})"
    micro = f"sign(sum({x})) * ((2 * abs({cents}) * 10000 + {n}) // (2 * {n}))"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({micro} AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(18,6))"
        f" AS DECIMAL(16,6)) END"
    )


def total2(x: str) -> str:
    return f"CAST(sum({x}) AS DECIMAL(22,2))"


def _calendar(date: str) -> str:
    return (
        f"CAST(strftime({date}, '%Y%m%d') AS INTEGER) AS date_key, {date} AS date, CAST(year({date}) AS SMALLINT) AS year, "
        f"CAST(quarter({date}) AS TINYINT) AS quarter, CAST(month({date}) AS TINYINT) AS month, "
        f"monthname({date}) AS month_name, CAST(day({date}) AS TINYINT) AS day, "
        f"CAST(isodow({date}) AS TINYINT) AS day_of_week, dayname({date}) AS day_name, isodow({date}) >= 6 AS is_weekend"
    )


def _lookup(name: str, value: str, source: str) -> str:
    return f"""
{name}_ext AS (
  SELECT {value}_key, {value} FROM {name}
  UNION ALL
  SELECT (SELECT coalesce(max({value}_key), 0) FROM {name}) + row_number() OVER (ORDER BY {value}), {value}
  FROM (SELECT DISTINCT {value} FROM {source} s
        WHERE {value} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {name} d WHERE d.{value} = s.{value}))
)"""


BOUNDS_CTE = """
bounds AS (
  SELECT CAST(min(policy_start_dt) - INTERVAL 7 DAY AS DATE) AS start_date,
         CAST(max(policy_start_dt) + INTERVAL 7 DAY AS DATE) AS end_date
  FROM insurance_policy
),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM bounds
)"""

DIMENSIONS_CTE = BOUNDS_CTE + f""",
dim_date_ext AS (
  SELECT date_key, date, year, quarter, month, month_name, day, day_of_week, day_name, is_weekend FROM dim_date
  UNION ALL
  SELECT {_calendar('d')} FROM calendar WHERE d NOT IN (SELECT date FROM dim_date)
),{_lookup('dim_sex', 'sex', 'person')},{_lookup('dim_smoker', 'smoker', 'health_profile')},{_lookup('dim_region', 'region', 'person')},
src AS (
  SELECT p.person_id, CAST(p.age AS TINYINT) AS age, CAST(p.children AS TINYINT) AS children,
         s.sex_key, sm.smoker_key, r.region_key
  FROM person p JOIN health_profile h ON h.person_id = p.person_id
  JOIN dim_sex_ext s ON s.sex = p.sex
  JOIN dim_smoker_ext sm ON sm.smoker = h.smoker
  JOIN dim_region_ext r ON r.region = p.region
),
merged AS (
  SELECT coalesce(s.person_id, t.person_id) AS person_id, t.person_key, t.created_utc,
         s.person_id IS NOT NULL AS in_source, t.person_id IS NOT NULL AS in_target,
         CASE WHEN s.person_id IS NOT NULL THEN s.age ELSE t.age END AS age,
         CASE WHEN s.person_id IS NOT NULL THEN s.children ELSE t.children END AS children,
         CASE WHEN s.person_id IS NOT NULL THEN s.sex_key ELSE t.sex_key END AS sex_key,
         CASE WHEN s.person_id IS NOT NULL THEN s.smoker_key ELSE t.smoker_key END AS smoker_key,
         CASE WHEN s.person_id IS NOT NULL THEN s.region_key ELSE t.region_key END AS region_key
  FROM dim_person t FULL OUTER JOIN src s ON s.person_id = t.person_id
)"""

STAR_CTE = DIMENSIONS_CTE + """,
star AS (
  SELECT ip.policy_id, m.person_id, m.age, m.children, r.region, sx.sex, sm.smoker, d.year,
         d.date AS policy_start_date, c.annual_charge
  FROM insurance_policy ip
  JOIN dim_date_ext d ON d.date = ip.policy_start_dt
  JOIN policy_charge c ON c.policy_id = ip.policy_id
  JOIN merged m ON m.person_id = ip.person_id
  LEFT JOIN dim_region_ext r ON r.region_key = m.region_key
  LEFT JOIN dim_sex_ext sx ON sx.sex_key = m.sex_key
  LEFT JOIN dim_smoker_ext sm ON sm.smoker_key = m.smoker_key
)"""

_AVG = avg6("annual_charge")
_YES = avg6("CASE WHEN smoker = 'yes' THEN annual_charge END")
_NO = avg6("CASE WHEN smoker = 'no' THEN annual_charge END")

POLICY_DATE_BOUNDS_SQL = "WITH " + BOUNDS_CTE + "\nSELECT start_date, end_date FROM bounds"

BUILD_CALENDAR_SQL = "WITH " + BOUNDS_CTE + f"\nSELECT {_calendar('d')} FROM calendar"

EXTENDED_CALENDAR_SQL = "WITH " + DIMENSIONS_CTE + "\nSELECT * FROM dim_date_ext"
EXTENDED_SEX_SQL = "WITH " + DIMENSIONS_CTE + "\nSELECT sex_key, sex FROM dim_sex_ext"
EXTENDED_SMOKER_SQL = "WITH " + DIMENSIONS_CTE + "\nSELECT smoker_key, smoker FROM dim_smoker_ext"
EXTENDED_REGION_SQL = "WITH " + DIMENSIONS_CTE + "\nSELECT region_key, region FROM dim_region_ext"

CATEGORY_VALUES_SQL = """
SELECT 'sex' AS attribute, sex AS value, count(*) AS rows FROM person GROUP BY sex
UNION ALL SELECT 'region', region, count(*) FROM person GROUP BY region
UNION ALL SELECT 'smoker', smoker, count(*) FROM health_profile GROUP BY smoker"""

PERSON_ATTRIBUTES_SQL = """
SELECT p.person_id, p.age, p.children, p.sex, h.smoker, p.region
FROM person p JOIN health_profile h ON h.person_id = p.person_id"""

# Merged person dimension without the run-time column of inserted rows.
MERGED_PERSONS_SQL = "WITH " + DIMENSIONS_CTE + """,
numbered AS (
  SELECT coalesce(person_key, (SELECT max(person_key) FROM dim_person)
                  + row_number() OVER (PARTITION BY in_target ORDER BY person_id)) AS person_key,
         person_id, age, children, sex_key, smoker_key, region_key, in_target
  FROM merged
)
SELECT person_key, person_id, age, children, sex_key, smoker_key, region_key FROM numbered"""

MERGE_OUTCOMES_SQL = "WITH " + DIMENSIONS_CTE + """,
flags AS (
  SELECT m.in_source, m.in_target,
         (t.age IS DISTINCT FROM m.age OR t.children IS DISTINCT FROM m.children OR t.sex_key IS DISTINCT FROM m.sex_key
          OR t.smoker_key IS DISTINCT FROM m.smoker_key OR t.region_key IS DISTINCT FROM m.region_key) AS changed
  FROM merged m LEFT JOIN dim_person t ON t.person_id = m.person_id
)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE in_source AND NOT in_target) AS persons FROM flags
UNION ALL SELECT 'updated', count(*) FILTER (WHERE in_source AND in_target AND changed) FROM flags
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE in_source AND in_target AND NOT changed) FROM flags
UNION ALL SELECT 'untouched', count(*) FILTER (WHERE in_target AND NOT in_source) FROM flags"""

# Fact rows without the run-time column.
FACT_ROWS_SQL = MERGED_PERSONS_SQL.replace(
    "SELECT person_key, person_id, age, children, sex_key, smoker_key, region_key FROM numbered",
    """SELECT row_number() OVER (ORDER BY ip.policy_id) AS fact_id, ip.policy_id, n.person_key,
       d.date_key AS policy_start_date_key, c.annual_charge, c.currency_code
FROM insurance_policy ip
JOIN dim_date_ext d ON d.date = ip.policy_start_dt
JOIN policy_charge c ON c.policy_id = ip.policy_id
JOIN numbered n ON n.person_id = ip.person_id""",
)

STAR_VIEW_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM star"

FACT_JOIN_LOSS_SQL = "WITH " + DIMENSIONS_CTE + """,
flagged AS (
  SELECT CASE WHEN c.policy_id IS NULL THEN 'no charge'
              WHEN ip.policy_start_dt IS NULL THEN 'no start date'
              WHEN m.person_id IS NULL THEN 'no person in dimension' END AS reason
  FROM insurance_policy ip
  LEFT JOIN policy_charge c ON c.policy_id = ip.policy_id
  LEFT JOIN merged m ON m.person_id = ip.person_id
)
SELECT reason, count(*) AS policies FROM flagged WHERE reason IS NOT NULL GROUP BY reason"""

SEGMENT_AVERAGES_SQL = "WITH " + STAR_CTE + f"""
SELECT region, sex, smoker, {_AVG} AS avg_charge FROM star GROUP BY region, sex, smoker
ORDER BY avg_charge DESC, region, sex, smoker"""

TOP_SEGMENTS_SQL = SEGMENT_AVERAGES_SQL + "\nLIMIT 10"

AVERAGE_CHARGE_SQL = "WITH " + STAR_CTE + f"""
SELECT count(*) AS policies, {total2('annual_charge')} AS total_charge, {_AVG} AS avg_charge FROM star"""

SMOKER_PREMIUM_SQL = "WITH " + STAR_CTE + f""",
m AS (SELECT {_YES} AS smoker_avg, {_NO} AS non_smoker_avg FROM star)
SELECT smoker_avg, non_smoker_avg, CAST(smoker_avg - non_smoker_avg AS DECIMAL(17,6)) AS premium FROM m"""

SMOKER_PREMIUM_PCT_SQL = "WITH " + STAR_CTE + f""",
m AS (SELECT CAST({_YES} AS DOUBLE) AS y, CAST({_NO} AS DOUBLE) AS n FROM star)
SELECT CASE WHEN n <> 0 THEN 100.0 * (y - n) / n END AS premium_pct,
       CASE WHEN n <> 0 THEN y / n END AS multiple FROM m"""

REGION_RANKING_SQL = "WITH " + STAR_CTE + f""",
r AS (SELECT region, count(*) AS policies, {_AVG} AS avg_charge FROM star GROUP BY region)
SELECT region, policies, avg_charge, CAST(rank() OVER (ORDER BY avg_charge DESC) AS INTEGER) AS charge_rank FROM r"""


def charge_by_sql(attribute: str) -> str:
    return "WITH " + STAR_CTE + f"""
SELECT {attribute}, count(*) AS policies, {_AVG} AS avg_charge FROM star GROUP BY {attribute}"""


SEX_AVERAGES_SQL = charge_by_sql("sex")
AGE_AVERAGES_SQL = charge_by_sql("age")
CHILDREN_AVERAGES_SQL = charge_by_sql("children")

SMOKER_COMPARISON_SQL = "WITH " + STAR_CTE + f"""
SELECT smoker, count(*) AS policies, {total2('annual_charge')} AS total_charge, {_AVG} AS avg_charge
FROM star GROUP BY smoker"""

SLICED_REPORT_SQL = "WITH " + STAR_CTE + f""",
kept AS (SELECT * FROM star WHERE region IN ('southeast', 'southwest') AND year IN (2023, 2024)),
m AS (SELECT count(*) AS policies, {_AVG} AS avg_charge, {_YES} AS smoker_avg, {_NO} AS non_smoker_avg FROM kept)
SELECT policies, avg_charge, smoker_avg, non_smoker_avg,
       CAST(smoker_avg - non_smoker_avg AS DECIMAL(17,6)) AS premium FROM m"""


def breakdown_sql(by: str) -> str:
    return "WITH " + STAR_CTE + f""",
m AS (SELECT {by}, {_YES} AS smoker_avg, {_NO} AS non_smoker_avg FROM star GROUP BY {by})
SELECT {by}, smoker_avg, non_smoker_avg, CAST(smoker_avg - non_smoker_avg AS DECIMAL(17,6)) AS premium FROM m"""


REGION_BREAKDOWN_SQL = breakdown_sql("region")
SEX_BREAKDOWN_SQL = breakdown_sql("sex")

COST_DRIVERS_SQL = "WITH " + STAR_CTE + f""",
g AS (
  SELECT 'smoker' AS factor, {_AVG} AS a FROM star GROUP BY smoker
  UNION ALL SELECT 'sex', {_AVG} FROM star GROUP BY sex
  UNION ALL SELECT 'region', {_AVG} FROM star GROUP BY region
),
f AS (SELECT factor, count(*) AS groups, max(a) AS max_avg, min(a) AS min_avg,
             CAST(max(a) - min(a) AS DECIMAL(17,6)) AS gap FROM g GROUP BY factor)
SELECT factor, groups, max_avg, min_avg, gap, CAST(rank() OVER (ORDER BY gap DESC) AS INTEGER) AS driver_rank FROM f"""

YEAR_QUARTER_SQL = "WITH " + STAR_CTE + f"""
SELECT CAST(year(policy_start_date) AS SMALLINT) AS year, CAST(quarter(policy_start_date) AS TINYINT) AS quarter,
       count(*) AS policies, {total2('annual_charge')} AS total_charge, {_AVG} AS avg_charge
FROM star GROUP BY 1, 2"""

WEEKDAY_STARTS_SQL = "WITH " + STAR_CTE + """
SELECT CAST(isodow(policy_start_date) AS TINYINT) AS day_of_week, dayname(policy_start_date) AS day_name,
       isodow(policy_start_date) >= 6 AS is_weekend, count(*) AS policies
FROM star GROUP BY 1, 2, 3"""

BMI_BANDS_SQL = f"""
SELECT CASE WHEN h.bmi < 18.5 THEN 'underweight' WHEN h.bmi < 25 THEN 'normal' WHEN h.bmi < 30 THEN 'overweight'
            WHEN h.bmi IS NOT NULL THEN 'obese' END AS bmi_band,
       h.smoker, count(*) AS policies, {avg6('c.annual_charge')} AS avg_charge
FROM insurance_policy ip JOIN policy_charge c ON c.policy_id = ip.policy_id
JOIN health_profile h ON h.person_id = ip.person_id
GROUP BY 1, 2"""

STATUS_SUMMARY_SQL = f"""
SELECT ip.policy_status, count(*) AS policies, count(c.policy_id) AS priced_policies,
       {total2('c.annual_charge')} AS total_charge
FROM insurance_policy ip LEFT JOIN policy_charge c ON c.policy_id = ip.policy_id
GROUP BY ip.policy_status"""

CURRENCY_TOTALS_SQL = f"""
SELECT currency_code, count(*) AS charges, {total2('annual_charge')} AS total_charge
FROM policy_charge GROUP BY currency_code"""

SEGMENT_MEDIANS_SQL = "WITH " + STAR_CTE + """
SELECT region, sex, smoker, count(*) AS policies, median(CAST(annual_charge AS DOUBLE)) AS median_charge
FROM star GROUP BY region, sex, smoker"""

AGE_BANDS_SQL = "WITH " + STAR_CTE + f"""
SELECT CASE WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            WHEN age IS NOT NULL THEN '65+' END AS age_band,
       smoker, count(*) AS policies, {_AVG} AS avg_charge
FROM star GROUP BY 1, 2"""

REGION_TREND_SQL = "WITH " + STAR_CTE + f"""
SELECT region, year, count(*) AS policies, {_AVG} AS avg_charge
FROM star GROUP BY region, year"""

POLICIES_PER_PERSON_SQL = """
SELECT CAST(coalesce(h.held, 0) AS INTEGER) AS policies_held, count(*) AS persons
FROM person p LEFT JOIN (SELECT person_id, count(*) AS held FROM insurance_policy GROUP BY person_id) h
  ON h.person_id = p.person_id
GROUP BY 1"""

CHARGE_CONCENTRATION_SQL = "WITH " + STAR_CTE + f""",
ranked AS (
  SELECT annual_charge, row_number() OVER (ORDER BY annual_charge DESC, policy_id) AS rk, count(*) OVER () AS n
  FROM star
),
cuts(top_pct) AS (VALUES (1), (10), (20)),
totals AS (
  SELECT c.top_pct, CAST(ceil((SELECT count(*) FROM star) * c.top_pct / 100.0) AS BIGINT) AS policies,
         (SELECT {total2('annual_charge')} FROM star) AS total_charge
  FROM cuts c
)
SELECT t.top_pct, t.policies,
       coalesce((SELECT {total2('r.annual_charge')} FROM ranked r WHERE r.rk <= t.policies), 0) AS top_charge,
       t.total_charge,
       CAST((SELECT sum(r.annual_charge) FROM ranked r WHERE r.rk <= t.policies) AS DOUBLE)
         / CAST(t.total_charge AS DOUBLE) AS charge_share
FROM totals t"""

DASHBOARD_CUBE_SQL = "WITH " + STAR_CTE + f"""
SELECT region, sex, smoker, year, count(*) AS policies, {total2("annual_charge")} AS total_charge, {_AVG} AS avg_charge
FROM star GROUP BY CUBE (region, sex, smoker, year)"""

RENEWAL_CHANGES_SQL = f"""
WITH priced AS (
  SELECT p.person_id, p.policy_id, p.policy_start_dt, c.annual_charge
  FROM insurance_policy p LEFT JOIN policy_charge c ON c.policy_id = p.policy_id
  WHERE p.person_id IS NOT NULL AND p.policy_start_dt IS NOT NULL
),
placed AS (
  SELECT policy_start_dt, row_number() OVER w AS place, annual_charge - lag(annual_charge) OVER w AS change
  FROM priced WINDOW w AS (PARTITION BY person_id ORDER BY policy_start_dt, policy_id)
)
SELECT CAST(year(policy_start_dt) AS SMALLINT) AS year, count(*) AS renewals, count(change) AS compared,
       count(*) FILTER (change > 0) AS increases, count(*) FILTER (change < 0) AS decreases, {avg6("change")} AS avg_change
FROM placed WHERE place > 1 GROUP BY 1"""

POLICIES_IN_FORCE_SQL = f"""
WITH running AS (
  SELECT p.policy_start_dt AS first_day, CAST(p.policy_start_dt + INTERVAL 1 YEAR AS DATE) AS anniversary, r.region, c.annual_charge
  FROM insurance_policy p LEFT JOIN policy_charge c ON c.policy_id = p.policy_id LEFT JOIN person r ON r.person_id = p.person_id
  WHERE p.policy_start_dt IS NOT NULL AND p.policy_status IS DISTINCT FROM 'cancelled'
)
SELECT CAST(day AS DATE) AS day, region, count(*) AS policies, {total2("annual_charge")} AS total_charge
FROM (SELECT unnest(generate_series(first_day, anniversary - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day, region, annual_charge FROM running)
GROUP BY 1, 2"""

GOING_RATES_SQL = "WITH " + STAR_CTE + f""",
rates AS (
  SELECT region, sex, smoker, CAST(date_trunc('month', policy_start_date) AS DATE) AS month, {_AVG} AS rate
  FROM star GROUP BY 1, 2, 3, 4
),
known AS (
  SELECT *, lag(month) OVER w AS rate_month, lag(rate) OVER w AS going_rate
  FROM rates WINDOW w AS (PARTITION BY region, sex, smoker ORDER BY month)
)
SELECT s.policy_id, k.rate_month, k.going_rate, CAST(s.annual_charge - k.going_rate AS DECIMAL(17,6)) AS deviation
FROM star s JOIN known k ON k.month = date_trunc('month', s.policy_start_date) AND k.region IS NOT DISTINCT FROM s.region
  AND k.sex IS NOT DISTINCT FROM s.sex AND k.smoker IS NOT DISTINCT FROM s.smoker"""

CUBE_CHANGES_SQL = "WITH " + STAR_CTE + f""",
held AS (
  SELECT r.region, sx.sex, sm.smoker, CAST(year(p.policy_start_dt) AS SMALLINT) AS year, c.annual_charge
  FROM insurance_policy p JOIN dim_date d ON d.date = p.policy_start_dt JOIN policy_charge c ON c.policy_id = p.policy_id
  JOIN dim_person m ON m.person_id = p.person_id LEFT JOIN dim_region r ON r.region_key = m.region_key
  LEFT JOIN dim_sex sx ON sx.sex_key = m.sex_key LEFT JOIN dim_smoker sm ON sm.smoker_key = m.smoker_key
),
before AS (SELECT region, sex, smoker, year, count(*) AS n, {total2("annual_charge")} AS total FROM held GROUP BY CUBE (region, sex, smoker, year)),
after AS (SELECT region, sex, smoker, year, count(*) AS n, {total2("annual_charge")} AS total FROM star GROUP BY CUBE (region, sex, smoker, year))
SELECT coalesce(a.region, b.region) AS region, coalesce(a.sex, b.sex) AS sex, coalesce(a.smoker, b.smoker) AS smoker,
       coalesce(a.year, b.year) AS year, coalesce(b.n, 0) AS policies_before, coalesce(a.n, 0) AS policies_after,
       b.total AS total_before, a.total AS total_after
FROM before b FULL OUTER JOIN after a ON coalesce(a.region, '') = coalesce(b.region, '') AND coalesce(a.sex, '') = coalesce(b.sex, '')
  AND coalesce(a.smoker, '') = coalesce(b.smoker, '') AND coalesce(a.year, 0) = coalesce(b.year, 0)
WHERE a.n IS DISTINCT FROM b.n OR a.total IS DISTINCT FROM b.total"""

PERSON_HISTORY_SQL = "WITH " + DIMENSIONS_CTE + """,
both_states AS (
  SELECT m.*, t.age AS age0, t.children AS children0, t.sex_key AS sex0, t.smoker_key AS smoker0, t.region_key AS region0,
         (m.age, m.children, m.sex_key, m.smoker_key, m.region_key)
           IS DISTINCT FROM (t.age, t.children, t.sex_key, t.smoker_key, t.region_key) AS differs
  FROM merged m LEFT JOIN dim_person t ON t.person_id = m.person_id
)
SELECT person_id, 1 AS version_no, age0 AS age, children0 AS children, sex0 AS sex_key, smoker0 AS smoker_key, region0 AS region_key,
       created_utc AS valid_from, CASE WHEN differs THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS valid_to
FROM both_states WHERE in_target
UNION ALL
SELECT person_id, CASE WHEN in_target THEN 2 ELSE 1 END, age, children, sex_key, smoker_key, region_key,
       TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL
FROM both_states WHERE differs OR NOT in_target"""
