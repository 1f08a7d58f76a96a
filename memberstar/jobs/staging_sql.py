"""Reference SQL (DuckDB dialect) for the staging jobs, over ``intake_lines``.

Each constant is a complete query; tests run it on DuckDB over the same
Parquet tables and compare its rows with the Spark job. Shared steps are
spelled once below and composed into the queries.
"""

from __future__ import annotations

_INT = r"^ *[+-]?[0-9]+ *$"
_DEC = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$"


def _clean(c: str) -> str:
    return f"replace(replace(trim({c}, ' '), chr(13), ''), chr(10), '')"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({_clean(c)}, '{_INT}') THEN TRY_CAST(trim({_clean(c)}, ' ') AS INTEGER) END"


def _dec(c: str, p: int, s: int) -> str:
    return (
        f"CASE WHEN regexp_matches({_clean(c)}, '{_DEC}') "
        f"THEN TRY_CAST(trim({_clean(c)}, ' ') AS DECIMAL({p},{s})) END"
    )


_FIELDS = ", ".join(
    [f"nullif(split_part(line, ',', {i + 1}), '') AS {name}" for i, name in enumerate(
        ["age", "sex", "bmi", "children", "smoker", "region"])]
    + [r"nullif(regexp_extract(line, '(?s)^(?:[^,]*,){6}(.*)$', 1), '') AS charges"]
)

# Staged rows: earliest delivery per file, line 1 skipped, numbered by path then line.
STAGED_CTE = f"""
first_delivery AS (
  SELECT file_name, min(landed_at) AS landed_at FROM intake_lines GROUP BY file_name
),
staged AS (
  SELECT row_number() OVER (ORDER BY l.file_name, l.line_no, l.line_id) AS row_id,
         l.line_id, l.feed, l.file_name, l.line_no, l.landed_at, {_FIELDS}
  FROM intake_lines l JOIN first_delivery f
    ON l.file_name = f.file_name AND l.landed_at = f.landed_at
  WHERE l.line_no <> 1
),
typed AS (
  SELECT row_id, feed, file_name, line_no, line_id, landed_at, {_int('age')} AS age_i, lower(trim(sex, ' ')) AS sex_txt,
         {_dec('bmi', 5, 2)} AS bmi_d, {_int('children')} AS children_i,
         lower(trim(smoker, ' ')) AS smoker_txt, lower(trim(region, ' ')) AS region_txt,
         {_dec('charges', 12, 2)} AS charges_d
  FROM staged
),
labelled AS (
  SELECT *, CASE
    WHEN age_i IS NULL THEN 'age not numeric'
    WHEN age_i NOT BETWEEN 0 AND 120 THEN 'age out of range'
    WHEN sex_txt IS NOT NULL AND sex_txt NOT IN ('male', 'female') THEN 'invalid sex'
    WHEN bmi_d IS NULL THEN 'bmi not numeric'
    WHEN bmi_d NOT BETWEEN 10 AND 80 THEN 'bmi out of range'
    WHEN children_i IS NULL THEN 'children not numeric'
    WHEN children_i NOT BETWEEN 0 AND 20 THEN 'children out of range'
    WHEN smoker_txt IS NOT NULL AND smoker_txt NOT IN ('yes', 'no') THEN 'invalid smoker'
    WHEN region_txt IS NOT NULL AND region_txt NOT IN ('northeast', 'northwest', 'southeast', 'southwest')
      THEN 'invalid region'
    WHEN charges_d IS NULL THEN 'charges not numeric'
    WHEN charges_d < 0 THEN 'charges negative'
    WHEN sex_txt IS NULL THEN 'missing sex'
    WHEN smoker_txt IS NULL THEN 'missing smoker'
    WHEN region_txt IS NULL THEN 'missing region'
  END AS reject_reason
  FROM typed
)"""

SPLIT_FIELDS_SQL = f"SELECT line_id, {_FIELDS} FROM intake_lines"

STAGED_ROWS_SQL = f"""WITH {STAGED_CTE}
SELECT row_id, file_name, line_no, age, sex, bmi, children, smoker, region, charges FROM staged"""

NUMBERED_LINES_SQL = f"WITH {STAGED_CTE}\nSELECT row_id, line_id, file_name, line_no FROM staged"

PREVIEW_SQL = f"""WITH {STAGED_CTE}
SELECT row_id, age, sex, bmi, children, smoker, region, charges FROM staged ORDER BY row_id LIMIT 10"""

LONG_FIELDS_SQL = f"""WITH {STAGED_CTE},
fields AS (
  SELECT row_id, 'age' AS column_name, age AS text FROM staged UNION ALL
  SELECT row_id, 'sex', sex FROM staged UNION ALL
  SELECT row_id, 'bmi', bmi FROM staged UNION ALL
  SELECT row_id, 'children', children FROM staged UNION ALL
  SELECT row_id, 'smoker', smoker FROM staged UNION ALL
  SELECT row_id, 'region', region FROM staged UNION ALL
  SELECT row_id, 'charges', charges FROM staged
)
SELECT row_id, column_name, CAST(length(text) AS INTEGER) AS length FROM fields WHERE length(text) > 50"""

TYPED_ROWS_SQL = f"""WITH {STAGED_CTE}
SELECT row_id, age_i, sex_txt, bmi_d, children_i, smoker_txt, region_txt, charges_d FROM typed"""

REJECT_REASONS_SQL = f"WITH {STAGED_CTE}\nSELECT row_id, reject_reason FROM labelled"

VALID_ROWS_SQL = f"""WITH {STAGED_CTE}
SELECT row_id, age_i, sex_txt, bmi_d, children_i, smoker_txt, region_txt, charges_d
FROM labelled WHERE reject_reason IS NULL"""

REJECT_COUNTS_SQL = f"""WITH {STAGED_CTE}
SELECT reject_reason, count(*) AS rows FROM labelled WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

REJECT_RATE_SQL = f"""WITH {STAGED_CTE}
SELECT feed, count(*) AS staged_rows, count(reject_reason) AS rejected_rows,
       CAST(count(reject_reason) AS DOUBLE) / count(*) AS reject_rate
FROM labelled GROUP BY feed"""

REPEATED_RECORDS_SQL = f"""WITH {STAGED_CTE}
SELECT age, sex, bmi, children, smoker, region, charges, count(*) AS copies, min(row_id) AS first_row_id
FROM staged GROUP BY age, sex, bmi, children, smoker, region, charges HAVING count(*) > 1"""

CATEGORY_SPELLINGS_SQL = f"""WITH {STAGED_CTE},
raw AS (
  SELECT 'sex' AS attribute, sex AS raw_value FROM staged UNION ALL
  SELECT 'smoker', smoker FROM staged UNION ALL
  SELECT 'region', region FROM staged
)
SELECT attribute, raw_value, lower(trim(raw_value, ' ')) AS normalized,
       coalesce(CASE attribute
         WHEN 'sex' THEN lower(trim(raw_value, ' ')) IN ('male', 'female')
         WHEN 'smoker' THEN lower(trim(raw_value, ' ')) IN ('yes', 'no')
         ELSE lower(trim(raw_value, ' ')) IN ('northeast', 'northwest', 'southeast', 'southwest') END, false) AS valid,
       count(*) AS rows
FROM raw GROUP BY attribute, raw_value"""

FILE_MANIFEST_SQL = """
WITH first_delivery AS (
  SELECT file_name, min(landed_at) AS first_landed FROM intake_lines GROUP BY file_name
),
deliveries AS (
  SELECT file_name, landed_at, min(feed) AS feed, count(*) AS line_count,
         coalesce(bool_or(line_no = 1 AND line IN ('age,sex,bmi,children,smoker,region,charges',
                                                 'age,sex,bmi,children,smoker,region,charges' || chr(13))), false)
           AS header_ok
  FROM intake_lines GROUP BY file_name, landed_at
)
SELECT d.file_name, d.landed_at, d.feed, d.line_count, d.header_ok, d.landed_at = f.first_landed AS staged,
       CAST(strptime(regexp_extract(d.file_name, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS file_date,
       CAST(CAST(timezone('UTC', d.landed_at) AS DATE)
            - CAST(strptime(regexp_extract(d.file_name, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)
            AS INTEGER) AS days_late
FROM deliveries d JOIN first_delivery f USING (file_name)"""

FEED_HEALTH_SQL = f"""
WITH manifest AS ({FILE_MANIFEST_SQL})
SELECT feed, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE NOT staged) AS redeliveries,
       count(*) FILTER (WHERE days_late > 0) AS late_deliveries,
       max(days_late) AS max_days_late,
       count(*) FILTER (WHERE staged AND NOT header_ok) AS headerless_files
FROM manifest GROUP BY feed"""

# The reject log without its run-time column.
REJECT_ENTRIES_SQL = f"""WITH {STAGED_CTE}
SELECT row_number() OVER (ORDER BY row_id) AS reject_id, row_id, reject_reason
FROM labelled WHERE reject_reason IS NOT NULL"""

LATEST_REJECTS_SQL = REJECT_ENTRIES_SQL + "\nORDER BY reject_id DESC LIMIT 10"

EXACT_DISTINCT_LINES_SQL = "SELECT feed, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM intake_lines GROUP BY feed"

REJECT_RATE_BY_MONTH_SQL = f"""WITH {STAGED_CTE}
SELECT CAST(date_trunc('month', CAST(strptime(regexp_extract(file_name, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                                             '%Y/%m/%d') AS DATE)) AS DATE) AS file_month,
       count(*) AS staged_rows, count(reject_reason) AS rejected_rows,
       CAST(count(reject_reason) AS DOUBLE) / count(*) AS reject_rate
FROM labelled GROUP BY 1"""

REJECT_REASONS_BY_FEED_SQL = f"""WITH {STAGED_CTE},
per_feed AS (SELECT feed, count(*) AS staged_rows FROM labelled GROUP BY feed)
SELECT l.feed, l.reject_reason, count(*) AS rejected_rows, f.staged_rows,
       CAST(count(*) AS DOUBLE) / f.staged_rows AS reject_share
FROM labelled l JOIN per_feed f ON l.feed = f.feed
WHERE l.reject_reason IS NOT NULL
GROUP BY l.feed, l.reject_reason, f.staged_rows"""

REJECT_SHIFTS_SQL = f"""WITH {STAGED_CTE},
daily AS (
  SELECT feed, CAST(strptime(regexp_extract(file_name, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d') AS DATE) AS day,
         count(*) AS n, count(reject_reason) AS bad
  FROM labelled GROUP BY 1, 2
),
sums AS (
  SELECT a.feed, a.day, sum(b.n) FILTER (b.day < a.day) AS n1, sum(b.bad) FILTER (b.day < a.day) AS bad1,
         sum(b.n) FILTER (b.day >= a.day) AS n2, sum(b.bad) FILTER (b.day >= a.day) AS bad2
  FROM daily a JOIN daily b ON b.feed = a.feed GROUP BY a.feed, a.day
),
scored AS (
  SELECT feed, day, bad1 / n1 AS p1, bad2 / n2 AS p2, (bad1 + bad2) / (n1 + n2) AS p, n1, n2,
         n1 * n2 * (p1 - p2) ** 2 / ((n1 + n2) * p * (1 - p)) AS score
  FROM sums WHERE n1 > 0 AND bad1 + bad2 BETWEEN 1 AND n1 + n2 - 1
),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY feed ORDER BY round(score, 6) DESC, day) = 1)
SELECT f.feed, b.day AS change_date, b.p1 AS rate_before, b.p2 AS rate_after, coalesce(b.score, 0) AS score, coalesce(b.score, 0) >= 20 AS shifted
FROM (SELECT DISTINCT feed FROM daily) f LEFT JOIN best b ON b.feed = f.feed"""

_REASONS = ", ".join(f"CASE WHEN {test} THEN '{reason}' END" for reason, test in (
    ("age not numeric", "age_i IS NULL"), ("age out of range", "age_i NOT BETWEEN 0 AND 120"),
    ("invalid sex", "sex_txt NOT IN ('male', 'female')"), ("bmi not numeric", "bmi_d IS NULL"),
    ("bmi out of range", "bmi_d NOT BETWEEN 10 AND 80"), ("children not numeric", "children_i IS NULL"),
    ("children out of range", "children_i NOT BETWEEN 0 AND 20"), ("invalid smoker", "smoker_txt NOT IN ('yes', 'no')"),
    ("invalid region", "region_txt NOT IN ('northeast', 'northwest', 'southeast', 'southwest')"),
    ("charges not numeric", "charges_d IS NULL"), ("charges negative", "charges_d < 0"),
    ("missing sex", "sex_txt IS NULL"), ("missing smoker", "smoker_txt IS NULL"), ("missing region", "region_txt IS NULL"),
))

RETURNED_LINES_SQL = f"""WITH {STAGED_CTE}
SELECT t.feed, t.file_name, t.line_no, l.line, list_filter([{_REASONS}], lambda x: x IS NOT NULL) AS reasons
FROM labelled t JOIN intake_lines l ON l.line_id = t.line_id WHERE reject_reason IS NOT NULL"""
