"""Reference SQL (DuckDB dialect) for the streaming jobs: the batch result they must converge to."""

from __future__ import annotations

from memberstar.jobs.staging_sql import STAGED_CTE
from memberstar.jobs.warehouse_sql import MERGED_PERSONS_SQL

LANDING_COUNTS_SQL = """
SELECT feed, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day,
       count(DISTINCT (file_name, landed_at)) AS deliveries, count(*) AS lines
FROM intake_lines GROUP BY 1, 2"""

REJECT_HOURS_SQL = f"""WITH {STAGED_CTE}
SELECT feed, date_trunc('hour', timezone('UTC', landed_at)) AS landing_hour, count(*) AS staged_rows,
       count(reject_reason) AS rejected_rows
FROM labelled GROUP BY 1, 2"""

INTAKE_REASONS_SQL = f"WITH {STAGED_CTE}\nSELECT file_name, line_no, reject_reason FROM labelled"

# Persons and attributes of the merged dimension (which key an inserted person gets is left open).
MERGED_PERSON_VALUES_SQL = f"""WITH m AS ({MERGED_PERSONS_SQL})
SELECT person_id, age, children, sex_key, smoker_key, region_key FROM m"""

SILENCES_SQL = """
WITH landings AS (SELECT DISTINCT feed, landed_at FROM intake_lines),
followed AS (SELECT *, lead(landed_at) OVER (PARTITION BY feed ORDER BY landed_at) AS resumed_at FROM landings)
SELECT feed, landed_at AS last_landed_at, resumed_at FROM followed
WHERE epoch_us(coalesce(resumed_at, (SELECT max(landed_at) FROM landings))) - epoch_us(landed_at) > 14 * 86400000000"""

REDELIVERY_CHANGES_SQL = """
WITH texts AS (SELECT file_name, landed_at, line, count(*) AS n FROM intake_lines GROUP BY ALL),
pairs AS (
  SELECT DISTINCT file_name, landed_at, min(landed_at) OVER (PARTITION BY file_name) AS original_landed_at FROM texts
),
every_text AS (
  SELECT DISTINCT p.*, t.line FROM pairs p JOIN texts t ON t.file_name = p.file_name AND t.landed_at IN (p.landed_at, p.original_landed_at)
  WHERE p.landed_at > p.original_landed_at
),
counted AS (
  SELECT e.*, coalesce(a.n, 0) - coalesce(b.n, 0) AS more
  FROM every_text e LEFT JOIN texts a ON a.file_name = e.file_name AND a.landed_at = e.landed_at AND a.line = e.line
  LEFT JOIN texts b ON b.file_name = e.file_name AND b.landed_at = e.original_landed_at AND b.line = e.line
)
SELECT file_name, landed_at, original_landed_at, CAST(sum(greatest(more, 0)) AS BIGINT) AS lines_added,
       CAST(sum(greatest(-more, 0)) AS BIGINT) AS lines_missing
FROM counted GROUP BY ALL"""
