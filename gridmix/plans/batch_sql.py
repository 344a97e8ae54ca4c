"""Reference SQL (DuckDB dialect) for the batch entry points and exports."""

from __future__ import annotations

from gridmix.plans.generation_sql import ANNUAL_BY_SOURCE, CLEAN_AND_ENRICH, MONTHLY_YOY, RENEWABLE_MIX


def _csv_text(x: str) -> str:
    return f"""CASE WHEN {x} LIKE '%,%' OR {x} LIKE '%"%' THEN '"' || replace({x}, '"', '""') || '"' ELSE {x} END"""


TRANSFORM_RUN = f"""SELECT 'fact' AS output, count(*) AS rows FROM ({CLEAN_AND_ENRICH})
UNION ALL SELECT 'annual', count(*) FROM ({ANNUAL_BY_SOURCE})
UNION ALL SELECT 'growth', count(*) FROM ({MONTHLY_YOY})
UNION ALL SELECT 'mix', count(*) FROM ({RENEWABLE_MIX})
UNION ALL SELECT 'annual_csv', count(*) FROM ({ANNUAL_BY_SOURCE})
UNION ALL SELECT 'mix_csv', count(*) FROM ({RENEWABLE_MIX})"""

WRITE_CSV = f"""WITH annual AS ({ANNUAL_BY_SOURCE}), mix AS ({RENEWABLE_MIX})
SELECT 'annual' AS file, 1 AS line_no, 'year,source,source_type,source_group,total_gwh,share_pct,is_renewable' AS line
UNION ALL SELECT 'annual', CAST(1 + row_number() OVER (ORDER BY year, source) AS INTEGER),
  CAST(year AS VARCHAR) || ',' || {_csv_text('source')} || ',' || {_csv_text('source_type')} || ','
  || {_csv_text('source_group')} || ',' || printf('%.2f', total_gwh) || ',' || coalesce(CAST(share_pct AS VARCHAR), '')
  || ',' || CASE WHEN is_renewable THEN 'True' ELSE 'False' END FROM annual
UNION ALL SELECT 'mix', 1, 'year,renewable_gwh,renewable_pct'
UNION ALL SELECT 'mix', CAST(1 + row_number() OVER (ORDER BY year) AS INTEGER),
  CAST(year AS VARCHAR) || ',' || printf('%.2f', renewable_gwh) || ',' || coalesce(CAST(renewable_pct AS VARCHAR), '') FROM mix"""

SQL_BY_JOB = {"transform_run": TRANSFORM_RUN, "write_csv": WRITE_CSV}
