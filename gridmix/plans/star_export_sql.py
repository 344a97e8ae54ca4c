"""Reference SQL of the star's fact table, over the cleaned monthly table."""

from gridmix.plans.generation_sql import CLEAN_AND_ENRICH

GENERATION_FACTS = f"""
SELECT CAST(coalesce(year * 100 + month, 0) AS INTEGER) AS month_key, source, coalesce(subsystem, 'Outro') AS subsystem,
       id_usina, CAST(sum(CAST(gwh AS DECIMAL(18, 2))) AS DOUBLE) AS gwh, count(*) AS fact_rows
FROM ({CLEAN_AND_ENRICH})
GROUP BY 1, 2, 3, 4
"""
