"""Reference SQL (DuckDB dialect) for the register and load jobs."""

from __future__ import annotations

from gridmix.plans.feed_sql import LATEST, ROLLUP
from gridmix.plans.generation_sql import FACT, he

PARSED_REGISTER = r"""reg AS (SELECT *,
  CASE WHEN regexp_full_match(replace(replace(trim(mda_potencia_kw), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
    THEN CAST(replace(replace(trim(mda_potencia_kw), '.', ''), ',', '.') AS DOUBLE) / 1000.0 END AS capacity_mw,
  CAST(try_strptime(trim(dat_entrada_operacao), '%d/%m/%Y') AS DATE) AS operation_date,
  upper(trim(sig_uf)) AS uf,
  CASE dsc_origem WHEN 'Hídrica' THEN 'Hidráulica' WHEN 'Fóssil' THEN 'Termelétrica' ELSE dsc_origem END AS source
  FROM plant_register)"""

PLANTS = f"""{PARSED_REGISTER},
plants AS (SELECT id_usina, ceg, nom_empreendimento AS name, uf, source, dsc_situacao AS status, capacity_mw,
  operation_date, dat_atualizacao AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id_usina ORDER BY dat_atualizacao DESC) AS rn FROM reg) WHERE rn = 1)"""

REGISTER_LATEST_SNAPSHOT = f"WITH {PLANTS} SELECT * FROM plants"

REGISTER_HISTORY = f"""WITH {PARSED_REGISTER},
snaps AS (SELECT DISTINCT id_usina, dat_atualizacao, dsc_situacao, capacity_mw FROM reg)
SELECT id_usina, dat_atualizacao AS valid_from,
  lead(dat_atualizacao) OVER (PARTITION BY id_usina ORDER BY dat_atualizacao) AS valid_to,
  lead(dat_atualizacao) OVER (PARTITION BY id_usina ORDER BY dat_atualizacao) IS NULL AS is_current,
  dsc_situacao AS status, capacity_mw FROM snaps"""

CAPACITY_BY_SOURCE_STATE = f"""WITH {PLANTS}
SELECT source, uf, status, count(*) AS plants, coalesce(sum(capacity_mw), 0.0) AS capacity_mw,
  count(*) FILTER (WHERE capacity_mw IS NULL) AS unknown_capacity FROM plants GROUP BY source, uf, status"""

CAPACITY_ADDITIONS_BY_YEAR = f"""WITH {PLANTS},
a AS (SELECT CAST(year(operation_date) AS INTEGER) AS year, source, count(*) AS plants,
  sum(coalesce(capacity_mw, 0.0)) AS added_mw FROM plants
  WHERE status = 'Operação' AND operation_date IS NOT NULL GROUP BY ALL)
SELECT year, source, plants, added_mw,
  sum(added_mw) OVER (PARTITION BY source ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_mw FROM a"""

PLANT_CAPACITY_FACTOR = f"""WITH {LATEST}, {PLANTS},
pm AS (SELECT id_usina, date_trunc('month', instant) AS m, avg(mw) AS avg_mw FROM latest GROUP BY ALL),
py AS (SELECT id_usina, CAST(year(m) AS INTEGER) AS year, count(*) AS months, avg(avg_mw) AS avg_mw FROM pm GROUP BY ALL)
SELECT py.id_usina, year, months, avg_mw, p.capacity_mw, avg_mw / nullif(p.capacity_mw, 0) AS capacity_factor
FROM py JOIN plants p USING (id_usina)"""

CAPACITY_WEIGHTED_OUTPUT = f"""WITH f AS ({PLANT_CAPACITY_FACTOR}), {PLANTS}
SELECT year, p.source, count(*) AS plants, sum(f.avg_mw) AS output_mw, sum(f.capacity_mw) AS capacity_mw,
  sum(f.avg_mw) / nullif(sum(f.capacity_mw), 0) AS capacity_factor
FROM f JOIN plants p USING (id_usina) WHERE f.capacity_mw > 0 GROUP BY year, p.source"""

DAILY = r"""parsed_load AS (SELECT *,
  CAST(coalesce(try_strptime(trim(din_instante), '%Y-%m-%d'), try_strptime(trim(din_instante), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS day,
  CASE upper(trim(id_subsistema)) WHEN 'SE' THEN 'Sudeste/Centro-Oeste' WHEN 'S' THEN 'Sul'
    WHEN 'NE' THEN 'Nordeste' WHEN 'N' THEN 'Norte' END AS subsystem FROM load_feed),
daily AS (SELECT cod_areacarga, day, subsystem, val_cargaenergiamwmed AS load_mw, val_cargaprogramada AS scheduled_mw, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY cod_areacarga, day
    ORDER BY landed_at DESC, val_cargaenergiamwmed DESC, val_cargaprogramada DESC NULLS LAST, subsystem DESC) AS rn
  FROM parsed_load WHERE day IS NOT NULL AND val_cargaenergiamwmed IS NOT NULL AND NOT isnan(val_cargaenergiamwmed)
    AND val_cargaenergiamwmed >= 0) WHERE rn = 1)"""

MONTHLY_LOAD = f"""{DAILY},
am AS (SELECT cod_areacarga, CAST(date_trunc('month', day) AS DATE) AS period, subsystem,
  CAST(sum(CAST(load_mw AS DECIMAL(18,3))) / count(*) AS DECIMAL(38,12)) AS area_mw, count(*) AS n FROM daily GROUP BY ALL),
monthly AS (SELECT period, subsystem, CAST(round_even(sum(area_mw), 2) AS DOUBLE) + 0.0 AS load_mwmed,
  count(*) AS areas, sum(n) AS days FROM am GROUP BY period, subsystem)"""

ANNUAL_LOAD = f"""{MONTHLY_LOAD},
ya AS (SELECT CAST(year(period) AS INTEGER) AS year, subsystem,
  sum(CAST({he('load_mwmed * 24 * 30 / 1000', 2)} AS DECIMAL(18,2))) AS g FROM monthly GROUP BY ALL),
annual_load AS (SELECT year, subsystem, CAST(g AS DOUBLE) AS load_gwh,
  {he('(CAST(g AS DOUBLE) / CAST(nullif(lag(g) OVER (PARTITION BY subsystem ORDER BY year), 0) AS DOUBLE) - 1) * 100', 1)} AS yoy_pct
  FROM ya)"""

LOAD_DAILY_CLEAN = f"WITH {DAILY} SELECT * FROM daily"
LOAD_MONTHLY = f"WITH {MONTHLY_LOAD} SELECT * FROM monthly"
LOAD_ANNUAL_GROWTH = f"WITH {ANNUAL_LOAD} SELECT * FROM annual_load"

LOAD_PEAK_DAY = f"""WITH {DAILY},
d AS (SELECT day, subsystem, sum(load_mw) AS l, count(*) AS areas FROM daily GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year(day), subsystem ORDER BY l DESC, day) AS rn FROM d)
SELECT CAST(year(day) AS INTEGER) AS year, subsystem, day AS peak_day, l AS peak_mw, areas FROM r WHERE rn = 1"""

GENERATION_LOAD_BALANCE = f"""WITH {ROLLUP}, {MONTHLY_LOAD},
g AS (SELECT period, subsystem, CAST(sum(CAST(mwmed AS DECIMAL(18,2))) AS DOUBLE) AS generation_mw FROM rollup GROUP BY ALL)
SELECT coalesce(g.period, m.period) AS period, coalesce(g.subsystem, m.subsystem) AS subsystem, generation_mw,
  m.load_mwmed AS load_mw, generation_mw - m.load_mwmed AS balance_mw
FROM g FULL OUTER JOIN monthly m ON g.period = m.period AND g.subsystem = m.subsystem"""

RENEWABLE_COVERAGE_OF_LOAD = f"""WITH {FACT}, {ANNUAL_LOAD},
ren AS (SELECT year, subsystem, CAST(sum(CAST(gwh AS DECIMAL(18,2))) AS DOUBLE) AS renewable_gwh FROM fact
  WHERE is_renewable AND year IS NOT NULL AND subsystem IS NOT NULL GROUP BY ALL)
SELECT year, subsystem, renewable_gwh, load_gwh, {he('renewable_gwh / nullif(load_gwh, 0) * 100', 2)} AS coverage_pct
FROM ren JOIN annual_load USING (year, subsystem)"""

SUBSYSTEM_EXCHANGE_TREND = f"""WITH b AS ({GENERATION_LOAD_BALANCE})
SELECT CAST(year(period) AS INTEGER) AS year, subsystem, count(*) AS months,
  count(*) FILTER (WHERE balance_mw > 0) AS exporting_months,
  CAST(sum(CAST(balance_mw AS DECIMAL(20,2))) AS DOUBLE) / count(*) AS mean_balance_mw,
  CAST(round_even(sum(CAST(balance_mw AS DECIMAL(20,2))) * 720 / 1000, 2) AS DOUBLE) + 0.0 AS net_export_gwh
FROM b WHERE balance_mw IS NOT NULL GROUP BY ALL"""

SQL_BY_JOB = {
    "register_latest_snapshot": REGISTER_LATEST_SNAPSHOT,
    "register_history": REGISTER_HISTORY,
    "capacity_by_source_state": CAPACITY_BY_SOURCE_STATE,
    "capacity_additions_by_year": CAPACITY_ADDITIONS_BY_YEAR,
    "plant_capacity_factor": PLANT_CAPACITY_FACTOR,
    "load_daily_clean": LOAD_DAILY_CLEAN,
    "load_monthly": LOAD_MONTHLY,
    "load_annual_growth": LOAD_ANNUAL_GROWTH,
    "load_peak_day": LOAD_PEAK_DAY,
    "generation_load_balance": GENERATION_LOAD_BALANCE,
    "renewable_coverage_of_load": RENEWABLE_COVERAGE_OF_LOAD,
    "subsystem_exchange_trend": SUBSYSTEM_EXCHANGE_TREND,
    "capacity_weighted_output": CAPACITY_WEIGHTED_OUTPUT,
}
