"""Reference SQL (DuckDB dialect) for the jobs that mend the monthly table and compare fairly."""

from __future__ import annotations

from gridmix.plans.assets_sql import PLANTS
from gridmix.plans.feed_sql import LATEST
from gridmix.plans.generation_sql import CALENDAR_GRID, FACT, dbl, dsum

MONTHLY_REPAIR = f"""WITH {PLANTS},
sources(name) AS (VALUES ('Hidráulica'), ('Eólica'), ('Solar'), ('Termelétrica'), ('Nuclear'), ('Biomassa')),
subsystems(name) AS (VALUES ('Sudeste/Centro-Oeste'), ('Sul'), ('Nordeste'), ('Norte')),
named AS (SELECT g.*, s.name AS s1, u.name AS u1 FROM monthly_generation g
  LEFT JOIN sources s ON strip_accents(upper(trim(g.source))) = strip_accents(upper(s.name))
  LEFT JOIN subsystems u ON strip_accents(upper(trim(g.subsystem))) = strip_accents(upper(u.name))),
counted AS (SELECT id_usina, u1, count(*) AS n FROM named WHERE u1 IS NOT NULL GROUP BY ALL),
usual AS (SELECT id_usina, u1 AS u2 FROM counted QUALIFY row_number() OVER (PARTITION BY id_usina ORDER BY n DESC, u1) = 1),
mended AS (SELECT n.id_usina, mwmed, n.source AS s0, n.subsystem AS u0, n.period AS p0,
  coalesce(s1, CASE WHEN p.source IN (SELECT name FROM sources) THEN p.source END, n.source) AS source,
  coalesce(u1, u2, n.subsystem) AS subsystem,
  CASE WHEN n.period IS NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) ELSE n.period END AS period
  FROM named n LEFT JOIN usual USING (id_usina) LEFT JOIN plants p USING (id_usina))
SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, CAST(quarter(period) AS INTEGER) AS quarter,
  source, subsystem, id_usina, mwmed, source IS DISTINCT FROM s0 AS source_repaired, subsystem IS DISTINCT FROM u0 AS subsystem_repaired,
  period IS DISTINCT FROM p0 AS period_repaired FROM mended"""

LIKE_FOR_LIKE_GROWTH = f"""WITH {FACT},
m AS (SELECT source, coalesce(id_usina, -1) AS plant, year, month, {dsum('gwh')} AS g FROM fact WHERE period IS NOT NULL GROUP BY ALL),
started AS (SELECT plant, min(year * 12 + month) AS started FROM m GROUP BY plant),
years AS (SELECT source, year, lag(year) OVER (PARTITION BY source ORDER BY year) AS prev_year FROM (SELECT DISTINCT source, year FROM m)),
keys AS (SELECT DISTINCT y.source, y.year, y.prev_year, plant, month FROM years y JOIN m ON m.source = y.source AND m.year IN (y.year, y.prev_year)
  WHERE y.prev_year IS NOT NULL),
pairs AS (SELECT k.*, s.started, a.g AS now, b.g AS before FROM keys k JOIN started s USING (plant)
  LEFT JOIN m a ON a.source = k.source AND a.plant = k.plant AND a.year = k.year AND a.month = k.month
  LEFT JOIN m b ON b.source = k.source AND b.plant = k.plant AND b.year = k.prev_year AND b.month = k.month),
kinds AS (SELECT *, coalesce(now, 0) - coalesce(before, 0) AS d, CASE WHEN now IS NOT NULL AND before IS NOT NULL THEN 'same'
  WHEN before IS NULL AND prev_year * 12 + month < started THEN 'new' ELSE 'gap' END AS kind FROM pairs)
SELECT source, year, prev_year, {dbl('sum(d)')} AS change_gwh, {dbl("coalesce(sum(d) FILTER (WHERE kind = 'same'), 0)")} AS same_gwh,
  {dbl("coalesce(sum(d) FILTER (WHERE kind = 'new'), 0)")} AS new_gwh, {dbl("coalesce(sum(d) FILTER (WHERE kind = 'gap'), 0)")} AS gap_gwh,
  {dbl("sum(d) FILTER (WHERE kind = 'same')")} / {dbl("nullif(sum(before) FILTER (WHERE kind = 'same'), 0)")} * 100 AS same_pct
FROM kinds GROUP BY source, year, prev_year"""

PLANT_PERFORMANCE = f"""WITH {LATEST}, {PLANTS},
f AS (SELECT l.id_usina, l.source, l.subsystem, date_trunc('month', instant) AS m, avg(mw) / any_value(capacity_mw) AS factor
  FROM latest l JOIN plants p USING (id_usina) WHERE capacity_mw > 0 GROUP BY ALL),
n AS (SELECT source, subsystem, m, median(factor) AS norm, count(*) AS peers FROM f GROUP BY ALL HAVING count(*) > 1)
SELECT id_usina, source, subsystem, CAST(year(m) AS INTEGER) AS year, count(*) AS months, min(peers) AS fewest_peers,
  avg(factor) AS capacity_factor, avg(norm) AS norm_factor, avg(factor) / nullif(avg(norm), 0) * 100 AS performance_pct
FROM f JOIN n USING (source, subsystem, m) GROUP BY id_usina, source, subsystem, year(m)"""

SEASONAL_COMPLEMENTARITY = f"""WITH grid AS ({CALENDAR_GRID}),
y AS (SELECT source, subsystem, year(period) AS y, {dsum('gwh')} AS t FROM grid GROUP BY ALL HAVING count(gwh) = 12 AND sum(gwh) > 0),
l AS (SELECT source, subsystem, period, {dbl('CAST(gwh AS DECIMAL(18,2)) * 12')} / {dbl('t')} AS level, CAST(gwh AS DECIMAL(18,2)) * 12 < t AS low
  FROM grid JOIN y USING (source, subsystem) WHERE year(period) = y)
SELECT a.source AS source_a, a.subsystem AS subsystem_a, b.source AS source_b, b.subsystem AS subsystem_b, count(*) AS months,
  CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level) THEN corr(a.level, b.level) END AS level_corr,
  count(*) FILTER (WHERE a.low AND b.low) AS both_low_months
FROM l a JOIN l b ON a.period = b.period AND (a.source < b.source OR a.source = b.source AND a.subsystem < b.subsystem)
GROUP BY ALL"""

SQL_BY_JOB = {
    "monthly_repair": MONTHLY_REPAIR,
    "like_for_like_growth": LIKE_FOR_LIKE_GROWTH,
    "plant_performance": PLANT_PERFORMANCE,
    "seasonal_complementarity": SEASONAL_COMPLEMENTARITY,
}
