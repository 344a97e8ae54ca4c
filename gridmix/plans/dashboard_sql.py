"""Reference SQL (DuckDB dialect) for the dashboard jobs over the example view.

The view keeps years 2016 to 2023, months 1, 2, 3, 10, 11 and 12 and every
source but biomass. Texts use ``printf``, which rounds the exact binary
value half to even as the jobs do.
"""

from __future__ import annotations

from gridmix.plans.generation_sql import FACT, dbl, dsum, he

VIEW_FILTER = """year BETWEEN 2016 AND 2023 AND month IN (1, 2, 3, 10, 11, 12)
  AND source IN ('Hidráulica', 'Eólica', 'Solar', 'Termelétrica', 'Nuclear')"""

SLICE = f"{FACT}, s AS (SELECT * FROM fact WHERE {VIEW_FILTER})"

SLICE_FILTER = f"WITH {SLICE} SELECT * FROM s"

SLICE_ANNUAL = f"""WITH {SLICE},
a AS (SELECT year, source, source_type, is_renewable, {dsum('gwh')} AS g FROM s GROUP BY ALL)
SELECT year, source, source_type, is_renewable, {dbl('g')} AS gwh,
  {he(dbl('g') + ' / ' + dbl('nullif(sum(g) OVER (PARTITION BY year), 0)') + ' * 100', 2)} AS share_pct FROM a"""

SLICE_COMPOSITION = f"""WITH {SLICE},
a AS (SELECT source, {dsum('gwh')} AS g FROM s GROUP BY source)
SELECT source, {dbl('g')} AS gwh, {he(dbl('g') + ' / ' + dbl('nullif(sum(g) OVER (), 0)') + ' * 100', 2)} AS share_pct FROM a"""

SLICE_MIX_TREND = f"""WITH {SLICE},
y AS (SELECT year, {dsum('CASE WHEN is_renewable THEN gwh END')} AS r, {dsum('gwh')} AS t FROM s GROUP BY year)
SELECT year, {he(dbl('r') + ' / ' + dbl('nullif(t, 0)') + ' * 100', 1)} AS renewable_pct FROM y WHERE r IS NOT NULL"""

SLICE_SEASONALITY = f"""WITH {SLICE}
SELECT month, ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month] AS month_label,
  source, {dbl(dsum('gwh'))} / count(*) AS avg_gwh FROM s GROUP BY month, source"""

FIGURES = f"""{SLICE},
latest AS (SELECT max(year) AS y FROM s),
a AS (SELECT year, source, is_renewable, {dbl(dsum('gwh'))} AS g FROM s GROUP BY year, source, is_renewable),
endy AS (SELECT * FROM a WHERE year = (SELECT y FROM latest)),
tot AS (SELECT sum(g) AS t, coalesce(sum(g) FILTER (WHERE is_renewable), 0) AS r FROM endy),
st AS (SELECT coalesce(sum(g), 0) AS t0 FROM a WHERE year = 2016),
src AS (SELECT source, coalesce(sum(g) FILTER (WHERE year = 2016), 0) AS g0,
  coalesce(sum(g) FILTER (WHERE year = (SELECT y FROM latest)), 0) AS g1 FROM a GROUP BY source),
gr AS (SELECT source, CASE WHEN g0 > 0 THEN (g1 / g0 - 1) * 100 ELSE 0.0 END AS growth FROM src),
lead AS (SELECT source, g FROM endy ORDER BY g DESC, source LIMIT 1),
fig AS (SELECT (SELECT y FROM latest) AS latest_year, t AS total_gwh, r / nullif(t, 0) * 100 AS renewable_pct,
  coalesce((SELECT growth FROM gr WHERE source = 'Solar'), 0.0) AS solar,
  coalesce((SELECT growth FROM gr WHERE source = 'Eólica'), 0.0) AS wind,
  (SELECT t0 FROM st) AS start_gwh, t AS end_gwh,
  CASE WHEN (SELECT t0 FROM st) > 0 THEN (t / (SELECT t0 FROM st) - 1) * 100 ELSE 0.0 END AS change_pct,
  (SELECT source FROM lead) AS leader,
  {he('(SELECT g FROM lead) / nullif(t, 0) * 100', 2)} AS leader_share_pct
  FROM tot WHERE (SELECT y FROM latest) IS NOT NULL)"""

SLICE_LATEST_TOTALS = f"WITH {FIGURES} SELECT latest_year, total_gwh, renewable_pct FROM fig"

ENDPOINT_GROWTH = f"""WITH {FIGURES}
SELECT src.source, 2016 AS start_year, (SELECT y FROM latest) AS end_year, g0 AS start_gwh, g1 AS end_gwh, gr.growth AS growth_pct
FROM src JOIN gr USING (source)"""

TOTAL_CHANGE = f"""WITH {FIGURES}
SELECT 2016 AS start_year, latest_year AS end_year, start_gwh, end_gwh, change_pct FROM fig"""

LEADING_SOURCE = f"WITH {FIGURES} SELECT latest_year AS year, leader AS source, leader_share_pct AS share_pct FROM fig"


def _signed(x: str) -> str:
    return f"printf('%+.0f', {x})"


SLICE_SUMMARY = f"""WITH {FIGURES}
SELECT * FROM (
  SELECT 'kpi' AS kind, 1 AS position, printf('%.0f TWh', total_gwh / 1000) AS text FROM fig
  UNION ALL SELECT 'kpi', 2, printf('%.1f%%', renewable_pct) FROM fig
  UNION ALL SELECT 'kpi', 3, {_signed('solar')} || '%' FROM fig
  UNION ALL SELECT 'kpi', 4, {_signed('wind')} || '%' FROM fig
  UNION ALL SELECT 'insight', 1, leader || ' leads ' || latest_year || ' with ' || printf('%.1f', leader_share_pct) || '% of generation.' FROM fig
  UNION ALL SELECT 'insight', 2, 'Solar grew ' || {_signed('solar')} || '% between 2016 and ' || latest_year || '.' FROM fig
  UNION ALL SELECT 'insight', 3, 'Wind grew ' || {_signed('wind')} || '% between 2016 and ' || latest_year || '.' FROM fig
  UNION ALL SELECT 'insight', 4, 'Renewable share reached ' || printf('%.1f', renewable_pct) || '% in ' || latest_year || '.' FROM fig
  UNION ALL SELECT 'insight', 5, 'Total generation changed ' || {_signed('change_pct')} || '% between 2016 and ' || latest_year
    || ' (' || printf('%.0f', start_gwh / 1000) || ' → ' || printf('%.0f', end_gwh / 1000) || ' TWh).' FROM fig)"""

REQUEST_SLICES = f"""{FACT},
req AS (SELECT request_id, year_range[1] AS fy, year_range[2] AS ly,
  CASE WHEN months IS NULL OR len(months) = 0 THEN [1,2,3,4,5,6,7,8,9,10,11,12]
       ELSE list_transform(months, lambda m: TRY_CAST(trim(m) AS INTEGER)) END AS ms,
  coalesce(sources, []) AS ss FROM dashboard_requests),
rs AS (SELECT r.request_id, r.fy, f.year, f.source, f.is_renewable, f.gwh FROM req r JOIN fact f
  ON f.year BETWEEN r.fy AND r.ly AND list_contains(r.ms, f.month)
  AND (len(r.ss) = 0 OR list_contains(r.ss, f.source))),
a AS (SELECT request_id, fy, year, source, is_renewable, {dbl(dsum('gwh'))} AS g FROM rs GROUP BY ALL),
l AS (SELECT request_id, max(year) AS ly FROM a GROUP BY request_id),
al AS (SELECT a.*, l.ly FROM a JOIN l USING (request_id)),
ranked AS (SELECT request_id, source, g, row_number() OVER (PARTITION BY request_id ORDER BY g DESC, source) AS rn
  FROM al WHERE year = ly),
fig AS (SELECT request_id, max(fy) AS fy, max(ly) AS latest_year,
  sum(g) FILTER (WHERE year = ly) AS t,
  coalesce(sum(g) FILTER (WHERE year = ly AND is_renewable), 0) AS r,
  coalesce(sum(g) FILTER (WHERE year = fy), 0) AS t0,
  coalesce(sum(g) FILTER (WHERE year = fy AND source = 'Solar'), 0) AS s0,
  coalesce(sum(g) FILTER (WHERE year = ly AND source = 'Solar'), 0) AS s1,
  coalesce(sum(g) FILTER (WHERE year = fy AND source = 'Eólica'), 0) AS w0,
  coalesce(sum(g) FILTER (WHERE year = ly AND source = 'Eólica'), 0) AS w1
  FROM al GROUP BY request_id),
figs AS (SELECT f.request_id, f.fy, f.latest_year, f.t AS total_gwh, f.r / nullif(f.t, 0) * 100 AS renewable_pct,
  CASE WHEN s0 > 0 THEN (s1 / s0 - 1) * 100 ELSE 0.0 END AS solar_growth_pct,
  CASE WHEN w0 > 0 THEN (w1 / w0 - 1) * 100 ELSE 0.0 END AS wind_growth_pct,
  f.t0 AS start_gwh, f.t AS end_gwh,
  CASE WHEN t0 > 0 THEN (f.t / t0 - 1) * 100 ELSE 0.0 END AS change_pct,
  k.source AS leader, {he('k.g / nullif(f.t, 0) * 100', 2)} AS leader_share_pct
  FROM fig f JOIN ranked k ON k.request_id = f.request_id AND k.rn = 1)"""

DASHBOARD_REQUEST_BATCH = f"""WITH {REQUEST_SLICES}
SELECT d.request_id, figs.request_id IS NOT NULL AS matched, latest_year, total_gwh, renewable_pct,
  solar_growth_pct, wind_growth_pct, change_pct, leader, leader_share_pct
FROM dashboard_requests d LEFT JOIN figs USING (request_id)"""

DASHBOARD_REQUEST_TEXTS = f"""WITH {REQUEST_SLICES}
SELECT * FROM (
  SELECT request_id, 'kpi' AS kind, 1 AS position, printf('%.0f TWh', total_gwh / 1000) AS text FROM figs
  UNION ALL SELECT request_id, 'kpi', 2, printf('%.1f%%', renewable_pct) FROM figs
  UNION ALL SELECT request_id, 'kpi', 3, {_signed('solar_growth_pct')} || '%' FROM figs
  UNION ALL SELECT request_id, 'kpi', 4, {_signed('wind_growth_pct')} || '%' FROM figs
  UNION ALL SELECT request_id, 'insight', 1, leader || ' leads ' || latest_year || ' with ' || printf('%.1f', leader_share_pct) || '% of generation.' FROM figs
  UNION ALL SELECT request_id, 'insight', 2, 'Solar grew ' || {_signed('solar_growth_pct')} || '% between ' || fy || ' and ' || latest_year || '.' FROM figs
  UNION ALL SELECT request_id, 'insight', 3, 'Wind grew ' || {_signed('wind_growth_pct')} || '% between ' || fy || ' and ' || latest_year || '.' FROM figs
  UNION ALL SELECT request_id, 'insight', 4, 'Renewable share reached ' || printf('%.1f', renewable_pct) || '% in ' || latest_year || '.' FROM figs
  UNION ALL SELECT request_id, 'insight', 5, 'Total generation changed ' || {_signed('change_pct')} || '% between ' || fy || ' and ' || latest_year
    || ' (' || printf('%.0f', start_gwh / 1000) || ' → ' || printf('%.0f', end_gwh / 1000) || ' TWh).' FROM figs)"""

SQL_BY_JOB = {
    "slice_filter": SLICE_FILTER,
    "slice_annual": SLICE_ANNUAL,
    "slice_composition": SLICE_COMPOSITION,
    "slice_mix_trend": SLICE_MIX_TREND,
    "slice_seasonality": SLICE_SEASONALITY,
    "slice_latest_totals": SLICE_LATEST_TOTALS,
    "endpoint_growth": ENDPOINT_GROWTH,
    "total_change": TOTAL_CHANGE,
    "leading_source": LEADING_SOURCE,
    "slice_summary": SLICE_SUMMARY,
    "dashboard_request_batch": DASHBOARD_REQUEST_BATCH,
    "dashboard_request_texts": DASHBOARD_REQUEST_TEXTS,
}
