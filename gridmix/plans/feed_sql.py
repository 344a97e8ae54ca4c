"""Reference SQL (DuckDB dialect) for the generation-feed jobs."""

from __future__ import annotations

from gridmix.plans.generation_sql import annual_sql, clean_and_enrich_sql

PARSED = r"""parsed AS (
  SELECT *,
    try_strptime(regexp_replace(trim(din_instante), '^([0-9]{4}-[0-9]{2}-[0-9]{2})T', '\1 '), '%Y-%m-%d %H:%M:%S') AS instant,
    CASE WHEN regexp_full_match(trim(val_geracao), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(val_geracao) AS DOUBLE) END AS mw,
    CASE strip_accents(upper(trim(nom_tipousina))) WHEN 'HIDRAULICA' THEN 'Hidráulica' WHEN 'EOLICA' THEN 'Eólica'
      WHEN 'SOLAR' THEN 'Solar' WHEN 'TERMICA' THEN 'Termelétrica' WHEN 'NUCLEAR' THEN 'Nuclear'
      WHEN 'BIOMASSA' THEN 'Biomassa' END AS source,
    CASE WHEN id_subsistema IS NOT NULL THEN
      CASE upper(trim(id_subsistema)) WHEN 'SE' THEN 'Sudeste/Centro-Oeste' WHEN 'S' THEN 'Sul'
        WHEN 'NE' THEN 'Nordeste' WHEN 'N' THEN 'Norte' END
    ELSE CASE upper(trim(nom_subsistema)) WHEN 'SUDESTE/CENTRO-OESTE' THEN 'Sudeste/Centro-Oeste' WHEN 'SUL' THEN 'Sul'
        WHEN 'NORDESTE' THEN 'Nordeste' WHEN 'NORTE' THEN 'Norte' END END AS subsystem
  FROM generation_feed),
tagged AS (SELECT *, CASE WHEN din_instante IS NULL THEN 'missing_instant' WHEN instant IS NULL THEN 'bad_instant'
    WHEN mw IS NULL THEN 'bad_value' WHEN mw < 0 THEN 'negative_value' WHEN source IS NULL THEN 'unknown_source'
    WHEN subsystem IS NULL THEN 'unknown_subsystem' END AS reason FROM parsed),
readings AS (SELECT id_usina, instant, source, subsystem, mw, ano, landed_at FROM tagged WHERE reason IS NULL)"""

LATEST = f"""{PARSED},
latest AS (SELECT id_usina, instant, source, subsystem, mw, ano, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id_usina, instant
    ORDER BY landed_at DESC, mw DESC, source DESC, subsystem DESC, ano DESC) AS rn FROM readings) WHERE rn = 1)"""

FEED_CLEAN_READINGS = f"WITH {PARSED} SELECT * FROM readings"

FEED_QUARANTINE = f"""WITH {PARSED}
SELECT id_usina, ceg, nom_usina, din_instante, id_subsistema, nom_subsistema, nom_tipousina, val_geracao, ano, landed_at, reason
FROM tagged WHERE reason IS NOT NULL"""

FEED_DEDUP_LATEST = f"WITH {LATEST} SELECT * FROM latest"

ROLLUP = f"""{LATEST},
pm AS (SELECT id_usina, CAST(date_trunc('month', instant) AS DATE) AS period, source, subsystem,
  CAST(sum(CAST(mw AS DECIMAL(18,3))) / count(*) AS DECIMAL(38,12)) AS plant_mw, count(*) AS n FROM latest GROUP BY ALL),
rollup AS (SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
  CAST(quarter(period) AS INTEGER) AS quarter, source, subsystem,
  CAST(round_even(sum(plant_mw), 2) AS DOUBLE) + 0.0 AS mwmed, count(*) AS plants, sum(n) AS readings
  FROM pm GROUP BY period, source, subsystem)"""

FEED_MONTHLY_ROLLUP = f"WITH {ROLLUP} SELECT * FROM rollup"

FEED_ANNUAL_BY_SOURCE = annual_sql(f"{ROLLUP}, fact AS ({clean_and_enrich_sql('rollup', '')})")

PLANT_MONTHLY_GENERATION = f"""WITH {LATEST}
SELECT id_usina, CAST(date_trunc('month', instant) AS DATE) AS period, count(*) AS readings, avg(mw) AS avg_mw, max(mw) AS max_mw
FROM latest GROUP BY ALL"""

TOP_PLANTS_BY_GENERATION = f"""WITH {LATEST},
pm AS (SELECT id_usina, source, date_trunc('month', instant) AS m, avg(mw) * 24 * 30 / 1000 AS g FROM latest GROUP BY ALL),
py AS (SELECT CAST(year(m) AS INTEGER) AS year, source, id_usina, sum(g) AS e FROM pm GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, source ORDER BY e DESC, id_usina) AS rank FROM py)
SELECT year, source, CAST(rank AS INTEGER) AS rank, id_usina, e AS gwh FROM r WHERE rank <= 5"""

APPROX_REPORTING_PLANTS = f"""WITH {PARSED}
SELECT strftime(instant, '%Y-%m') AS year_month, source, count(DISTINCT id_usina) AS plants, count(*) AS readings
FROM readings GROUP BY ALL"""

FEED_LANDING_QUALITY = f"""WITH {PARSED},
copies AS (SELECT *, count(*) AS n FROM tagged GROUP BY ALL),
per_year AS (SELECT ano, sum(n) AS records, coalesce(sum(n) FILTER (WHERE reason IS NOT NULL), 0) AS rejected,
  sum(n - 1) AS repeated_records,
  coalesce(sum(n) FILTER (WHERE reason IS NULL AND landed_at > instant + INTERVAL 400 DAY), 0) AS late_readings,
  sum((epoch_us(landed_at) - epoch_us(instant)) / 86400000000.0 * n) FILTER (WHERE reason IS NULL)
    / sum(n) FILTER (WHERE reason IS NULL) AS mean_delay_days FROM copies GROUP BY ano),
keys AS (SELECT ano, id_usina, instant, count(DISTINCT mw) AS v FROM copies WHERE reason IS NULL GROUP BY ALL),
corrected AS (SELECT ano, count(*) FILTER (WHERE v > 1) AS corrected_keys FROM keys GROUP BY ano)
SELECT p.ano, CAST(records AS BIGINT) AS records, CAST(rejected AS BIGINT) AS rejected,
  CAST(repeated_records AS BIGINT) AS repeated_records, CAST(coalesce(corrected_keys, 0) AS BIGINT) AS corrected_keys,
  CAST(late_readings AS BIGINT) AS late_readings, mean_delay_days
FROM per_year p LEFT JOIN corrected c USING (ano)"""

SQL_BY_JOB = {
    "feed_clean_readings": FEED_CLEAN_READINGS,
    "feed_quarantine": FEED_QUARANTINE,
    "feed_dedup_latest": FEED_DEDUP_LATEST,
    "feed_monthly_rollup": FEED_MONTHLY_ROLLUP,
    "feed_annual_by_source": FEED_ANNUAL_BY_SOURCE,
    "plant_monthly_generation": PLANT_MONTHLY_GENERATION,
    "top_plants_by_generation": TOP_PLANTS_BY_GENERATION,
    "feed_landing_quality": FEED_LANDING_QUALITY,
}

APPROXIMATE_SQL_BY_JOB = {"approx_reporting_plants": APPROX_REPORTING_PLANTS}
