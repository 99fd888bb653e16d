WITH rows AS (
  SELECT 'stored' AS source, id AS record_id, country_id, year, population, gdp, per_capita_gni FROM indicator_facts
  UNION ALL
  SELECT 'submitted', submission_id, country_id, year, population, gdp, per_capita_gni FROM submitted_indicators
), known AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(gdp) THEN gdp END AS gdp, CASE WHEN NOT isnan(per_capita_gni) THEN per_capita_gni END AS per_capita_gni) FROM rows
), measured AS (
  SELECT *, CASE WHEN population > 0 THEN gdp / population END AS gdp_per_capita FROM known
), compared AS (
  SELECT *, CASE WHEN per_capita_gni <> 0 THEN gdp_per_capita / per_capita_gni END AS ratio FROM measured
)
SELECT source, record_id, country_id, year, gdp_per_capita, per_capita_gni, ratio,
       CASE WHEN population <= 0 OR per_capita_gni <= 0 OR ratio < 0.5 OR ratio > 2 THEN true WHEN ratio IS NOT NULL THEN false END AS implausible
FROM compared
