WITH clean AS (
  SELECT country_id, year, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp
  FROM panel_rows WHERE country_id IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, year ORDER BY file_name, line_no) = 1
),
lagged AS (
  SELECT country_id, year, gdp, CASE WHEN lag(year) OVER s = year - 1 THEN lag(gdp) OVER s END AS previous_gdp FROM clean
  WINDOW s AS (PARTITION BY country_id ORDER BY year)
),
g AS (
  SELECT *, CASE WHEN previous_gdp <> 0 THEN gdp / previous_gdp - 1.0 END AS growth FROM lagged
)
SELECT country_id, year, gdp, previous_gdp, growth,
       CASE WHEN growth IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY year, growth IS NULL ORDER BY growth DESC, country_id) AS INTEGER) END AS growth_rank
FROM g
