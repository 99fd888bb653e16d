WITH clean AS (
  SELECT country_id, year, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp
  FROM panel_rows WHERE country_id IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, year ORDER BY file_name, line_no) = 1
)
SELECT country_id, year, gdp,
       CASE WHEN count(gdp) OVER w3 = 3 THEN avg(gdp) OVER w3 END AS gdp_ma_3,
       CASE WHEN count(gdp) OVER w7 = 7 THEN avg(gdp) OVER w7 END AS gdp_ma_7
FROM clean
WINDOW w3 AS (PARTITION BY country_id ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY country_id ORDER BY year ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
