WITH clean AS (
  SELECT country_id, year, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp
  FROM panel_rows WHERE country_id IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, year ORDER BY file_name, line_no) = 1
)
SELECT country_id, year, gdp,
       lag(gdp, 1) OVER w AS gdp_lag_1, lag(gdp, 3) OVER w AS gdp_lag_3, lag(gdp, 7) OVER w AS gdp_lag_7
FROM clean WINDOW w AS (PARTITION BY country_id ORDER BY year)
