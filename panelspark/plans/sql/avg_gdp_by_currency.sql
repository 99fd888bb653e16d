WITH g AS (
  SELECT e.currency, round_even(avg(f.gdp), 0) AS avg_gdp, count(*) AS num_countries
  FROM indicator_facts f JOIN economies e USING (country_id)
  WHERE f.year = 2021 AND f.gdp IS NOT NULL
  GROUP BY e.currency
)
SELECT CAST(row_number() OVER (ORDER BY avg_gdp DESC, currency ASC NULLS LAST) AS INTEGER) AS rank,
       currency, avg_gdp, num_countries
FROM g QUALIFY rank <= 10
