SELECT f.year, e.currency, avg(f.gdp) AS avg_gdp, count(*) AS num_countries, sum(f.gdp) AS total_gdp
FROM indicator_facts f JOIN economies e USING (country_id)
WHERE f.gdp IS NOT NULL
GROUP BY f.year, e.currency
