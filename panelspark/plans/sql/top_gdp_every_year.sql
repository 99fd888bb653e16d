SELECT f.year, CAST(row_number() OVER (PARTITION BY f.year ORDER BY f.gdp DESC, f.country_id) AS INTEGER) AS rank,
       f.country_id, e.country_name, f.gdp
FROM indicator_facts f JOIN economies e USING (country_id)
WHERE f.gdp IS NOT NULL
QUALIFY rank <= 10
