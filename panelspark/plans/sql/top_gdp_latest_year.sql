SELECT CAST(row_number() OVER (ORDER BY f.gdp DESC, f.country_id) AS INTEGER) AS rank,
       e.country_name, f.year, f.gdp
FROM indicator_facts f JOIN economies e USING (country_id)
WHERE f.year = (SELECT max(year) FROM indicator_facts) AND f.gdp IS NOT NULL
QUALIFY rank <= 10
