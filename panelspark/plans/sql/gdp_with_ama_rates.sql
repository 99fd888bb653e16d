SELECT e.country_name, f.year, f.gdp, r.ama_exchange_rate
FROM indicator_facts f
JOIN economies e USING (country_id)
JOIN rate_facts r ON r.country_id = f.country_id AND r.year = f.year
WHERE e.country_name = 'Federal Republic of Olrurensta' AND f.year IN (1970, 1980, 1990, 2000, 2010, 2021)
ORDER BY f.year
