SELECT e.country_name, f.year, f.gdp, f.exports, f.imports
FROM indicator_facts f JOIN economies e USING (country_id)
WHERE e.country_name = 'Federal Republic of Olrurensta' AND f.year BETWEEN 2015 AND 2021
ORDER BY f.year
