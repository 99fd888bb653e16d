SELECT e.country_name, f.year, f.gdp, f.population, f.per_capita_gni
FROM indicator_facts f JOIN economies e USING (country_id)
WHERE e.country_name = 'Federal Republic of Olrurensta'
QUALIFY row_number() OVER (ORDER BY f.year DESC, f.id) = 1
