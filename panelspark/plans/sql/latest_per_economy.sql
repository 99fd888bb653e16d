SELECT f.country_id, e.country_name AS Country, f.year AS Year, CAST(f.year AS VARCHAR) || '-01-01' AS Date,
       f.population AS Population, f.per_capita_gni AS Per_capita_GNI, f.gdp AS GDP, f.gni_usd AS GNI_USD,
       f.exports AS Exports, f.imports AS Imports, f.final_consumption_expenditure AS Final_consumption_expenditure,
       r.ama_exchange_rate AS AMA_exchange_rate, r.imf_based_exchange_rate AS IMF_exchange_rate, f.id AS record_id
FROM indicator_facts f
JOIN economies e USING (country_id)
LEFT JOIN rate_facts r ON r.country_id = f.country_id AND r.year = f.year
QUALIFY row_number() OVER (PARTITION BY f.country_id ORDER BY f.year DESC, f.id) = 1
