SELECT country_name AS Country, year AS Year, CAST(year AS VARCHAR) || '-01-01' AS Date,
       demographics.population AS Population, demographics.per_capita_gni AS Per_capita_GNI,
       economic_indicators.gdp AS GDP, economic_indicators.gni_usd AS GNI_USD,
       economic_indicators.exports AS Exports, economic_indicators.imports AS Imports,
       economic_indicators.final_consumption_expenditure AS Final_consumption_expenditure,
       coalesce(exchange_rates.ama_exchange_rate, trade.ama_exchange_rate) AS AMA_exchange_rate,
       coalesce(exchange_rates.imf_based_exchange_rate, trade.imf_exchange_rate) AS IMF_exchange_rate,
       doc_id AS id
FROM doc_records
