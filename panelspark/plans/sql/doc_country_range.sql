SELECT doc_id, year, economic_indicators.gdp AS gdp, economic_indicators.exports AS exports,
       demographics.population AS population
FROM doc_records
WHERE country_name = 'Federal Republic of Olrurensta' AND year BETWEEN 2015 AND 2021
ORDER BY year, doc_id
