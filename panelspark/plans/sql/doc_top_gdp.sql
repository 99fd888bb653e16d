SELECT CAST(row_number() OVER (ORDER BY economic_indicators.gdp DESC, doc_id) AS INTEGER) AS rank,
       country_name, economic_indicators.gdp AS gdp
FROM doc_records
WHERE year = 2021 AND economic_indicators.gdp IS NOT NULL
QUALIFY rank <= 10
